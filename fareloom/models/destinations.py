"""Recommend destinations that a buyer has not booked yet.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns a few latent factors from all bookings, without a pairwise
self-join. Each client's most frequent origin airport gets a score bonus as a likely return destination.
"""

from datetime import date

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    get,
    inline,
    length,
    log2,
    row_number,
)

from fareloom.functions.bookings import split_route
from fareloom.functions.numbers import sums
from fareloom.operators.frames import (
    create_empty_df,
    get_latest_per_key,
    union_by_position,
)
from fareloom.operators.hot_keys import with_row_numbers
from fareloom.operators.joins import broadcast_if_small
from fareloom.operators.visits import deduplicate_visits
from fareloom.schemas import INT, LONG, TEXT, TICKET, make_schema
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

LATENT_FACTORS = 4
CONFIDENCE = 4.0
REG_PARAM = 1.0
HOME_BONUS = 0.2

_OFFER_SCHEMA = make_schema(client_id=LONG, offer_rank=INT, destination=TEXT)


def recommend_destinations(
    visits: DataFrame,
    learn_through: date,
    top_k: int = 3,
    num_factors: int = LATENT_FACTORS,
) -> DataFrame:
    """Return the `top_k` unbooked destinations, ranked by `offer_rank`, per client with a booking by `learn_through`."""
    trips = checkpoint(
        _count_client_route_bookings(visits.filter(col("visit_date") <= learn_through))
    )
    if trips.isEmpty():
        return create_empty_df(visits.sparkSession, _OFFER_SCHEMA)
    destination_counts = trips.groupBy("client_id").agg(
        count_distinct("destination").alias("breadth")
    )
    user_index = with_row_numbers(destination_counts, "client_id", "user")
    item_index = broadcast_if_small(
        with_row_numbers(trips.select("destination").distinct(), "destination", "item")
    )

    def with_als_ids(pairs: DataFrame) -> DataFrame:
        return pairs.join(user_index, "client_id").join(item_index, "destination")

    ratings = trips.groupBy("client_id", "destination").agg(
        log2(1 + F.sum("trips")).alias("rating")
    )
    ratings = checkpoint(with_als_ids(ratings).select("user", "item", "rating"))
    num_blocks = ratings.rdd.getNumPartitions()
    als = ALS(
        rank=num_factors,
        implicitPrefs=True,
        alpha=CONFIDENCE,
        regParam=REG_PARAM,
        seed=0,
    ).setNumBlocks(num_blocks)
    model = als.fit(ratings)

    origins = trips.groupBy("client_id", col("origin").alias("destination")).agg(
        *sums("trips")
    )
    home_airports = model.transform(
        with_als_ids(
            get_latest_per_key(origins, ["client_id"], ["trips", "destination"])
        )
    )
    return_trips = home_airports.select("user", "item", col("prediction") + HOME_BONUS)
    candidates = (
        _get_top_candidates(model, user_index, top_k)
        .union(return_trips)
        .join(ratings, ["user", "item"], "left_anti")
    )
    scores = candidates.groupBy("user", "item").agg(F.max("rating").alias("score"))
    rank_window = Window.partitionBy("user").orderBy(desc("score"), "item")
    ranked = scores.withColumn("offer_rank", row_number().over(rank_window))
    return (
        ranked.filter(col("offer_rank") <= top_k)
        .join(user_index, "user")
        .join(item_index, "item")
        .select(*_OFFER_SCHEMA.names)
    )


def destination_recommendations(
    spark: SparkSession, data_dir: str, learn_through: date = date(2024, 7, 31)
) -> DataFrame:
    """Recommend three new destinations per buyer for personalized offers in mailings."""
    return recommend_destinations(scan_table(spark, data_dir, "visits"), learn_through)


def _count_client_route_bookings(visits: DataFrame) -> DataFrame:
    """Count bookings per client and route, using only the first ticket of each visit."""
    ticket_visits = visits.filter(array_contains("products_category1", TICKET))
    first_ticket = get(
        "products_id", array_position("products_category1", TICKET).cast("int") - 1
    )
    origin, destination = split_route(first_ticket)
    routes = deduplicate_visits(
        ticket_visits,
        "client_id",
        origin.alias("origin"),
        destination.alias("destination"),
    )
    valid_routes = routes.filter(col("destination") != "")
    return valid_routes.groupBy("client_id", "origin", "destination").agg(
        count("*").alias("trips")
    )


def _get_top_candidates(
    model: ALSModel, user_index: DataFrame, top_k: int
) -> DataFrame:
    """Over-fetch recommendations so that `top_k` remain per client after excluding booked destinations.

    Clients are bucketed by the order of magnitude of their distinct destination count (`breadth`), so that an outlier
    such as a travel agency does not inflate every client's candidate list.
    """
    bucket = length(col("breadth").cast(TEXT))
    bucket_recommendations = [
        model.recommendForUserSubset(
            user_index.filter(bucket == num_digits), 10**num_digits - 1 + top_k
        )
        for (num_digits,) in user_index.select(bucket).distinct().collect()
    ]
    return union_by_position(bucket_recommendations).select(
        "user", inline("recommendations")
    )
