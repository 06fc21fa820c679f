"""Purchase and luggage add-on propensity models. Both are trained only on data up to a cutoff date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    size,
    when,
)

from fareloom.functions.arrays import array_sum, elements_at
from fareloom.functions.bookings import split_route
from fareloom.functions.text import fill_null_strings
from fareloom.models.fitting import fit_and_score
from fareloom.operators.orders import with_ticket_attributes
from fareloom.operators.purchases import (
    explode_purchases,
    deduplicate_purchases,
    get_product_positions,
)
from fareloom.operators.visits import (
    PAYMENT_PAGE_GOAL,
    has_purchase,
    deduplicate_visits,
)
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

PURCHASE_CUTOFF = date(2024, 9, 6)
LUGGAGE_SCORING_START_DATE = date(2024, 8, 1)

# Lookback windows, in days, for the client activity features.
_LOOK_BACK_DAYS = (7, 28, 84)
_ACTIVITIES = ("visits", "checkouts", "purchases")


def score_purchase_propensity(
    visits: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability (`score`) that each client seen by `cutoff` purchases within the horizon.

    The model is trained on a feature snapshot from one horizon earlier, labeled with the purchases made between then
    and the cutoff. The `bought` column holds the actual outcome.
    """
    flags = [
        array_contains("goals_id", PAYMENT_PAGE_GOAL).alias("checkout"),
        has_purchase().alias("purchase"),
    ]
    daily_activity = checkpoint(
        deduplicate_visits(visits, "client_id", "visit_date", *flags)
        .groupBy("client_id", "visit_date")
        .agg(count("*"), count_if("checkout"), count_if("purchase"))
        .toDF("client_id", "visit_date", *_ACTIVITIES)
    )
    training_df = _build_client_features(
        daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
    )
    scoring_df = _build_client_features(daily_activity, cutoff, horizon_days)
    feature_cols = [name for name in scoring_df.columns if name.startswith("log_")]
    scored = fit_and_score(
        scoring_df, training_df.withColumnRenamed("bought", "outcome"), feature_cols
    )
    return scored.drop(*feature_cols)


def score_luggage_propensity(visits: DataFrame, scored_from: date) -> DataFrame:
    """Return the luggage probability (`score`) and actual outcome for each ticket purchase since `scored_from`.

    Features are limited to ticket attributes and traffic source, which are known before any add-on is offered.
    """
    purchases = with_ticket_attributes(
        explode_purchases(visits).withColumn("items", get_product_positions())
    )
    seats = array_sum(elements_at("products_quantity", "tickets", 0))
    features = {
        "fare": array_max("fares"),
        "destination": split_route(get("routes", 0)).arrival,
        "region": get(elements_at("products_category2", "tickets", ""), 0),
        "several_legs": size(array_distinct("routes")) > 1,
        "log_seats": log1p(greatest(seats, lit(0))),
    }
    purchase_features = deduplicate_purchases(
        purchases,
        "visit_date",
        (size("tickets") > 0).alias("has_ticket"),
        array_contains("categories", "luggage").alias("outcome"),
        *fill_null_strings("traffic_source"),
        *[feature.alias(name) for name, feature in features.items()],
    )
    ticket_purchases = checkpoint(purchase_features.filter("has_ticket"))
    in_scoring_period = col("visit_date") >= scored_from
    scored = fit_and_score(
        ticket_purchases.filter(in_scoring_period),
        ticket_purchases.filter(~in_scoring_period),
        [*features, "traffic_source"],
        5.0,
    )
    return scored.select("purchase_id", col("outcome").alias("has_luggage"), "score")


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = PURCHASE_CUTOFF
) -> DataFrame:
    """Score known visitors' propensity to purchase in the next four weeks, for selecting mailing audiences."""
    return score_purchase_propensity(scan_table(spark, data_dir, "visits"), cutoff)


def luggage_propensity(
    spark: SparkSession, data_dir: str, scored_from: date = LUGGAGE_SCORING_START_DATE
) -> DataFrame:
    """Score ticket buyers' propensity to add luggage, for targeting the upsell email."""
    return score_luggage_propensity(scan_table(spark, data_dir, "visits"), scored_from)


def _build_client_features(
    daily_activity: DataFrame, as_of: date, horizon_days: int
) -> DataFrame:
    """Build per-client features from activity through `as_of`, with a `bought` label for the following horizon."""
    age = datediff(lit(as_of), "visit_date")
    is_past = age >= 0
    lookback_windows = {
        "ever": is_past,
        **{f"{days}d": is_past & (age < days) for days in _LOOK_BACK_DAYS},
    }
    features = {
        f"{activity}_{window_name}": F.sum(when(in_window, col(activity)).otherwise(0))
        for activity in _ACTIVITIES
        for window_name, in_window in lookback_windows.items()
    }
    features |= {
        "days_since_last": F.min(when(is_past, age)),
        "days_since_first": F.max(when(is_past, age)),
    }
    clients = daily_activity.groupBy("client_id").agg(
        features["visits_ever"].alias("past_visits"),
        bool_or(age.between(-horizon_days, -1) & (col("purchases") > 0)).alias(
            "bought"
        ),
        *[log1p(feature).alias(f"log_{name}") for name, feature in features.items()],
    )
    return clients.filter("past_visits > 0")
