"""Attribute purchases to the traffic sources that led to them.

Each client's visits are ordered by date and ID and split after every visit with a purchase. A sequence ending in a
purchase is a *journey*, identified by the ID of its converting visit. Adjacent visits are looked up with
`scan_groups`, so neither a client nor a journey has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    lit,
    nullif,
    row_number,
    sort_array,
    struct,
    when,
)

from fareloom.functions.numbers import safe_divide, sums
from fareloom.functions.text import null_to_empty
from fareloom.operators.hot_keys import BLOCK, scan_groups, value_after, value_before
from fareloom.operators.markov import compute_removal_losses
from fareloom.operators.visits import has_purchase, deduplicate_visits, visit_revenue
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

NO_SOURCE = "(none)"
PATH_SEPARATOR = " > "

_CLIENT_KEY = ["client_id"]
_VISIT_ORDER = ["visit_date", "visit_id"]


def build_journey_touchpoints(visits: DataFrame, source: Column) -> DataFrame:
    """Return one touchpoint, labelled with `source`, for each visit that belongs to a journey.

    Each touchpoint has its `journey`, the journey's `value` and the `days_left` until the purchase.
    `previous_source` is null for a journey's first touchpoint, and `bought` is true for its last.
    """
    purchase = when(col("bought"), struct("visit_id", "visit_date", "value"))
    touchpoints = scan_groups(
        _extract_touchpoints(visits, source, visit_revenue().alias("value")),
        _CLIENT_KEY,
        _VISIT_ORDER,
        previous=value_before(struct("source", "bought")),
        next_purchase=value_after(purchase),
    ).withColumn("end", coalesce(purchase, "next_purchase"))
    return touchpoints.filter(col("end").isNotNull()).select(
        *_CLIENT_KEY,
        BLOCK,
        *_VISIT_ORDER,
        "source",
        "bought",
        _previous_source().alias("previous_source"),
        col("end.visit_id").alias("journey"),
        col("end.value").alias("value"),
        datediff("end.visit_date", "visit_date").alias("days_left"),
    )


def attribute_revenue(visits: DataFrame, half_life_days: float = 7) -> DataFrame:
    """Attribute revenue to each source using the first-touch, last-touch, linear and time-decay models."""
    touchpoints = build_journey_touchpoints(visits, null_to_empty("traffic_source"))
    partial_aggregates = touchpoints.groupBy(
        *_CLIENT_KEY, BLOCK, "journey", "source"
    ).agg(
        F.max("value").alias("value"),
        count("*").alias("touches"),
        count_if(col("previous_source").isNull()).alias("opens"),
        count_if("bought").alias("closes"),
        F.sum(F.pow(0.5, col("days_left") / half_life_days)).alias("weight"),
    )
    # Pre-aggregation leaves one row per block and source in each window, regardless of journey length.
    journey_window = Window.partitionBy("journey")
    shares = {
        "first_touch": col("opens"),
        "last_touch": col("closes"),
        "linear": col("touches") / F.sum("touches").over(journey_window),
        "time_decay": col("weight") / F.sum("weight").over(journey_window),
    }
    return (
        partial_aggregates.withColumns(shares)
        .groupBy(col("source").alias("traffic_source"))
        .agg(
            F.sum("touches").alias("touch_count"),
            *[F.sum(col(model) * col("value")).alias(model) for model in shares],
        )
    )


def get_top_conversion_paths(visits: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most common conversion paths, collapsing consecutive duplicate sources."""
    source = coalesce(nullif("traffic_source", lit("")), lit(NO_SOURCE))
    step = when(
        ~col("source").eqNullSafe(col("previous_source")),
        struct(*_VISIT_ORDER, "source"),
    )
    # Build one segment per journey and block to bound the collected list. Nearly all segments are complete journeys.
    segments = checkpoint(
        build_journey_touchpoints(visits, source)
        .groupBy(*_CLIENT_KEY, BLOCK, "journey")
        .agg(
            _concat_path(step).alias("source_path"),
            (bool_or(col("previous_source").isNull()) & bool_or("bought")).alias(
                "is_whole"
            ),
            count("*").alias("visits"),
            F.max("days_left").alias("days"),
            F.max("value").alias("revenue"),
        )
    )
    metric_columns = ["journey_count", "visits", "days", "revenue"]
    complete_journeys = segments.filter("is_whole").withColumn("journey_count", lit(1))
    paths = checkpoint(
        complete_journeys.groupBy("source_path").agg(*sums(*metric_columns))
    )
    candidate_paths = paths.unionByName(
        _merge_cross_block_journeys(
            segments, _get_path_length_bound(segments, paths, limit)
        )
    )

    rank_order = [desc("journey_count"), "source_path"]
    top_paths = (
        candidate_paths.groupBy("source_path")
        .agg(*sums(*metric_columns))
        .orderBy(*rank_order)
        .limit(limit)
    )
    return top_paths.select(
        row_number().over(Window.orderBy(*rank_order)).alias("path_rank"),
        "source_path",
        "journey_count",
        "revenue",
        safe_divide("visits", "journey_count").alias("mean_visits"),
        safe_divide("days", "journey_count").alias("mean_days"),
    )


def compute_removal_effects(visits: DataFrame) -> DataFrame:
    """Compute each source's removal effect (relative drop in conversion probability) and attributed conversions."""
    touchpoints = _extract_touchpoints(visits, null_to_empty("traffic_source"))
    lagged_touchpoints = scan_groups(
        touchpoints,
        _CLIENT_KEY,
        _VISIT_ORDER,
        previous=value_before(struct("source", "bought")),
    )
    transitions = checkpoint(
        lagged_touchpoints.groupBy(
            _previous_source().alias("origin"), col("source").alias("target")
        ).agg(count("*").alias("moves"), count_if("bought").alias("successes"))
    )
    losses = checkpoint(compute_removal_losses(transitions))

    # The Markov chain is estimated from these same paths, so its expected purchase count equals the observed count.
    (purchase_count,) = transitions.agg(F.sum("successes")).first()
    (total_loss,) = losses.agg(F.sum("lost")).first()
    return losses.select(
        col("state").alias("traffic_source"),
        safe_divide("lost", lit(purchase_count)).alias("removal_effect"),
        (safe_divide("lost", lit(total_loss)) * lit(purchase_count)).alias(
            "credited_visits"
        ),
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per traffic source under four attribution models."""
    return attribute_revenue(scan_table(spark, data_dir, "visits"))


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common conversion paths."""
    return get_top_conversion_paths(scan_table(spark, data_dir, "visits"))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to traffic sources in proportion to their removal effects."""
    return compute_removal_effects(scan_table(spark, data_dir, "visits"))


def _extract_touchpoints(
    visits: DataFrame, source: Column, *extra_columns: Column
) -> DataFrame:
    is_conversion = has_purchase().alias("bought")
    return deduplicate_visits(
        visits,
        "client_id",
        "visit_date",
        source.alias("source"),
        is_conversion,
        *extra_columns,
    )


def _previous_source() -> Column:
    return when(~col("previous.bought"), col("previous.source"))


def _concat_path(step: Column) -> Column:
    """Return an aggregate that concatenates the `source` of each non-null step, sorted by the step's other fields."""
    return array_join(sort_array(collect_list(step))["source"], PATH_SEPARATOR)


def _get_path_length_bound(segments: DataFrame, paths: DataFrame, limit: int) -> int:
    """Return an upper bound on the string length of the `limit` most common paths.

    A path needs a minimum journey count to rank, and its length times that count cannot exceed the total path
    length of all journeys.
    """
    top_counts = (
        paths.orderBy(desc("journey_count")).select("journey_count").take(limit)
    )
    min_journey_count = top_counts[-1].journey_count if len(top_counts) == limit else 1
    (total_length,) = segments.agg(
        F.sum(F.length("source_path") + len(PATH_SEPARATOR))
    ).first()
    return (total_length or 0) // min_journey_count


def _merge_cross_block_journeys(segments: DataFrame, max_path_length: int) -> DataFrame:
    """Merge journeys that span multiple blocks. Paths too long to rank (e.g. bot traffic) are never materialized."""
    length = F.sum(F.length("source_path")).alias("length")
    partial_segments = segments.filter(~col("is_whole"))
    eligible_journeys = (
        partial_segments.groupBy("journey")
        .agg(length)
        .filter(col("length") <= max_path_length)
    )
    step = when(
        col("source_path") != "", struct(BLOCK, col("source_path").alias("source"))
    )
    return (
        partial_segments.join(eligible_journeys, "journey", "left_semi")
        .groupBy("journey")
        .agg(
            _concat_path(step).alias("source_path"),
            lit(1).alias("journey_count"),
            F.sum("visits").alias("visits"),
            F.max("days").alias("days"),
            F.max("revenue").alias("revenue"),
        )
        .drop("journey")
    )
