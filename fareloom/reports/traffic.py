"""Conversion and funnel reports by traffic source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from fareloom.functions.dates import week_start
from fareloom.functions.numbers import safe_divide
from fareloom.functions.text import fill_null_strings
from fareloom.operators.visits import BOOKING_GOALS, has_purchase, deduplicate_visits
from fareloom.sources.datasets import scan_table


def compute_weekly_conversion(visits: DataFrame) -> DataFrame:
    """Compute visits, clients, first visits and conversion rate by week, traffic source, ad engine and medium."""
    group_cols = ["week_start", "traffic_source", "adv_engine", "utm_medium"]
    enriched_visits = visits.select(
        "visit_id",
        "client_id",
        "visit_date",
        week_start("visit_date").alias("week_start"),
        *fill_null_strings("traffic_source", "adv_engine", "utm_medium"),
        has_purchase().alias("bought"),
    )
    deduplicated_visits = deduplicate_visits(enriched_visits)
    totals = deduplicated_visits.groupBy(*group_cols).agg(
        count("*").alias("visit_count"),
        count_distinct("client_id").alias("client_count"),
        count_if("bought").alias("buying_visits"),
    )
    # Spark also applies the window group limit before the shuffle, so even a skewed client shuffles one row per task.
    window = Window.partitionBy("client_id").orderBy("visit_date", "visit_id")
    first_visits = enriched_visits.withColumn(
        "visit_no", row_number().over(window)
    ).filter("visit_no = 1")
    first_visit_counts = first_visits.groupBy(*group_cols).agg(
        count("*").alias("first_visits")
    )
    return totals.join(first_visit_counts, group_cols, "left").select(
        *group_cols,
        "visit_count",
        "client_count",
        zeroifnull("first_visits").alias("first_visits"),
        "buying_visits",
        safe_divide("buying_visits", "visit_count").alias("conversion_rate"),
    )


def compute_funnel(
    visits: DataFrame, goals: Sequence[int] = BOOKING_GOALS
) -> DataFrame:
    """Count visits and clients per traffic source and funnel step. A visit must reach `goals` in order."""
    steps = lit(list(goals)).cast("array<bigint>")
    depth = aggregate(
        "goals_id",
        lit(0),
        lambda acc, goal: when(goal == get(steps, acc), acc + 1).otherwise(acc),
    )
    step_numbers = range(len(goals) + 1)
    counts_by_client = (
        deduplicate_visits(
            visits,
            "client_id",
            *fill_null_strings("traffic_source"),
            depth.alias("depth"),
        )
        .groupBy("traffic_source", "client_id")
        .agg(*[count_if(col("depth") >= n).alias(f"reached_{n}") for n in step_numbers])
    )
    step_metrics = [
        struct(
            lit(n).alias("step_no"),
            element_at(steps, n).alias("goal_id"),
            F.sum(f"reached_{n}").alias("visit_count"),
            count_if(col(f"reached_{n}") > 0).alias("client_count"),
            safe_divide(F.sum(f"reached_{n}"), F.sum(f"reached_{n - 1}")).alias(
                "step_rate"
            ),
        )
        for n in step_numbers[1:]
    ]
    metrics_by_source = counts_by_client.groupBy("traffic_source").agg(
        array(*step_metrics).alias("steps")
    )
    return metrics_by_source.select("traffic_source", inline("steps"))


def source_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly traffic and conversion by source."""
    return compute_weekly_conversion(scan_table(spark, data_dir, "visits"))


def goal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report funnel drop-off between search and payment."""
    return compute_funnel(scan_table(spark, data_dir, "visits"))
