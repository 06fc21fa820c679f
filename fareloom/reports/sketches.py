"""Approximate reports that use mergeable sketches where exact results would need a large shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    size,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from fareloom.functions.dates import month_of
from fareloom.functions.text import fill_null_strings
from fareloom.operators.mailings import get_campaign_tags
from fareloom.operators.visits import deduplicate_visits
from fareloom.plans.layouts import create_table
from fareloom.schemas import ALL, BINARY, DATE, TEXT, make_schema
from fareloom.sources.datasets import scan_table
from fareloom.sources.tables import Layout
from fareloom.workspace import checkpoint

# Distinct-count sketches keep 2^14 entries, for a standard error of about 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

VISITOR_SKETCHES = Layout(
    make_schema(visit_date=DATE, traffic_source=TEXT, clients=BINARY),
    order_by=("visit_date",),
)


def build_daily_visitor_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client IDs for each day and traffic source."""
    client_sketch = hll_sketch_agg("client_id", SKETCH_BITS).alias("clients")
    return visits.groupBy("visit_date", *fill_null_strings("traffic_source")).agg(
        client_sketch
    )


def estimate_unique_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct clients per month and source, per month, per source and overall."""
    scopes = lit(["month_source", "month", "source", "total"])
    estimates = (
        sketches.withColumn("visit_month", month_of("visit_date"))
        .cube("visit_month", "traffic_source")
        .agg(
            get(scopes, grouping_id().cast("int")).alias("scope"),
            size(collect_set("visit_date")).cast("long").alias("day_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("client_estimate"),
        )
    )
    return estimates.fillna(ALL).select(
        "scope", "visit_month", "traffic_source", "day_count", "client_estimate"
    )


def estimate_revenue_quantiles(visits: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of purchase revenue per month and traffic source."""
    group_keys = [
        month_of("visit_date").alias("visit_month"),
        *fill_null_strings("traffic_source"),
    ]
    purchase_visits = deduplicate_visits(
        visits.filter(size("purchase_revenue") > 0), *group_keys, "purchase_revenue"
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        purchase_visits.withColumn("value", explode("purchase_revenue"))
        .groupBy("visit_month", "traffic_source")
        .agg(
            count("*").alias("value_count"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)]
        )
    )


def find_heavy_hitter_clients(
    visits: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find clients that account for at least `1 / support_denominator` of the stored rows.

    A frequent-items sketch with `2 * support_denominator` counters finds candidates with no false negatives.
    A second pass counts only those candidates, so shuffle size does not grow with the number of clients.
    """
    (candidates,) = visits.stat.freqItems(
        ["client_id"], support=1 / (2 * support_denominator)
    ).first()
    candidate_id = when(col("client_id").isin(candidates), col("client_id")).alias(
        "client_id"
    )
    counts = visits.groupBy(candidate_id).agg(count("*").alias("row_estimate"))
    summary = counts.agg(
        collect_list(struct("client_id", "row_estimate")).alias("candidates"),
        F.sum("row_estimate").alias("total_rows"),
    )
    is_heavy_hitter = col("client_id").isNotNull() & (
        col("row_estimate") * support_denominator >= col("total_rows")
    )
    return summary.select(inline("candidates"), "total_rows").filter(is_heavy_hitter)


def estimate_audience_overlaps(visits: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Estimate audience union and intersection sizes for each pair of campaigns that have visitors.

    Each audience is first aggregated into one theta sketch. Only tags in the campaign map are paired, so
    the number of pairs does not grow with visit volume.
    """
    audience_sketches = checkpoint(
        visits.join(get_campaign_tags(campaign_map), "utm_campaign", "left_semi")
        .groupBy("utm_campaign")
        .agg(theta_sketch_agg("client_id", SKETCH_BITS))
    )
    tags = audience_sketches.agg(collect_list("utm_campaign").alias("tags")).withColumn(
        "tag_a", explode("tags")
    )
    pairs = tags.select(
        "tag_a",
        explode(F.filter("tags", lambda tag: tag > col("tag_a"))).alias("tag_b"),
    )
    sketch_pairs = pairs.join(audience_sketches.toDF("tag_a", "a"), "tag_a").join(
        audience_sketches.toDF("tag_b", "b"), "tag_b"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return sketch_pairs.select(
        "tag_a",
        "tag_b",
        union_size.alias("union_estimate"),
        least(intersection_size, union_size).alias("shared_estimate"),
    )


def approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches, and estimate distinct visitors from the stored sketches alone."""
    sketch_table = create_table(spark, "visitor-sketches", VISITOR_SKETCHES)
    sketch_table.replace(
        build_daily_visitor_sketches(scan_table(spark, data_dir, "visits"))
    )
    return estimate_unique_visitors(sketch_table.read())


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate median and upper percentiles of purchase revenue."""
    return estimate_revenue_quantiles(scan_table(spark, data_dir, "visits"))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clients, such as agencies, that account for at least 0.5% of all visits."""
    return find_heavy_hitter_clients(scan_table(spark, data_dir, "visits"))


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate visitor overlap for each pair of mailing campaigns."""
    return estimate_audience_overlaps(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "campaign_map"),
    )
