"""Audits for data that the weekly visit load rejects or misses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    weekday,
    when,
)

from fareloom.functions.arrays import array_sum
from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    get_raw_field,
    is_valid_line,
    parse_visits,
)
from fareloom.operators.frames import get_latest_per_key
from fareloom.operators.joins import filter_by_keys
from fareloom.operators.visits import (
    filter_has_purchase,
    has_purchase,
    get_high_water_mark,
    get_latest_visit_versions,
    deduplicate_visits,
)
from fareloom.schemas import DATE, TEXT
from fareloom.sources.datasets import scan_export_lines, scan_table
from fareloom.workspace import checkpoint


def summarize_line_statuses(lines: DataFrame) -> DataFrame:
    """Return the line count and first line id for each export file and `verdict`."""
    return (
        classify_lines(clean_lines(lines))
        .groupBy("export_date", "file_id", "verdict")
        .agg(F.count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )


def find_missed_changes(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Find visits up to the high-water mark that are 'missing', 'withdrawn' or 'changed' per their latest export."""
    purchase_visits = filter_has_purchase(visits)
    high_water_mark = lit(get_high_water_mark(purchase_visits).first().last_date).cast(
        TEXT
    )
    # ISO dates sort lexicographically, so filter on the raw text to skip array validation for later dates.
    overlap = classify_lines(
        clean_lines(lines).filter(get_raw_field("visit_date") <= high_water_mark)
    )
    latest = get_latest_visit_versions(parse_visits(overlap.filter(is_valid_line())))
    exported = checkpoint(
        latest.select(
            "visit_id", "visit_date", "export_date", "purchase_id", "purchase_revenue"
        )
    )
    purchases = struct("purchase_id", "purchase_revenue")
    stored = deduplicate_visits(
        filter_by_keys(purchase_visits, exported.select("visit_id")),
        purchases.alias("stored"),
    )
    is_stored = col("stored").isNotNull()
    status = (
        when(has_purchase() & ~is_stored, "missing")
        .when(~has_purchase() & is_stored, "withdrawn")
        .when(col("stored") != purchases, "changed")
    )
    compared = exported.join(stored, "visit_id", "left").select(
        "visit_id",
        status.alias("status"),
        "visit_date",
        "export_date",
        array_sum("stored.purchase_revenue").alias("stored_revenue"),
        array_sum("purchase_revenue").alias("export_revenue"),
    )
    return compared.filter(col("status").isNotNull())


def compute_settling_times(lines: DataFrame, visits: DataFrame) -> DataFrame:
    """Count visits by the number of days from the visit to the last export that changed its purchases.

    The baseline is the stored visit, or no purchases for an unknown visit; an export that repeats it is not a change.
    `restated_visits` counts visits with an earlier version. `settled_share` is the cumulative share settled by that day.
    """
    purchases = when(
        has_purchase(), struct("visit_date", "purchase_id", "purchase_revenue")
    )
    columns = ["visit_id", "visit_date", "export_date", purchases.alias("purchases")]
    exported = parse_visits(
        classify_lines(clean_lines(lines)).filter(is_valid_line())
    ).select(*columns, "line_id")
    exported = checkpoint(
        get_latest_per_key(exported, ["visit_id", "export_date"], ["line_id"]).drop(
            "line_id"
        )
    )
    stored = filter_by_keys(visits, exported.select("visit_id")).withColumn(
        "export_date", lit(None).cast(DATE)
    )
    # At this point each visit has one row per export.
    version_window = Window.partitionBy("visit_id").orderBy("export_date")
    changes = (
        exported.union(stored.select(*columns).distinct())
        .withColumns(
            {
                "before": lag("purchases").over(version_window),
                "restated": row_number().over(version_window) > 1,
            }
        )
        .filter(isnotnull("export_date") & ~col("purchases").eqNullSafe(col("before")))
    )
    delays = (
        get_latest_per_key(changes, ["visit_id"], ["export_date"])
        .groupBy(datediff("export_date", "visit_date").alias("days_to_settle"))
        .agg(
            F.count("*").alias("visit_count"),
            count_if("restated").alias("restated_visits"),
        )
    )
    # There is only one row per `days_to_settle`, so an unpartitioned window is safe.
    cumulative_count = F.sum("visit_count").over(Window.orderBy("days_to_settle"))
    return delays.withColumn(
        "settled_share",
        cumulative_count / F.sum("visit_count").over(Window.partitionBy()),
    )


def compute_daily_coverage(visits: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Compare each day in the stored range with its weekday's median visit count over the prior `lookback_weeks`."""
    daily_counts = checkpoint(
        filter_has_purchase(visits)
        .groupBy("visit_date")
        .agg(count_distinct("visit_id").alias("visit_count"))
    )
    stored_range = daily_counts.agg(
        sequence(F.min("visit_date"), F.max("visit_date")).alias("days")
    )
    calendar = stored_range.select(explode("days").alias("visit_date"))
    weekday_window = (
        Window.partitionBy(weekday("visit_date"))
        .orderBy("visit_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    median = expr(
        "(get(earlier, int((size(earlier) - 1) / 2)) + get(earlier, int(size(earlier) / 2))) / 2"
    )
    count = col("visit_count")
    status = (
        when(count == 0, "missing").when(count < median / 2, "thin").otherwise("ok")
    )
    return (
        calendar.join(daily_counts, "visit_date", "left")
        .fillna(0)
        .withColumn("earlier", sort_array(collect_list(count).over(weekday_window)))
        .select(
            "visit_date", count, median.alias("usual_count"), status.alias("status")
        )
    )


def export_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loadable, skipped and malformed lines in each raw export file, by reason."""
    return summarize_line_statuses(scan_export_lines(spark, data_dir))


def late_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving purchase changes that the weekly load never picks up because their date is already loaded."""
    lines = scan_export_lines(spark, data_dir)
    return find_missed_changes(lines, scan_table(spark, data_dir, "visits"))


def export_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long purchases keep arriving and changing, to size the lookback window for reloads."""
    return compute_settling_times(
        scan_export_lines(spark, data_dir), scan_table(spark, data_dir, "visits")
    )


def load_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing and low-volume days, which an incremental load from the high-water mark never backfills."""
    return compute_daily_coverage(scan_table(spark, data_dir, "visits"))
