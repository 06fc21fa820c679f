"""Visit-level operators: purchase filters, deduplication and load metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, size

from fareloom.functions.arrays import array_sum
from fareloom.functions.dates import shift_date
from fareloom.operators.frames import get_latest_per_key

# Booking funnel goal IDs: search, fare, passengers, payment page, paid.
BOOKING_GOALS = (101, 102, 103, 104, 105)
PAYMENT_PAGE_GOAL = 104


def has_purchase() -> Column:
    """Return whether a visit has at least one purchase, including purchases with an empty ID."""
    return size("purchase_id") > 0


def visit_revenue() -> Column:
    """Return the total purchase revenue of a visit."""
    return array_sum("purchase_revenue")


def filter_has_purchase(visits: DataFrame) -> DataFrame:
    """Filter to visits with at least one purchase."""
    return visits.filter(has_purchase())


def deduplicate_visits(visits: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate on `visit_id` to remove the exact duplicates left by retried loads.

    If `columns` are given, only those and `visit_id` are selected. They are evaluated before the shuffle
    to avoid shuffling the arrays they are derived from.
    """
    return (visits.select("visit_id", *columns) if columns else visits).dropDuplicates(
        ["visit_id"]
    )


def get_latest_visit_versions(visits: DataFrame) -> DataFrame:
    """Return the latest version of each visit: its last line in the most recent export that contains it.

    Rows without an export date are treated as older than any exported row.
    """
    return get_latest_per_key(visits, ["visit_id"], ["export_date", "line_id"])


def get_high_water_mark(df: DataFrame, column: str = "visit_date") -> DataFrame:
    """Return one row with the max date (`last_date`) and the next day (`next_start`), both null for empty input."""
    return df.agg(F.max(column).alias("last_date")).withColumn(
        "next_start", shift_date("last_date", 1)
    )


def compute_daily_visit_totals(visits: DataFrame) -> DataFrame:
    """Compute daily totals, including duplicate rows, for post-load validation."""
    return visits.groupBy("visit_date").agg(
        count("*").alias("row_count"),
        count_distinct("visit_id").alias("visit_count"),
        F.sum(size("purchase_id")).alias("purchase_count"),
        F.sum(size("products_purchase_id")).alias("product_count"),
        F.sum(visit_revenue()).alias("revenue"),
    )
