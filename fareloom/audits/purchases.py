"""Audits for purchase and product array issues that cause incorrect or missing orders."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    array_remove,
    arrays_zip,
    col,
    collect_set,
    count_distinct,
    count_if,
    get,
    greatest,
    inline,
    least,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from fareloom.functions.arrays import array_sum, elements_at
from fareloom.functions.bookings import split_purchase_key, split_route
from fareloom.functions.dates import month_of
from fareloom.functions.text import null_to_empty
from fareloom.operators.frames import with_pushdown_barrier, union_by_position
from fareloom.operators.orders import Alignment, order_parts
from fareloom.operators.purchases import (
    explode_purchases,
    has_products,
    get_product_positions,
)
from fareloom.operators.visits import (
    filter_has_purchase,
    has_purchase,
    deduplicate_visits,
)
from fareloom.schemas import CATEGORIES, LONG, TEXT, VISIT_SCHEMA
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

# Absolute tolerance for treating two revenue amounts as equal.
REVENUE_TOLERANCE = 0.005


def find_array_issues(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per visit and array `issue`, with its count in `amount`. Valid visits are omitted."""
    known_categories = categories.agg(collect_set("category")).scalar()
    # For each product, the first position of its purchase in `purchase_id`, or 0 if absent.
    purchase_positions = transform(
        "products_purchase_id", lambda key: array_position("purchase_id", key)
    )
    issues = {
        "goal_lengths": _array_length_range("goals_"),
        "product_lengths": _array_length_range("products_"),
        "purchase_lengths": _array_length_range("purchase_"),
        "orphan_products": size("products_purchase_id") - size("owners"),
        "no_products": _count_matching(
            "purchase_id", lambda key: ~array_contains("products_purchase_id", key)
        ),
        "repeated_id": size("purchase_id") - size(array_distinct("purchase_id")),
        "no_pnr": _count_matching(
            "purchase_id", lambda key: split_purchase_key(key).pnr == ""
        ),
        "unknown_category": _count_matching(
            "products_category1", lambda category: ~array_contains("known", category)
        ),
        "out_of_order": _count_matching(
            "owners", lambda position, index: position < get("owners", index - 1)
        ),
    }
    # Most visits have no purchases or products, so their only possible issue is an array length mismatch.
    has_length_mismatch = (
        greatest(
            *[issues[f"{group}_lengths"] for group in ("goal", "product", "purchase")]
        )
        > 0
    )
    candidates = visits.filter(
        has_purchase() | (size("products_id") > 0) | has_length_mismatch
    )
    issue_counts = candidates.withColumns(
        {"known": known_categories, "owners": array_remove(purchase_positions, 0)}
    ).select(
        "visit_id", *[count.cast(LONG).alias(issue) for issue, count in issues.items()]
    )
    # Duplicate visits have identical issues, so deduplicate the small result instead of the full input.
    return (
        issue_counts.unpivot("visit_id", list(issues), "issue", "amount")
        .filter("amount > 0")
        .distinct()
    )


def find_duplicate_purchases(visits: DataFrame) -> DataFrame:
    """Find purchase ids tracked more than once, with the surplus revenue from occurrences after the first."""
    purchases = explode_purchases(
        deduplicate_visits(filter_has_purchase(visits))
    ).filter(col("purchase_id") != "")
    first_revenue = min_by("revenue", when(~col("is_repeat"), col("visit_id")))
    purchase_stats = purchases.groupBy("purchase_id").agg(
        F.count("*").alias("occurrences"),
        count_if(~col("is_repeat")).alias("visit_count"),
        count_distinct("client_id").alias("client_count"),
        F.min("visit_id").alias("first_visit_id"),
        F.min("visit_date").alias("first_date"),
        F.max("visit_date").alias("last_date"),
        (F.sum("revenue") - first_revenue).alias("surplus_revenue"),
    )
    return purchase_stats.filter("occurrences > 1")


def find_mismatched_totals(visits: DataFrame) -> DataFrame:
    """Find purchases whose stated revenue or quantity does not match the sum over their products."""
    purchases = (
        explode_purchases(visits)
        .filter(~col("is_repeat"))
        .withColumn("products", get_product_positions())
        .withColumn("units", elements_at("products_quantity", "products", 0))
    )
    amounts = zip_with(
        elements_at("products_price", "products", 0.0),
        "units",
        lambda price, units: price * units,
    )
    product_totals = {
        "product_revenue": array_sum(amounts),
        "product_quantity": array_sum("units", "long"),
    }
    totals = with_pushdown_barrier(purchases, **product_totals).selectExpr(
        "visit_id",
        "purchase_id",
        "revenue AS stated_revenue",
        "product_revenue",
        "quantity AS stated_quantity",
        "product_quantity",
    )
    revenue_differs = (
        F.abs(col("stated_revenue") - col("product_revenue")) > REVENUE_TOLERANCE
    )
    quantity_differs = col("stated_quantity") != col("product_quantity")
    mismatch = (
        when(~quantity_differs, "revenue")
        .when(revenue_differs, "both")
        .otherwise("quantity")
    )
    # Duplicate visits yield identical rows, so deduplicate after filtering to shuffle only the mismatches.
    return (
        totals.filter(revenue_differs | quantity_differs)
        .distinct()
        .withColumn("mismatch", mismatch)
    )


def build_revenue_bridge(visits: DataFrame) -> DataFrame:
    """Reconcile each month's visit revenue with its revenue in the order table.

    Purchases are excluded for a missing PNR first, then for missing products. The rest are deduplicated by id,
    keeping the highest revenue and breaking ties by the last visit. That revenue is then reassigned from the
    visit's month to the month of the order's last payment, which is 1970-01 if the timestamp is missing.
    """
    purchases = explode_purchases(deduplicate_visits(filter_has_purchase(visits)))
    status = (
        when(col("pnr") == "", "no_pnr")
        .when(~has_products(), "no_products")
        .otherwise("eligible")
    )
    month_columns = month_of("visit_date").alias("month"), month_of(
        "purchased_at"
    ).alias("paid_in")
    classified = checkpoint(
        purchases.select(
            "purchase_id", "visit_id", "revenue", *month_columns, status.alias("fate")
        )
    )
    orders = (
        classified.filter("fate = 'eligible'")
        .groupBy("purchase_id")
        .agg(
            F.max(struct("revenue", "visit_id", "month")).alias("kept"),
            F.max("paid_in").alias("paid_in"),
        )
        .withColumn("moves", col("kept.month") != col("paid_in"))
    )
    unpivot_expr = "stack(2, kept.month, if(moves, 'moved_out', NULL), paid_in, if(moves, 'moved_in', 'stayed'))"
    entries = classified.select("month", "fate", "revenue").union(
        orders.selectExpr(unpivot_expr, "kept.revenue")
    )

    def sum_revenue(*statuses: str) -> Column:
        return F.sum(when(col("fate").isin(*statuses), col("revenue")).otherwise(0.0))

    purchase_statuses = ("no_pnr", "no_products", "eligible")
    order_statuses = ("stayed", "moved_in")
    return entries.groupBy("month").agg(
        count_if(col("fate").isin(*purchase_statuses)).alias("listed_purchases"),
        sum_revenue(*purchase_statuses).alias("listed_revenue"),
        *[
            sum_revenue(name).alias(f"{name}_revenue")
            for name in ("no_pnr", "no_products")
        ],
        (sum_revenue("eligible") - sum_revenue("stayed", "moved_out")).alias(
            "repeated_revenue"
        ),
        *[
            sum_revenue(name).alias(f"{name}_revenue")
            for name in ("moved_out", "moved_in")
        ],
        count_if(col("fate").isin(*order_statuses)).alias("order_count"),
        sum_revenue(*order_statuses).alias("order_revenue"),
    )


def find_alignment_differences(visits: DataFrame) -> DataFrame:
    """Return one row per order and column whose value differs between the default and corrected order tables."""
    purchase_visits = deduplicate_visits(filter_has_purchase(visits))
    alignments = {
        "usual_value": Alignment.COUNTER,
        "corrected_value": Alignment.POSITION,
    }
    parts = union_by_position(
        [
            order_parts(purchase_visits, alignment).withColumn("side", lit(side))
            for side, alignment in alignments.items()
        ]
    )

    def aggregate_side(side: str) -> Column:
        def get_side_column(name: str) -> Column:
            return when(col("side") == side, col(name))

        route = split_route(
            null_to_empty(F.min(get_side_column("first_route"))["route"])
        )
        counts = [F.sum(get_side_column(name)).cast(TEXT) for name in CATEGORIES]
        return F.array(
            *counts,
            *route,
            F.max(get_side_column("tariff")),
            F.max(get_side_column("type")),
        ).alias(side)

    column_names = lit([*CATEGORIES, "departure", "arrival", "tariff", "type"]).alias(
        "column_name"
    )
    differs = col("usual_value") != col("corrected_value")
    orders = (
        parts.groupBy("purchase_id")
        .agg(*map(aggregate_side, alignments))
        .filter(differs)
    )
    return orders.select(
        "purchase_id", inline(arrays_zip(column_names, *alignments))
    ).filter(differs)


def visit_array_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in each visit's parallel arrays."""
    return find_array_issues(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "product_categories"),
    )


def repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchases, which inflate product counts and revenue."""
    return find_duplicate_purchases(scan_table(spark, data_dir, "visits"))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases whose totals do not match their product line items."""
    return find_mismatched_totals(scan_table(spark, data_dir, "visits"))


def order_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down why the order table shows less revenue than the web analytics service."""
    return build_revenue_bridge(scan_table(spark, data_dir, "visits"))


def orders_alignment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order table values that would change under the corrected alignment."""
    return find_alignment_differences(scan_table(spark, data_dir, "visits"))


def _count_matching(array: str, condition: Callable[..., Column]) -> Column:
    return size(F.filter(array, condition))


def _array_length_range(prefix: str) -> Column:
    lengths = [size(name) for name in VISIT_SCHEMA.names if name.startswith(prefix)]
    return greatest(*lengths) - least(*lengths)
