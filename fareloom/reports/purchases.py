"""Flattened tables and price statistics built directly from the purchase and product arrays of visits."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    col,
    collect_set,
    explode,
    lit,
    product,
    size,
    sort_array,
    when,
)

from fareloom.functions.arrays import count_equal, element_or_default, positions_of
from fareloom.functions.dates import month_of, purchase_date, purchase_time
from fareloom.functions.numbers import safe_divide
from fareloom.operators.frames import create_empty_df
from fareloom.operators.hot_keys import scan_groups, sum_after, sum_before
from fareloom.operators.purchases import (
    PRODUCT_FIELDS,
    explode_purchases,
    match_products,
)
from fareloom.operators.visits import filter_has_purchase, deduplicate_visits
from fareloom.schemas import DOUBLE, INT, LONG, TEXT, TICKET, make_schema
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

_BUNDLE_SCHEMA = make_schema(
    bundle=TEXT, bundle_size=INT, basket_count=LONG, support=DOUBLE, lift=DOUBLE
)


def flatten_purchases(visits: DataFrame) -> DataFrame:
    """Return one row per purchase entry, including those excluded from orders for lacking products or a PNR."""
    return explode_purchases(deduplicate_visits(filter_has_purchase(visits))).select(
        "visit_id",
        "purchase_no",
        "client_id",
        "purchase_id",
        "payment_id",
        "pnr",
        "last_name",
        "affiliation",
        "quantity",
        "revenue",
        purchase_date(col("purchased_at")).alias("purchase_date"),
        purchase_time(col("purchased_at")).alias("purchase_time"),
        count_equal("products_purchase_id", col("purchase_id"))
        .cast(LONG)
        .alias("product_count"),
    )


def flatten_sold_products(visits: DataFrame) -> DataFrame:
    """Return one row of product fields for each product that matches a purchase in the same visit."""
    sold_products = match_products(deduplicate_visits(filter_has_purchase(visits)))
    return sold_products.select(
        "visit_id",
        "product_no",
        "purchase_no",
        "purchase_id",
        *PRODUCT_FIELDS,
        "purchased_at"
    )


def aggregate_sales_by_category(visits: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate monthly units and sales by category; `known` flags categories counted in the order table."""
    sales = checkpoint(
        match_products(deduplicate_visits(filter_has_purchase(visits)))
        .groupBy(month_of("visit_date").alias("visit_month"), "category")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum(col("price") * col("quantity")).alias("amount"),
        )
    )
    monthly_totals = sales.groupBy("visit_month").agg(
        F.sum("amount").alias("month_amount")
    )
    return (
        sales.join(monthly_totals, "visit_month")
        .join(categories.withColumn("listed", lit(True)), "category", "left")
        .select(
            "visit_month",
            "category",
            col("listed").isNotNull().alias("known"),
            "product_count",
            "units",
            "amount",
            safe_divide("amount", "month_amount").alias("amount_share"),
        )
    )


def compute_ticket_price_stats(visits: DataFrame) -> DataFrame:
    """Compute the min, max, mean and exact median of positive ticket prices per route and fare.

    The median is derived from a price histogram's cumulative counts to avoid collecting a route's prices.
    """
    position = col("position")
    price = col("price")
    count = col("count")
    histogram = (
        deduplicate_visits(visits.filter(array_contains("products_category1", TICKET)))
        .withColumn("position", explode(positions_of("products_category1", TICKET)))
        .select(
            element_or_default("products_id", position, "").alias("route"),
            element_or_default("products_variant", position, "").alias("tariff"),
            element_or_default("products_price", position, 0.0).alias("price"),
        )
        .filter("route != '' AND price > 0")
        .groupBy("route", "tariff", "price")
        .count()
    )
    ranked = scan_groups(
        histogram,
        ["route", "tariff"],
        ["price"],
        cheaper=sum_before(count),
        dearer=sum_after(count),
    )
    median_candidate = when(F.abs(col("cheaper") - col("dearer")) <= count, price)
    return ranked.groupBy("route", "tariff").agg(
        F.sum(count).alias("ticket_count"),
        F.min(price).alias("min_price"),
        avg(median_candidate).alias("median_price"),
        F.max(price).alias("max_price"),
        (F.sum(price * count) / F.sum(count)).alias("mean_price"),
    )


def find_frequent_extra_bundles(
    visits: DataFrame, categories: DataFrame, support_denominator: int = 200
) -> DataFrame:
    """Find itemsets of two or more extras with support >= `1 / support_denominator`, and compute their lift."""
    extras = categories.filter(col("category") != TICKET).select(
        "category", col("category").alias("extra")
    )
    products = (
        match_products(visits)
        .filter(col("purchase_id") != "")
        .join(extras, "category", "left")
    )
    # Basket size is bounded by the number of known extras, regardless of the purchase's product count.
    baskets = checkpoint(
        products.groupBy("purchase_id")
        .agg(collect_set("extra").alias("items"))
        .select("items")
    )
    total_baskets = baskets.count()
    if not total_baskets:
        return create_empty_df(visits.sparkSession, _BUNDLE_SCHEMA)

    # Subtract 0.5 from the minimum count so that rounding inside FP-growth cannot shift the threshold.
    min_count = -(-total_baskets // support_denominator)
    itemsets = checkpoint(
        FPGrowth(minSupport=(min_count - 0.5) / total_baskets).fit(baskets).freqItemsets
    )
    exploded_itemsets = itemsets.withColumn("extra", explode("items"))
    item_supports = exploded_itemsets.filter(size("items") == 1).select(
        "extra", (col("freq") / total_baskets).alias("alone")
    )
    support = col("basket_count") / total_baskets
    return (
        exploded_itemsets.filter(size("items") > 1)
        .join(item_supports, "extra")
        .groupBy(
            array_join(sort_array("items"), "+").alias("bundle"),
            size("items").alias("bundle_size"),
            col("freq").alias("basket_count"),
        )
        .agg(product("alone").alias("by_chance"))
        .withColumns({"support": support, "lift": support / col("by_chance")})
        .select(*_BUNDLE_SCHEMA.names)
    )


def purchases_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase entry in the visits table."""
    return flatten_purchases(scan_table(spark, data_dir, "visits"))


def order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product sold, with its purchase ID."""
    return flatten_sold_products(scan_table(spark, data_dir, "visits"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales per product category, including categories not counted in the order table."""
    return aggregate_sales_by_category(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "product_categories"),
    )


def route_fare_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticket price statistics per route and fare."""
    return compute_ticket_price_stats(scan_table(spark, data_dir, "visits"))


def extras_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bundle candidates: extras bought together in at least 0.5% of purchases."""
    return find_frequent_extra_bundles(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "product_categories"),
    )
