"""Intermediate steps of the visits-to-orders pipeline, for debugging how an order was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, explode, inline, lit, size

from fareloom.functions.arrays import array_has
from fareloom.functions.bookings import reverse_route, split_route, trip_type
from fareloom.functions.dates import purchase_date, purchase_time
from fareloom.operators.orders import (
    MAX_ATTRIBUTES,
    build_orders,
    group_by_purchase,
    order_parts,
    get_purchase_items,
    with_ticket_attributes,
)
from fareloom.operators.purchases import (
    explode_products,
    explode_purchases,
    filter_has_pnr,
    match_products,
)
from fareloom.operators.visits import filter_has_purchase, deduplicate_visits
from fareloom.plans.layouts import create_table
from fareloom.plans.order_builds import materialize_query
from fareloom.schemas import CATEGORIES, DOUBLE, LONG, TEXT, make_schema
from fareloom.sources.datasets import scan_table
from fareloom.sources.tables import Layout

_PURCHASE_COLUMNS = ("visit_id", "purchase_no", "purchase_id")
_PRODUCT_COLUMNS = (
    "visit_id",
    "product_no",
    "purchase_no",
    "purchase_id",
    "category",
    "product_id",
)
_TICKET_COLUMNS = ("visit_id", "item_no", "route")


def visit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per purchase listed in a visit."""
    return _load_purchases(spark, data_dir).select(
        "visit_id", "client_id", "visit_date", "purchase_id"
    )


def purchase_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's position in its visit and whether it duplicates an earlier entry in that visit."""
    return _load_purchases(spark, data_dir).select(*_PURCHASE_COLUMNS, "is_repeat")


def purchase_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment ID, PNR (booking code) and last name parsed from each purchase ID."""
    return _load_purchases(spark, data_dir).select(
        *_PURCHASE_COLUMNS, "payment_id", "pnr", "last_name"
    )


def purchase_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's values from the parallel arrays, using defaults where an array is too short."""
    return _load_purchases(spark, data_dir).select(
        *_PURCHASE_COLUMNS, "affiliation", "quantity", "revenue", "purchased_at"
    )


def purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's payment date alongside the start date of its visit."""
    purchase_date_col = purchase_date(col("purchased_at")).alias("purchase_date")
    return _load_purchases(spark, data_dir).select(
        *_PURCHASE_COLUMNS, "visit_date", purchase_date_col
    )


def purchase_clock_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time of day at which each purchase was paid."""
    return _load_purchases(spark, data_dir).select(
        *_PURCHASE_COLUMNS, purchase_time(col("purchased_at")).alias("purchase_time")
    )


def booked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that have a PNR. Only these become orders."""
    return filter_has_pnr(_load_purchases(spark, data_dir)).select(
        *_PURCHASE_COLUMNS, "pnr"
    )


def visit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product in each visit. `purchase_no` is null if the product matches no purchase."""
    visits = scan_table(spark, data_dir, "visits").filter(
        size("products_purchase_id") > 0
    )
    return explode_products(deduplicate_visits(visits)).select(*_PRODUCT_COLUMNS)


def matched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that match a purchase in the same visit."""
    return match_products(_load_purchase_visits(spark, data_dir)).select(
        *_PRODUCT_COLUMNS
    )


def item_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's item numbers: the visit-level array positions used to look up item values."""
    return get_purchase_items(_load_purchase_visits(spark, data_dir)).select(
        *_PURCHASE_COLUMNS, explode("items").alias("item_no")
    )


def ticket_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and fare of each ticket item."""
    return _load_tickets(spark, data_dir).select(*_TICKET_COLUMNS, "fare")


def ticket_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departure and arrival airports parsed from each ticket's route."""
    return (
        _load_tickets(spark, data_dir)
        .select(*_TICKET_COLUMNS)
        .withColumns(split_route("route")._asdict())
    )


def ticket_return_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reverse of each ticket's route."""
    return _load_tickets(spark, data_dir).select(
        *_TICKET_COLUMNS, reverse_route("route").alias("way_back")
    )


def tickets_with_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets whose reverse route appears among the products of the same visit."""
    return (
        _load_tickets(spark, data_dir)
        .filter(array_has("products_id", reverse_route("route")))
        .select(*_TICKET_COLUMNS)
    )


def ticket_trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ticket as one-way or part of a round trip."""
    return _load_tickets(spark, data_dir).select(
        *_TICKET_COLUMNS, trip_type(col("route"), "products_id").alias("trip_type")
    )


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of purchase entries merged into each order and the order's total item count."""
    count_exprs = {"listing_count": lit(1), "item_count": sum(map(col, CATEGORIES))}
    parts = order_parts(_load_purchase_visits(spark, data_dir)).withColumns(count_exprs)
    return group_by_purchase(
        parts, **{name: F.sum(name) for name in count_exprs}
    ).select("purchase_id", *count_exprs)


def order_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's ID components and per-column maxima, which may come from different visits."""
    return current_orders(spark, data_dir).select(
        "purchase_id", "PaymentID", "PNR", "LastName", *MAX_ATTRIBUTES
    )


def order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's item count per category."""
    return current_orders(spark, data_dir).select("purchase_id", *CATEGORIES)


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's route, which is empty if its first item is not a ticket."""
    return current_orders(spark, data_dir).select("purchase_id", "departure", "arrival")


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the order build, returning every order with its purchase ID without writing a table."""
    return build_orders(scan_table(spark, data_dir, "visits"))


def stored_route_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize sales per route and trip type with a SQL query over the orders, then read the table back."""
    schema = make_schema(
        departure=TEXT, arrival=TEXT, trip_type=TEXT, order_count=LONG, revenue=DOUBLE
    )
    table = create_table(
        spark, "route-sales", Layout(schema, order_by=("departure", "arrival"))
    )
    sql = "SELECT departure, arrival, type, count(*), sum(Revenue) FROM {orders} GROUP BY ALL"
    materialize_query(sql, table, orders=current_orders(spark, data_dir))
    return table.read()


def _load_purchase_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_visits(
        filter_has_purchase(scan_table(spark, data_dir, "visits"))
    )


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_purchases(_load_purchase_visits(spark, data_dir))


def _load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    exploded_tickets = inline(arrays_zip("tickets", "routes", "fares")).alias(
        "item_no", "route", "fare"
    )
    return with_ticket_attributes(
        get_purchase_items(_load_purchase_visits(spark, data_dir))
    ).select("visit_id", "products_id", exploded_tickets)
