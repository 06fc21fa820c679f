"""Build orders from visits: one row per purchase id, with product counts, route, revenue and source.

Each listed purchase is first pre-aggregated within its visit's row into an *order part*. Parts merge using only sum,
max and min, so Spark can partially aggregate them before the shuffle and a stream can merge them incrementally.
"""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    element_at,
    get,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from fareloom.functions.arrays import array_sum, count_equal, elements_at
from fareloom.functions.bookings import split_purchase_key, split_route, trip_type
from fareloom.functions.dates import purchase_date, purchase_time
from fareloom.functions.numbers import max_per_column, sums
from fareloom.functions.text import null_to_empty, sql_literal
from fareloom.operators.frames import select_fields
from fareloom.operators.purchases import (
    explode_purchases,
    filter_has_pnr,
    has_products,
    get_product_positions,
)
from fareloom.operators.visits import filter_has_purchase, deduplicate_visits
from fareloom.schemas import CATEGORIES, TICKET, make_order_schema

# Order columns that are each aggregated independently as the maximum over the order's parts.
MAX_ATTRIBUTES = (
    "visitID",
    "clientID",
    "TrafficSource",
    "UTMSource",
    "UTMCampaign",
    "Revenue",
    "tariff",
    "type",
    "purchaseDate",
    "purchaseTime",
)


class Alignment(Enum):
    """Strategy for mapping a purchase's items to positions in the product arrays."""

    # Items are numbered sequentially across the visit's purchases, and item n is read from position n.
    # The route comes from the first item, ticket or not. This is the order table's historical behavior, and
    # it is correct as long as products are listed in purchase order and all belong to a purchase.
    COUNTER = "counter"
    # Each item is read from its product's actual position, and the route comes from the first ticket.
    POSITION = "position"


def build_orders(
    visits_df: DataFrame,
    alignment: Alignment = Alignment.COUNTER,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Build the order table, with `purchase_id` as the first column, from visits that may contain exact duplicates."""
    parts_df = order_parts(
        deduplicate_visits(filter_has_purchase(visits_df)), alignment, categories
    )
    return group_by_purchase(parts_df, categories)


def get_purchase_items(
    visits_df: DataFrame, alignment: Alignment = Alignment.COUNTER
) -> DataFrame:
    """Return the purchases that have products, with their product array positions in `items`."""
    if alignment is Alignment.POSITION:
        purchases_df = explode_purchases(visits_df).filter(~col("is_repeat"))
        item_positions = get_product_positions()
    else:
        item_counts = transform(
            "purchase_id",
            lambda purchase_id: count_equal("products_purchase_id", purchase_id),
        )
        purchases_df = explode_purchases(visits_df.withColumn("_sizes", item_counts))
        purchase_no = col("purchase_no")
        offset = array_sum(F.slice("_sizes", 1, purchase_no - 1), "int")
        item_positions = sequence(
            offset + 1, offset + element_at("_sizes", purchase_no)
        )
    return (
        purchases_df.filter(has_products())
        .withColumn("items", item_positions)
        .drop("_sizes")
    )


def with_ticket_attributes(purchases_df: DataFrame) -> DataFrame:
    """Add the `categories` of a purchase's `items`, the positions of its `tickets`, and their `routes` and `fares`."""
    ticket_positions = F.filter(
        "items",
        lambda position: try_element_at("products_category1", position) == TICKET,
    )
    return purchases_df.withColumn("tickets", ticket_positions).withColumns(
        {
            "categories": elements_at("products_category1", "items", ""),
            "routes": elements_at("products_id", "tickets", ""),
            "fares": elements_at("products_variant", "tickets", ""),
        }
    )


def order_parts(
    visits_df: DataFrame,
    alignment: Alignment = Alignment.COUNTER,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute a partial order aggregate for each listed purchase. `visits_df` must be deduplicated."""
    purchases_df = with_ticket_attributes(
        filter_has_pnr(get_purchase_items(visits_df, alignment))
    )
    trip_types = transform(
        array_distinct("routes"), lambda route: trip_type(route, "products_id")
    )
    purchased_at = col("purchased_at")
    derived_cols = {
        "trip_types": trip_types,
        "purchaseDate": purchase_date(purchased_at),
        "purchaseTime": purchase_time(purchased_at),
        "first_route": _route_candidate(alignment),
    }
    return purchases_df.withColumns(derived_cols).selectExpr(
        "purchase_id",
        "visit_id AS visitID",
        "client_id AS clientID",
        "coalesce(traffic_source, '') AS TrafficSource",
        "coalesce(utm_source, '') AS UTMSource",
        "coalesce(utm_campaign, '') AS UTMCampaign",
        *[
            f"bigint(size(filter(categories, c -> c = {sql_literal(name)}))) AS `{name}`"
            for name in categories
        ],
        "revenue AS Revenue",
        "coalesce(array_max(fares), '') AS tariff",
        "coalesce(array_max(trip_types), '') AS type",
        "purchaseDate",
        "purchaseTime",
        "first_route",
    )


def group_by_purchase(
    parts_df: DataFrame, categories: Sequence[str] = CATEGORIES, **more: Column
) -> DataFrame:
    """Aggregate order parts across visits into one order per full purchase id. `more` adds extra aggregates."""
    extra_aggs = [
        value.alias(name)
        for name, value in {"first_route": F.min("first_route"), **more}.items()
    ]
    key = split_purchase_key("purchase_id")
    route = split_route(null_to_empty("first_route.route"))
    orders_df = (
        parts_df.groupBy("purchase_id")
        .agg(*max_per_column(*MAX_ATTRIBUTES), *sums(*categories), *extra_aggs)
        .withColumns(
            {
                "PaymentID": key.payment_id,
                "PNR": key.pnr,
                "LastName": key.last_name,
                **route._asdict(),
            }
        )
    )
    return select_fields(
        orders_df, ["purchase_id", *make_order_schema(categories).names, *more]
    )


def _route_candidate(alignment: Alignment) -> Column:
    """Return an order part's route candidate, or null if it has none. The order uses the minimum candidate."""
    route = get("routes", 0)
    if alignment is Alignment.COUNTER:
        route = when(get("categories", 0) == TICKET, route).otherwise("")
    return when(
        route.isNotNull(), struct("visit_id", "purchase_no", route.alias("route"))
    )
