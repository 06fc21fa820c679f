"""Test each business rule of the order table with a minimal visit. All bookings are synthetic."""

from datetime import date, datetime

import pytest

from fareloom.operators.orders import Alignment, build_orders
from fareloom.schemas import KEYED_ORDER_SCHEMA
from tests.samples import buyer, visit, visits

# One (purchases, products) tuple per visit. Each purchase ID is abbreviated to a single letter.
VISITS = [
    ("a", "a:AAA-BBB a:seat"),
    ("b", "b:AAA-BBB b:BBB-AAA"),
    ("c", "c:meal c:AAA-BBB"),
    ("de", "d:AAA-BBB e:BBB-AAA"),
    ("fg", "g:CCC-DDD f:AAA-BBB f:seat"),
    ("h", "z:meal h:AAA-BBB"),
    ("ii", "i:AAA-BBB"),
    ("j", "j:AAA-BBB"),
    ("j", "j:CCC-DDD"),
    ("m", ""),
    ("n", "n:AAA-AAA"),
    ("o", "o:AAA o:wifi"),
]

# Values are (tickets, seats, meals, departure, arrival, trip type).
EXPECTED_COMMON = {
    "a": (1, 1, 0, "AAA", "BBB", "OW"),
    "b": (2, 0, 0, "AAA", "BBB", "RT"),
    "d": (1, 0, 0, "AAA", "BBB", "RT"),
    "e": (1, 0, 0, "BBB", "AAA", "RT"),
    "i": (1, 0, 0, "AAA", "BBB", "OW"),
    "j": (2, 0, 0, "AAA", "BBB", "OW"),
    "n": (1, 0, 0, "AAA", "AAA", "RT"),
    "o": (1, 0, 0, "AAA", "", "OW"),
}
EXPECTED_BY_ALIGNMENT = {
    Alignment.COUNTER: {
        "c": (1, 0, 1, "", "", "OW"),
        "f": (2, 0, 0, "CCC", "DDD", "OW"),
        "g": (0, 1, 0, "", "", ""),
        "h": (0, 0, 1, "", "", ""),
    },
    Alignment.POSITION: {
        "c": (1, 0, 1, "AAA", "BBB", "OW"),
        "f": (1, 1, 0, "AAA", "BBB", "OW"),
        "g": (1, 0, 0, "CCC", "DDD", "OW"),
        "h": (1, 0, 0, "AAA", "BBB", "OW"),
    },
}


def key(letter):
    return f"{letter}&AB12&DOE"


@pytest.mark.parametrize("alignment", Alignment)
def test_orders_have_expected_product_counts_and_routes(spark, alignment):
    rows = [
        visit(
            visit_id,
            purchases=[*map(key, purchases)],
            products=[(key(p[0]), p[2:]) for p in products.split()],
        )
        for visit_id, (purchases, products) in enumerate(VISITS)
    ]
    orders = build_orders(visits(spark, rows + rows), alignment).collect()
    actual = {
        o.PaymentID: (o.ticket, o.seat, o.meal, o.departure, o.arrival, o.type)
        for o in orders
    }
    assert actual == EXPECTED_COMMON | EXPECTED_BY_ALIGNMENT[alignment]


def test_purchases_without_pnr_are_dropped_without_shifting_product_alignment(spark):
    purchase_ids = ["1", "2&&DOE", "3&AB12"]
    row = visit(
        1,
        purchases=purchase_ids,
        products=list(zip(purchase_ids, ["seat", "meal", "AAA-BBB"])),
    )
    (order,) = build_orders(visits(spark, [row])).collect()
    assert (order.PaymentID, order.LastName, order.ticket, order.seat) == (
        "3",
        "",
        1,
        0,
    )


def test_max_is_computed_per_column_across_visits(spark):
    before_midnight = datetime(2024, 10, 1, 23)
    after_midnight = datetime(2024, 10, 2, 1)
    rows = [
        buyer(
            1,
            purchase=key("a"),
            client_id=9,
            purchase_date_time=[before_midnight],
            products_variant=["promo"],
        ),
        buyer(
            2,
            purchase=key("a"),
            purchase_date_time=[after_midnight],
            purchase_revenue=[41.0],
            utm_source="email",
        ),
    ]
    (order,) = build_orders(visits(spark, rows)).collect()
    assert (order.visitID, order.clientID, order.Revenue) == (2, 9, 100)
    assert (order.tariff, order.UTMSource) == ("promo", "email")
    assert (order.purchaseDate, order.purchaseTime) == (date(2024, 10, 2), "23:00:00")


def test_missing_values_are_filled_with_defaults(spark):
    orders_df = build_orders(
        visits(
            spark,
            [buyer(1, traffic_source=None, purchase_revenue=[], purchase_date_time=[])],
        )
    )
    (order,) = orders_df.collect()
    assert (
        orders_df.schema.simpleString() == KEYED_ORDER_SCHEMA.simpleString()
        and None not in order
    )
    assert (order.Revenue, order.purchaseDate, order.purchaseTime) == (
        0,
        date(1970, 1, 1),
        "00:00:00",
    )


def test_counted_categories_are_configurable(spark):
    row = visit(
        1,
        purchases=[key("a")],
        products=[(key("a"), "wifi")] * 200,
        products_quantity=[3] * 200,
    )
    orders_df = build_orders(visits(spark, [row]), categories=["wifi"])
    assert orders_df.first().wifi == 200 and "seat" not in orders_df.columns
