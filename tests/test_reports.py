"""Boundary tests for reports and audits, with hand-computed expected results. All rows are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from fareloom.audits.loads import compute_daily_coverage, compute_settling_times
from fareloom.audits.mailings import find_misspelled_tags
from fareloom.audits.purchases import order_revenue_bridge
from fareloom.operators.orders import build_orders
from fareloom.reports import clients, mailings, purchases, sales
from fareloom.schemas import CATEGORIES, EXPORT_LINE_SCHEMA, REPORT_SCHEMA
from tests.comparing import assert_same_rows
from tests.samples import (
    buyer,
    format_export_line,
    make_df,
    make_mailing_lookups,
    make_report_row,
    values,
    visit,
    visits,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

NOON = datetime(2024, 5, 1, 12)


def may_date(day):
    return date(2024, 5, day)


def make_one_way_purchase(visit_id, route, time_offset, name="DOE"):
    return buyer(
        visit_id,
        purchase=f"{visit_id}&P&{name}",
        products_id=[route],
        purchase_date_time=[NOON + time_offset],
    )


def test_return_leg_matches_next_strictly_later_order_within_thirty_days(spark):
    rows = [
        make_one_way_purchase(1, "AAA-BBB", timedelta(0)),
        make_one_way_purchase(2, "BBB-AAA", timedelta(0)),
        make_one_way_purchase(3, "BBB-AAA", timedelta(seconds=1), name="ROE"),
        make_one_way_purchase(4, "BBB-AAA", timedelta(days=30, hours=11)),
        make_one_way_purchase(10, "BBB-AAA", timedelta(days=30, hours=11)),
        make_one_way_purchase(5, "AAA-BBB", timedelta(days=30, hours=12)),
    ]
    pairs_df = sales.match_one_way_pairs(build_orders(visits(spark, rows)))
    expected = [
        ("1&P&DOE", "10&P&DOE", 30),
        ("10&P&DOE", "5&P&DOE", 1),
        ("4&P&DOE", "5&P&DOE", 1),
    ]
    assert (
        values(pairs_df, "purchase_id", "return_purchase_id", "days_between")
        == expected
    )


def test_booking_spanning_all_salt_buckets_has_one_first_payment(spark):
    rows = [
        make_one_way_purchase(n, "AAA-BBB", timedelta(days=3 * (40 - n)))
        | {"purchase_revenue": [float(n)]}
        for n in range(41)
    ]
    (booking,) = sales.aggregate_followup_payments(
        build_orders(visits(spark, rows))
    ).collect()
    assert booking == ("P", "DOE", may_date(1), 40.0, 40, sum(range(40)), 0, 0, 3)


def test_median_price_handles_even_counts_odd_counts_and_ties(spark):
    prices_by_route = {
        "EVEN": [1, 2, 4, 9],
        "ODD": [1, 2, 9],
        "TIED": [1, 5, 5, 5],
        "HALVES": [1, 1, 4, 4],
        "FREE": [0, 0, 7],
    }
    rows = [
        visit(
            visit_id,
            products=[("", route)] * len(prices),
            products_price=[*map(float, prices)],
        )
        for visit_id, (route, prices) in enumerate(prices_by_route.items())
    ]
    medians = values(
        purchases.compute_ticket_price_stats(visits(spark, rows)),
        "route",
        "median_price",
    )
    assert dict(medians) == {"EVEN": 3, "ODD": 2, "TIED": 5, "HALVES": 2.5, "FREE": 7}


@pytest.mark.parametrize(("baskets", "found"), [(600, ["meal+seat"]), (601, [])])
def test_bundle_min_support_is_inclusive(spark, baskets, found):
    extras = [["meal", "seat"] if n < 3 else ["wifi"] for n in range(baskets)]
    rows = [
        visit(n, purchases=[str(n)], products=[(str(n), name) for name in names])
        for n, names in enumerate(extras)
    ]
    categories_df = make_df(spark, "category string", [(name,) for name in CATEGORIES])
    assert (
        values(
            purchases.find_frequent_extra_bundles(visits(spark, rows), categories_df),
            "bundle",
        )
        == found
    )


def test_identity_resolution_is_transitive_and_never_matches_hashes_to_bookings(spark):
    rows = [
        buyer(1, purchase="1&AB&DOE", client_id=3),
        buyer(2, purchase="2&AB&DOE", client_id=2, counter_user_id_hash="77"),
        visit(3, client_id=1, counter_user_id_hash="77"),
        visit(4, client_id=4, counter_user_id_hash="AB&DOE"),
        buyer(5, purchase="5&AB&", client_id=5, counter_user_id_hash="0"),
        buyer(6, purchase="6&AB&", client_id=6, counter_user_id_hash="0"),
    ]
    actual = values(
        clients.resolve_traveller_identities(visits(spark, rows)),
        "client_id",
        "traveller_id",
    )
    assert dict(actual) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_checkout_is_abandoned_only_after_three_full_days(spark):
    checkouts = [
        visit(client, may_date(day), client_id=client, goals_id=[104])
        for client, day in enumerate([1, 1, 2, 3])
    ]
    later_purchases = [
        buyer(10, may_date(4), client_id=0),
        buyer(11, may_date(5), client_id=1),
    ]
    abandoned_df = clients.find_abandoned_checkouts(
        visits(spark, checkouts + later_purchases)
    )
    assert values(abandoned_df, "client_id", "bought_later") == [(1, True), (2, False)]


def test_unsubscribe_spike_must_exceed_three_times_baseline(spark):
    def make_daily_row(mailing_id, day, delivered, unsubscribed):
        return make_report_row(
            mailing_id=mailing_id,
            report_date=f"{day}.5.2024",
            delivered=delivered,
            unsubscribed=unsubscribed,
        )

    baseline_rows = [
        make_daily_row(mailing_id, day, "10", "1")
        for mailing_id in ("at", "above")
        for day in range(1, 8)
    ]
    boundary_rows = [
        make_daily_row("at", 8, "100", "30"),
        make_daily_row("above", 8, "999999999999", "300000000000"),
    ]
    assert values(
        mailings.detect_unsubscribe_spikes(
            make_df(spark, REPORT_SCHEMA, baseline_rows + boundary_rows)
        ),
        "mailing_id",
    ) == ["above"]


def test_monthly_revenue_bridge_balances_and_reconciles_with_orders(spark, odd_data):
    bridge_df = order_revenue_bridge(spark, odd_data)
    deductions_expr = (
        "no_pnr_revenue + no_products_revenue + repeated_revenue + moved_out_revenue"
    )
    net_revenue_expr = f"listed_revenue - ({deductions_expr}) + moved_in_revenue"
    assert bridge_df.filter(f"abs({net_revenue_expr} - order_revenue) > 1e-6").isEmpty()
    monthly_df = sales.traffic_revenue_rollup(spark, odd_data).filter("depth = 1")
    expected = values(monthly_df, "purchase_month", "order_count", "revenue")
    assert_same_rows(
        values(
            bridge_df.filter("order_count > 0"), "month", "order_count", "order_revenue"
        ),
        expected,
    )
    assert expected[0][0] == "1970-01"


def test_settling_time_uses_last_change_and_ignores_unchanged_reexports(spark):
    restated = {"purchase_revenue": [5.0]}
    exported = [
        (4, buyer(1, may_date(1))),
        (4, buyer(2, may_date(1), **restated)),
        (4, buyer(4, may_date(2))),
        (11, buyer(4, may_date(2))),
    ]
    exported += [
        (4, buyer(3, may_date(1))),
        (11, buyer(3, may_date(1), **restated)),
        (18, buyer(3, may_date(1))),
        (4, visit(5, may_date(1))),
    ]
    lines_df = make_df(
        spark,
        EXPORT_LINE_SCHEMA,
        [
            (n, may_date(day), 1, format_export_line(row))
            for n, (day, row) in enumerate(exported)
        ],
    )
    settling_times_df = compute_settling_times(
        lines_df, visits(spark, [buyer(1, may_date(1)), buyer(2, may_date(1))])
    )
    assert_same_rows(
        settling_times_df.collect(),
        [(2, 1, 0, 1 / 3), (3, 1, 1, 2 / 3), (17, 1, 1, 1.0)],
    )


def test_homoglyph_has_edit_distance_one(spark):
    # The first tag has a Cyrillic letter in place of the Latin "e".
    tags = ["d\N{CYRILLIC SMALL LETTER IE}mo", " DEMO ", "demo", "de", "d"]
    visits_df = visits(
        spark, [visit(visit_id, utm_campaign=tag) for visit_id, tag in enumerate(tags)]
    )
    distances = values(
        find_misspelled_tags(visits_df, make_mailing_lookups(spark).campaign_map),
        "utm_campaign",
        "distance",
    )
    assert dict(distances) == {tags[0]: 1, " DEMO ": 0, "de": 2}


def test_daily_coverage_flags_low_volume_only_below_half_of_baseline(spark):
    counts = {1: 4, 8: 2, 15: 1}
    rows = [
        buyer(10 * day + n, may_date(day))
        for day, count in counts.items()
        for n in range(count)
    ]
    coverage = {
        row.visit_date.day: (row.usual_count, row.status)
        for row in compute_daily_coverage(visits(spark, rows)).collect()
    }
    assert [coverage[day] for day in (1, 2, 8, 15)] == [
        (None, "ok"),
        (None, "missing"),
        (4, "ok"),
        (3, "thin"),
    ]
