"""Test that sketch estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from fareloom.reports import sketches
from tests.comparing import sql_rows
from tests.samples import make_mailing_lookups


@pytest.fixture(params=["shop_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_unique_clients_is_within_tolerance(spark, data_dir):
    sql = """SELECT ['month_source', 'month', 'source', 'total'][1 + grouping(m, s)], coalesce(m, '(all)'),
                    coalesce(s, '(all)'), count(DISTINCT visit_date), count(DISTINCT client_id)
             FROM (SELECT *, strftime(visit_date, '%Y-%m') AS m, coalesce(traffic_source, '') AS s FROM visits)
             GROUP BY CUBE (m, s)"""
    exact = {
        row[:4]: pytest.approx(row[4], rel=0.03) for row in sql_rows(sql, data_dir)
    }
    assert {
        row[:4]: row[4]
        for row in sketches.approx_unique_clients(spark, data_dir).collect()
    } == exact


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = """SELECT strftime(visit_date, '%Y-%m'), coalesce(traffic_source, ''), list(amount ORDER BY amount)
             FROM (SELECT *, unnest(purchase_revenue) AS amount FROM (SELECT DISTINCT * FROM visits)) GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in sql_rows(sql, data_dir)}
    estimates = sketches.approx_revenue_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.value_count for row in estimates} == {
        key: len(amounts) for key, amounts in exact.items()
    }
    for row in estimates:
        amounts, tolerance = (
            exact[row[:2]],
            1 + row.value_count / sketches.QUANTILE_ACCURACY,
        )
        for name, quantile in sketches.QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.value_count
                <= max_rank + tolerance
            )


def test_overlap_is_exact_for_small_audiences(spark, data_dir):
    sql = """SELECT utm_campaign, list(client_id) FROM visits SEMI JOIN campaign_map USING (utm_campaign)
             WHERE utm_campaign <> '' GROUP BY ALL ORDER BY 1"""
    audiences = [(tag, set(clients)) for tag, clients in sql_rows(sql, data_dir)]
    exact = [
        (a, b, len(clients_a | clients_b), len(clients_a & clients_b))
        for (a, clients_a), (b, clients_b) in combinations(audiences, 2)
    ]
    assert sorted(sketches.approx_campaign_overlap(spark, data_dir).collect()) == exact


def test_estimates_are_within_tolerance_beyond_sketch_capacity(spark):
    visits_df = spark.range(400_000).selectExpr(
        "id % 300000 AS client_id",
        "if(id < 200000, 'spring', 'demo') AS utm_campaign",
        "date_add(DATE '2024-01-01', int(id % 7)) AS visit_date",
        "'ad' AS traffic_source",
    )
    (overlap,) = sketches.estimate_audience_overlaps(
        visits_df, make_mailing_lookups(spark).campaign_map
    ).collect()
    assert overlap[2:] == pytest.approx((300_000, 100_000), abs=9_000)
    total = (
        sketches.estimate_unique_visitors(
            sketches.build_daily_visitor_sketches(visits_df)
        )
        .filter("scope = 'total'")
        .first()
    )
    assert (total.day_count, total.client_estimate) == (
        7,
        pytest.approx(300_000, rel=0.03),
    )
