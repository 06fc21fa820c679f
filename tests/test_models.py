"""Test that each model beats its baseline on holdout data, avoids data leakage and handles edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, transform, when, xxhash64

from fareloom.definitions import load_definition
from fareloom.models import (
    demand,
    destinations,
    open_rates,
    propensity,
    robots,
    segments,
    uplift,
)
from fareloom.schemas import REPORT_SCHEMA
from fareloom.sources.datasets import TABLE_SCHEMAS, scan_table
from tests.comparing import assert_matches_sql, sql_rows
from tests.samples import (
    buyer,
    make_df,
    make_mailing_lookups,
    make_report_row,
    values,
    visit,
    visits,
)


def roc_auc(rows, label_col):
    positive, negative = (
        np.array([row.score for row in rows if row[label_col] == label])
        for label in (True, False)
    )
    return (np.sign(positive[:, None] - negative).mean() + 1) / 2


def scores_by_id(rows):
    return {row[0]: row[-1] for row in rows}


def test_purchase_propensity_ranks_future_buyers_higher_without_leakage(
    spark, shop_data
):
    scored = propensity.purchase_propensity(spark, shop_data).collect()
    sql = """SELECT client_id, count(DISTINCT visit_id) FILTER (visit_date <= '2024-09-06') AS past,
                    bool_or(len(purchase_id) > 0 AND visit_date BETWEEN '2024-09-07' AND '2024-10-04')
             FROM visits GROUP BY ALL HAVING past > 0 ORDER BY 1"""
    assert sorted(row[:3] for row in scored) == sql_rows(sql, shop_data)
    assert roc_auc(scored, "bought") > 0.8

    history_df = scan_table(spark, shop_data, "visits").where(
        col("visit_date") <= propensity.PURCHASE_CUTOFF
    )
    rescored = propensity.score_purchase_propensity(
        history_df, propensity.PURCHASE_CUTOFF
    ).collect()
    assert scores_by_id(rescored) == pytest.approx(scores_by_id(scored), abs=1e-8)


def test_luggage_propensity_ranks_luggage_buyers_higher_without_leakage(
    spark, shop_data
):
    scored = propensity.luggage_propensity(spark, shop_data).collect()
    assert roc_auc(scored, "has_luggage") > 0.73

    is_holdout = col("visit_date") >= propensity.LUGGAGE_SCORING_START_DATE
    masked_categories = transform(
        "products_category1",
        lambda c: when(is_holdout & (c != "ticket"), "meal").otherwise(c),
    )
    masked_df = scan_table(spark, shop_data, "visits").withColumn(
        "products_category1", masked_categories
    )
    rescored = propensity.score_luggage_propensity(
        masked_df, propensity.LUGGAGE_SCORING_START_DATE
    ).collect()
    assert scores_by_id(rescored) == pytest.approx(scores_by_id(scored), abs=1e-8)


def test_open_rate_model_beats_constant_baseline_without_leakage(spark, shop_data):
    scored = open_rates.mailing_open_model(spark, shop_data).collect()
    actual, predicted = np.array([row[1:] for row in scored]).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.7 * np.abs(actual - np.median(actual)).mean()
    )

    is_holdout = col("mailing_id").isin(list(scores_by_id(scored)))
    report_df = scan_table(spark, shop_data, "mailing_report")
    masked_df = report_df.withColumn(
        "opened", when(is_holdout, "0").otherwise(col("opened"))
    )
    rescored = open_rates.predict_open_rates(
        masked_df, open_rates.PREDICTION_START_DATE
    ).collect()
    assert scores_by_id(rescored) == pytest.approx(scores_by_id(scored), abs=1e-8)


def test_segments_converge_to_compact_clusters(spark, shop_data):
    buyers = segments.client_segments(spark, shop_data).collect()
    labels = np.array([row.segment for row in buyers])
    log_features = np.log1p([row[1:5] for row in buyers])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    distances = np.array(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() > 0.98
    assert np.choose(labels, distances).sum() < 0.5 * (points**2).sum()


def test_recommendations_exclude_past_destinations_and_beat_popularity_baseline(
    spark, shop_data
):
    sql = """SELECT DISTINCT visit_date <= '2024-07-31', client_id,
                    split_part(products_id[list_position(products_category1, 'ticket')], '-', 2) AS destination
             FROM visits WHERE destination <> '' ORDER BY destination"""
    train = defaultdict(list)
    holdout = defaultdict(list)
    recommended = defaultdict(set)
    for is_train, client, destination in sql_rows(sql, shop_data):
        (train if is_train else holdout)[client].append(destination)
    for client, _, destination in destinations.destination_recommendations(
        spark, shop_data
    ).collect():
        recommended[client].add(destination)
    assert recommended.keys() == train.keys()
    assert all(
        len(recommended[client].difference(history)) == 3
        for client, history in train.items()
    )

    popular = [
        name
        for name, _ in Counter(
            name for history in train.values() for name in history
        ).most_common()
    ]
    baseline = {
        client: {*[name for name in popular if name not in history][:3]}
        for client, history in train.items()
    }
    hits, baseline_hits = (
        sum(not recs[c].isdisjoint(holdout[c]) for c in train)
        for recs in (recommended, baseline)
    )
    assert hits >= 1.2 * baseline_hits


def test_recommendations_are_limited_to_remaining_candidates(spark):
    routes = [(1, "AAA-BBB"), (1, "AAA-CCC"), (2, "AAA-BBB"), (3, "AAA")]
    rows = [
        buyer(visit_id, client_id=client, products_id=[route])
        for visit_id, (client, route) in enumerate(routes)
    ]
    assert destinations.recommend_destinations(
        visits(spark, rows), date(2024, 10, 1)
    ).collect() == [(2, 1, "CCC")]


def test_forecast_beats_naive_baseline_without_leakage(spark, shop_data):
    sql = """SELECT route, date_trunc('week', visit_date + 2)::DATE - 2, count(DISTINCT visit_id)
             FROM (SELECT *, unnest(products_id) AS route, unnest(products_category1) AS category FROM visits)
             WHERE category = 'ticket' GROUP BY ALL"""
    booking_counts = Counter({row[:2]: row[2] for row in sql_rows(sql, shop_data)})
    forecasts = demand.route_demand_forecast(spark, shop_data).collect()
    assert all(
        week.actual == booking_counts[week[:2]] and week.forecast >= 0
        for week in forecasts
    )
    baseline_sse = sum(
        (week.actual - booking_counts[week.route, date(2024, 8, 31)]) ** 2
        for week in forecasts
    )
    assert (
        sum((week.actual - week.forecast) ** 2 for week in forecasts)
        < 0.7 * baseline_sse
    )

    history_df = scan_table(spark, shop_data, "visits").where(
        "visit_date <= '2024-09-06'"
    )
    recomputed = demand.forecast_routes(history_df, date(2024, 9, 6)).collect()
    assert {w[:2]: w.forecast for w in recomputed} == pytest.approx(
        {w[:2]: w.forecast for w in forecasts}, abs=1e-8
    )


def test_forecast_tracks_downward_trend_on_high_volume_routes(spark):
    # Bookings decline by 1% per day, and route A accounts for two thirds of them.
    declining_df = spark.range(140).selectExpr(
        "int(id) AS day", "explode(sequence(1, int(900 * pow(0.99, id)))) AS n"
    )
    bookings_df = declining_df.selectExpr(
        "day * 1000 + n AS visit_id",
        "DATE '2024-01-01' + day AS visit_date",
        "array('ticket') AS products_category1",
        "array(if(n % 3 = 0, 'B', 'A')) AS products_id",
    )
    forecasts = demand.forecast_routes(
        bookings_df, date(2024, 1, 1) + timedelta(days=111)
    ).collect()
    assert len(forecasts) == 8 and all(
        week.forecast == pytest.approx(week.actual, rel=0.1) for week in forecasts
    )


def test_uplift_recovers_simulated_effects_with_and_without_holdout_group(spark):
    rng = random.Random(3)
    start_date = date(2024, 1, 1)
    rows = []
    recipient_rows = []

    def add_visit(has_purchase, client, day, **fields):
        rows.append(
            (buyer if has_purchase else visit)(
                len(rows), start_date + timedelta(days=day), client_id=client, **fields
            )
        )

    # The purchase rate doubles for all clients from day 70, when three campaigns are sent. "spring" has a holdout
    # group and "checkin" does not; both add one order per two treated clients. "demo" has no effect.
    for client in range(1200):
        for day in range(90):
            if rng.random() < 0.1:
                add_visit(rng.random() < (0.3 if day >= 70 else 0.15), client, day)
        if client < 400:
            recipient_rows.append(
                (client, "m1", start_date + timedelta(days=70), client >= 200)
            )
            if client < 200:
                add_visit(client % 2, client, 70, utm_campaign="spring")
        else:
            campaign = ["checkin", "demo", "", ""][client % 4]
            add_visit(rng.random() < 0.3, client, 70, utm_campaign=campaign)
            if client % 8 == 0:
                add_visit(True, client, 72)
    report_df = make_df(spark, REPORT_SCHEMA, [make_report_row(delivered="1000")])
    recipients_df = make_df(spark, TABLE_SCHEMAS["mailing_recipients"], recipient_rows)
    estimates = uplift.estimate_uplift(
        report_df,
        visits(spark, rows),
        make_mailing_lookups(spark).campaign_map,
        recipients_df,
    ).collect()
    by_campaign = {row.utm_campaign: row for row in estimates}
    for campaign, method, true_effect in [
        ("spring", "held_out", 100),
        ("checkin", "matched", 100),
        ("demo", "matched", 0),
    ]:
        assert by_campaign[campaign].method == method
        assert (
            abs(by_campaign[campaign].extra_orders - true_effect)
            < 2 * by_campaign[campaign].standard_error
            < 35
        )
    assert by_campaign["spring"].extra_per_1000_delivered == pytest.approx(
        by_campaign["spring"].extra_orders, rel=0.02
    )


def test_placebo_campaigns_show_no_significant_uplift(spark, large_data):
    bucket = pmod(xxhash64("visit_id"), lit(20))
    placebo = when(bucket == 0, "spring").when(bucket == 1, "demo")
    tagged_df = scan_table(spark, large_data, "visits").withColumn(
        "utm_campaign", placebo
    )
    unused_campaign, *estimates = sorted(
        uplift.estimate_uplift(
            make_df(spark, REPORT_SCHEMA, []), tagged_df, make_mailing_lookups(spark)[0]
        ).collect()
    )
    assert all(
        abs(row.extra_orders) < 3 * row.standard_error and row.measured_clients > 4000
        for row in estimates
    )
    assert (unused_campaign.reached_clients, unused_campaign.extra_orders) == (0, None)


@pytest.mark.parametrize("n_robots", [0, 16, 80])
def test_robots_are_detected_regardless_of_prevalence(spark, n_robots):
    # Synthetic scrapers and card testers among 1,500 normal clients.
    rows = [
        (visit if n % 5 else buyer)(n, client_id=n % 1500, goals_id=[101] * (1 + n % 7))
        for n in range(2000)
    ]
    expected = {}
    for client in range(-n_robots, 0):
        if client % 2:
            rows += [
                visit(len(rows) + n, client_id=client, goals_id=[101] * 90)
                for n in range(60)
            ]
            expected[client] = "peak_daily_visits, goals_per_visit"
        else:
            rows.append(
                visit(
                    len(rows),
                    client_id=client,
                    purchases=[f"{n}&&NAME{n}" for n in range(70)],
                )
            )
            expected[client] = ", ".join(robots.SIGNALS[2:])
    suspects_df = robots.score_clients(visits(spark, rows)).where("is_suspect")
    assert dict(values(suspects_df, "client_id", "reasons")) == expected


def test_robot_classifier_generalizes_to_holdout_reviews(spark, large_data):
    table_names = "unfiltered_visits", "visit_starts", "client_reviews"
    visits_df, starts_df, reviews_df = (
        scan_table(spark, large_data, name) for name in table_names
    )
    is_holdout = pmod(xxhash64("client_id"), lit(3)) == 0
    scored_df = robots.score_by_reviews(
        visits_df, starts_df, reviews_df.where(~is_holdout)
    )
    holdout_rows = scored_df.join(
        reviews_df.where(is_holdout).dropna(), "client_id"
    ).collect()
    assert roc_auc(holdout_rows, "is_robot") > 0.9
    assert np.mean([row.is_suspect for row in holdout_rows if row.is_robot]) > 0.7
    assert np.mean([row.is_suspect for row in holdout_rows if not row.is_robot]) < 0.05


def test_robot_detection_flags_under_one_percent_of_clients(spark, shop_data):
    flags = values(robots.robot_client_detection(spark, shop_data), "is_suspect")
    assert 0 < sum(flags) < 0.01 * len(flags)


@pytest.mark.parametrize(
    "query",
    [
        propensity.purchase_propensity,
        propensity.luggage_propensity,
        open_rates.mailing_open_model,
        segments.client_segments,
        destinations.destination_recommendations,
        demand.route_demand_forecast,
        robots.robot_client_detection,
        robots.reviewed_robot_scores,
    ],
)
def test_edge_case_rows_produce_no_nulls(spark, odd_data, query):
    result = query(spark, odd_data).toPandas()
    assert len(result) > 0 and not result.isna().any(axis=None)


@pytest.mark.parametrize(
    ("query", "learned", "facts"),
    [
        (propensity.luggage_propensity, "score", "luggage_outcomes"),
        (open_rates.mailing_open_model, "predicted_rate", "new_mailing_open_rates"),
        (segments.client_segments, "segment", "buyer_traits"),
        (demand.route_demand_forecast, "forecast", "route_week_bookings"),
    ],
)
def test_non_prediction_columns_match_reference_sql(
    spark, odd_data, query, learned, facts
):
    assert_matches_sql(
        query(spark, odd_data).drop(learned), load_definition(facts), odd_data
    )


@pytest.mark.parametrize("rows", [[], [buyer(1, date(2024, 9, 1))]])
def test_models_handle_empty_and_single_row_input(spark, rows):
    visits_df = visits(spark, rows)
    cutoff = date(2024, 9, 1)
    for result_df in (
        propensity.score_purchase_propensity(visits_df, cutoff),
        propensity.score_luggage_propensity(visits_df, cutoff),
        segments.segment_buyers(visits_df),
        demand.forecast_routes(visits_df, cutoff, weeks=1),
        robots.score_clients(visits_df),
    ):
        assert len(result_df.dropna().collect()) == len(rows)
