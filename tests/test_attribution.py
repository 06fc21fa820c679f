"""Tests for Markov attribution against a brute-force reference, and for journeys too long for a single task."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest

from fareloom.operators.markov import compute_removal_losses
from fareloom.reports.attribution import (
    get_top_conversion_paths,
    markov_attribution,
    compute_removal_effects,
)
from tests.comparing import assert_same_rows, sql_rows
from tests.samples import buyer, make_df, visit, visits

START, BOUGHT, LOST = object(), object(), object()


def brute_force_effects(data_dir):
    sql = """SELECT DISTINCT client_id, visit_date, visit_id, coalesce(traffic_source, ''), len(purchase_id) > 0
             FROM visits ORDER BY ALL"""
    transitions = Counter()
    for _, touchpoints in groupby(sql_rows(sql, data_dir), key=lambda row: row[0]):
        path = []
        for *_, source, converted in touchpoints:
            path.append(source)
            if converted:
                transitions.update(pairwise([START, *path, BOUGHT]))
                path = []
        if path:
            transitions.update(pairwise([START, *path, LOST]))
    sources = sorted({origin for origin, _ in transitions} - {START})

    def compute_conversion_prob(states):
        totals = np.array(
            [
                [sum(n for (origin, _), n in transitions.items() if origin == state)]
                for state in states
            ]
        )
        probs = (
            np.array(
                [
                    [transitions[origin, target] for target in [*states, BOUGHT]]
                    for origin in states
                ]
            )
            / totals
        )
        return np.linalg.solve(np.eye(len(states)) - probs[:, :-1], probs[:, -1])[0]

    baseline = compute_conversion_prob([START, *sources])
    effects = {
        s: float(
            1
            - compute_conversion_prob([START, *(o for o in sources if o != s)])
            / baseline
        )
        for s in sources
    }
    conversions = sum(n for (_, target), n in transitions.items() if target is BOUGHT)
    return [
        (source, effect, conversions * effect / sum(effects.values()))
        for source, effect in effects.items()
    ]


def test_removal_effects_match_brute_force(spark, shop_data):
    assert_same_rows(
        markov_attribution(spark, shop_data).collect(), brute_force_effects(shop_data)
    )


def test_removal_effects_match_brute_force_on_edge_cases(
    spark, odd_data, many_partitions
):
    assert_same_rows(
        markov_attribution(spark, odd_data).collect(), brute_force_effects(odd_data)
    )


def test_removal_losses_on_large_chain_with_nearly_absorbing_cycle(spark):
    rng = random.Random(5)
    transitions = Counter({(-1, 0): 1, (0, 1): 10**5, (1, 0): 10**5 - 1})
    conversions = Counter({1: 1})
    for i in range(2000):
        path = [2 + i % 700] + [
            2 + int(700 ** rng.random()) for _ in range(rng.randrange(6))
        ]
        transitions.update(pairwise([-1, *path]))
        conversions[path[-1]] += i % 3 == 0
    counts = np.zeros((703, 702))
    for transition, count in transitions.items():
        counts[transition] = count
    transition_probs = counts[:-1] / counts.sum(axis=0)[:, None]
    conversion_probs = [conversions[n] for n in range(702)] / counts.sum(axis=0)

    def compute_conversions_without(state):
        mask = np.arange(702) != state
        return counts[-1, mask] @ np.linalg.solve(
            np.eye(mask.sum()) - transition_probs[mask][:, mask], conversion_probs[mask]
        )

    expected = {
        str(state): conversions.total() - compute_conversions_without(state)
        for state in [0, 1, 2, 3, *range(4, 702, 29)]
    }
    rows = [
        (
            None if origin < 0 else str(origin),
            str(target),
            n,
            conversions.pop(target, 0),
        )
        for (origin, target), n in transitions.items()
    ]
    transitions_df = make_df(
        spark, "origin string, target string, moves bigint, successes bigint", rows
    )
    losses = dict(compute_removal_losses(transitions_df).collect())
    assert len(losses) == 702 and {
        state: losses[state] for state in expected
    } == pytest.approx(expected, abs=1e-7)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), ([visit(1, traffic_source="ad")], [("ad", None, None)])],
)
def test_removal_effects_are_null_without_purchases(spark, rows, expected):
    assert compute_removal_effects(visits(spark, rows)).collect() == expected


@pytest.mark.parametrize("limit", [2, 3])
def test_journeys_spanning_multiple_blocks_are_ranked_correctly(
    spark, many_partitions, limit
):
    bot_visits = [visit(n, traffic_source="ab"[n % 2]) for n in range(200)] + [
        buyer(200, traffic_source="b")
    ]
    repeat_visits = [visit(n, client_id=2, traffic_source="a") for n in range(300, 500)]
    purchase_visits = [
        buyer(500 + n, client_id=2 + n, traffic_source="a" if n < 4 else "b")
        for n in range(7)
    ]
    paths = get_top_conversion_paths(
        visits(spark, bot_visits + repeat_visits + purchase_visits), limit
    ).collect()
    expected = [("a", 4, 51), ("b", 3, 1), (" > ".join("ab" * 100), 1, 201)]
    assert [
        (path.source_path, path.journey_count, path.mean_visits)
        for path in sorted(paths)
    ] == expected[:limit]
