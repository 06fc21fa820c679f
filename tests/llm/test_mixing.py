"""Tests for source mixing: targets against an iterative reference allocation, and sample counts against sampling rates."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

from fareloom.llm.mixing import MixConfig, mix_sources, plan_mix
from fareloom.llm.queries import source_mix
from fareloom.operators import joins
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, values

RECIPE = MixConfig(weights=(1, 2, 3))


def expected_mixing_plan(rows, budget_ratio=1):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = {
        name: i % 3 + 1
        for i, name in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, remaining_budget = {}, budget_ratio * sizes.total()
    while weights:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        finalized = {
            name: 3.0 * sizes[name]
            for name in weights
            if allocations[name] > 3 * sizes[name]
        } or allocations
        targets, remaining_budget = targets | finalized, remaining_budget - sum(
            finalized.values()
        )
        weights = {
            name: weight for name, weight in weights.items() if name not in finalized
        }
    return [
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]


@pytest.mark.parametrize(("share", "broadcast_limit"), [(1, 10**6), (1, 0), (5, 10**6)])
def test_targets_match_reference_for_edge_case_rows(
    spark, many_partitions, monkeypatch, share, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(12)
    sources = [None, "", "a", "B", "\uffee", "🎈", *map(str, range(30))]
    rows = [
        (n, "w " * int(500 ** rng.random()), rng.choice(sources)) for n in range(150)
    ]
    rows += [(n % 5 or None, rng.choice(EDGE_CASE_TEXTS), "hot") for n in range(3000)]
    rows += [(7, None, "silent"), (8, "long " * 20_000, "a")]
    plan = plan_mix(
        with_conflicting_columns(make_df(spark, SCHEMAS["documents"], rows)),
        MixConfig((1, 2, 3), share),
    ).collect()
    targets = [(row.doc_id, row.size, row.source_size, row.target) for row in plan]
    assert_same_rows(targets, expected_mixing_plan(rows, share))
    assert all(abs(row.copies - row.rate) < 1 and row.copies <= 3 for row in plan)


def test_mix_approximates_named_weights_and_is_independent_of_partitioning(spark):
    source = expr(
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 10 = 1 THEN 'left out' ELSE 'web' END"
    )
    docs = spark.range(20_000).select(
        col("id").alias("doc_id"), lit("a b").alias("text"), source.alias("source")
    )
    docs = with_conflicting_columns(docs)
    config = MixConfig({"web": 3, None: 1})
    mixed_df = mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    assert Counter(values(mixed_df, "source")) == pytest.approx(
        {"web": 15_000, None: 5000}, rel=0.02
    )
    assert values(mixed_df, "doc_id") == values(
        mix_sources(docs.repartition(7), config), "doc_id"
    )


def test_query_matches_reference_and_uses_no_python_udfs(spark, shop_data, capsys):
    mix_df = source_mix(spark, shop_data)
    rows = mix_df.collect()
    expected = expected_mixing_plan(
        read_table_rows(shop_data, "documents", "doc_id", "text", "source")
    )
    assert_same_rows([row[:4] for row in rows], expected)
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(row.size for row in rows), rel=0.05
    )
    mix_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, rows):
    assert (
        mix_sources(make_df(spark, SCHEMAS["documents"], rows), RECIPE).collect() == []
    )


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="recipe"):
        MixConfig(weights)
