"""Tests for exact top-k vector search against its SQL definition."""

import math
import random

import pytest

from fareloom.definitions import load_definition
from fareloom.llm import search
from fareloom.llm.queries import embedding_top_matches
from fareloom.llm.search import quantize, find_top_k_matches
from fareloom.session import overridden
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    SCHEMAS,
    corpus_sql_rows,
    with_conflicting_columns,
    write_tables,
)
from tests.samples import make_df

VECTOR_SCHEMA = "vec_id bigint, weights array<bigint>"


@pytest.fixture
def odd_embeddings(tmp_path):
    """Write edge-case vectors, plus sparse vectors with few distinct values to force frequent score ties."""
    rng = random.Random(13)
    vectors = [
        rng.choices([0, 0, 0, 1, -1, 0.5, -1e-9], k=rng.choice([4, 4, 4, 2, 6]))
        for _ in range(300)
    ]
    edge_cases = [None, [], [0, 0], [1, None], [math.nan], [math.inf, 1], [-math.inf]]
    rows = [
        (50 * (i - 20), vector) for i, vector in enumerate(vectors + edge_cases * 2)
    ]
    return write_tables(tmp_path, embeddings=rng.sample(rows, len(rows)))


@pytest.mark.parametrize("data", ["odd_embeddings", "shop_data"])
def test_query_matches_sql_definition_across_many_blocks(
    spark, request, monkeypatch, data
):
    data_dir = request.getfixturevalue(data)
    monkeypatch.setattr(search, "_QUERIES_PER_BLOCK", 40)
    monkeypatch.setattr(search, "_COMPONENTS_PER_BLOCK", 300)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}):
        matches = embedding_top_matches(spark, data_dir).collect()
    assert_same_rows(
        matches, corpus_sql_rows(load_definition("embedding_top_matches"), data_dir)
    )


def test_duplicate_ids_match_once_and_null_ids_are_excluded(spark):
    rows = [(1, [1]), (2, [5]), (2, [5]), (2, [7]), (3, [-1]), (None, [9])]
    vectors = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    for partitioned_df in (vectors.coalesce(1), vectors.repartition(4)):
        assert sorted(
            find_top_k_matches(
                vectors.filter("vec_id = 1"), partitioned_df, k=2
            ).collect()
        ) == [(1, 1, 2, 7), (1, 2, 3, -1)]
    assert find_top_k_matches(
        vectors.filter("vec_id = 2"), vectors, k=1, skip_own=False
    ).collect() == [(2, 1, 2, 49)]


def test_large_scores_are_exact_or_saturate_at_int64_bounds(spark):
    vectors = make_df(
        spark,
        VECTOR_SCHEMA,
        [
            (1, [2**40, 2**40, 1]),
            (2, [2**40, -(2**40), 3]),
            (3, [2**40]),
            (4, [-(2**40)]),
        ],
    )
    scores = [
        row.score
        for row in sorted(
            find_top_k_matches(vectors.filter("vec_id = 1"), vectors).collect()
        )
    ]
    assert scores == [2**63 - 1, 3, -(2**63)]
    extreme_df = make_df(spark, SCHEMAS["embeddings"], [(1, [3e38, -0.0001])])
    assert quantize(extreme_df, 1024).first().weights == [2**63 - 1, -1]


def test_scores_are_exact_around_int32_bounds(spark):
    boundary_values = [1, 46_340, 46_341, -46_341, 2**30, 2**31 - 1, 2**31, -(2**31)]
    vectors = make_df(
        spark,
        VECTOR_SCHEMA,
        [(vec_id, [weight]) for vec_id, weight in enumerate(boundary_values)],
    )
    expected = {
        (query_id, vec_id): x * y
        for query_id, x in enumerate(boundary_values)
        for vec_id, y in enumerate(boundary_values)
    }
    for partitioned_df in (
        vectors.coalesce(1),
        vectors.repartitionByRange(4, "vec_id"),
    ):
        matches = find_top_k_matches(vectors, partitioned_df, skip_own=False).collect()
        assert {(row.query_id, row.vec_id): row.score for row in matches} == expected


def test_empty_tables(spark):
    empty_df = make_df(spark, VECTOR_SCHEMA, [])
    single_row_df = make_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert [
        find_top_k_matches(*inputs).collect()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]
