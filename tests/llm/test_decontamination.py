"""Tests for benchmark contamination detection against its SQL definition and hand-computed spans."""

import random

import pytest

from fareloom.definitions import load_definition
from fareloom.llm import decontamination
from fareloom.llm.datasets import read_dataset
from fareloom.llm.decontamination import drop_contaminated, find_contamination
from fareloom.llm.queries import benchmark_contamination
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.samples import make_df, values


@pytest.fixture
def odd_corpus(tmp_path):
    rng = random.Random(2)
    benchmark_items = [
        generate_words(rng, length, vocabulary=12)
        for length in (2, 3, 12, 13, 14, 30, 30, 60)
    ] + [["echo"] * 20]
    texts = [*EDGE_CASE_TEXTS, "echo " * 3000]
    for _ in range(150):
        item = rng.choice(benchmark_items)
        start = rng.randrange(3)
        words = (
            generate_words(rng, rng.choice([0, 5, 300]), 40)
            + item[start : start + rng.choice([12, 13, 20, 60])]
        )
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice(" \n-_'")
                for word in words
            )
        )
    benchmark = [
        *enumerate([*map(" ".join, benchmark_items), *EDGE_CASE_TEXTS], start=5),
        (5, "echo"),
        (None, "two"),
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    return corpora.write_tables(tmp_path, documents=rows, benchmark=benchmark * 2)


def items(spark, *texts):
    return make_df(spark, SCHEMAS["benchmark"], list(enumerate(texts, start=9)))


@pytest.mark.parametrize("data", ["odd_corpus", "shop_data"])
def test_query_matches_sql_definition(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = corpora.corpus_sql_rows(
        load_definition("benchmark_contamination"), data_dir
    )
    assert_same_rows(benchmark_contamination(spark, data_dir).collect(), expected)
    assert {row[-1] for row in expected if row[2]} == {True, False}


def test_results_are_independent_of_shard_and_block_size(
    spark, odd_corpus, monkeypatch
):
    docs = read_dataset(spark, odd_corpus, "documents")
    benchmark = read_dataset(spark, odd_corpus, "benchmark")
    expected = find_contamination(docs, benchmark).collect()
    monkeypatch.setattr(decontamination, "_ITEMS_PER_BLOCK", 3)
    assert_same_rows(
        find_contamination(docs, benchmark, shard_bytes=2000).collect(), expected
    )
    uncontaminated_ids = [(row.doc_id,) for row in expected if not row.contaminated]
    assert_same_rows(
        drop_contaminated(docs, benchmark, shard_bytes=2000).select("doc_id").collect(),
        uncontaminated_ids,
    )


def test_spans_are_merged_and_removed_at_correct_byte_offsets(spark):
    result = find_contamination(
        documents(spark, ["é🎈 A, b-c! keep c d."]), items(spark, "a b", "b c", "c d")
    ).first()
    assert result[1:] == (
        7,
        5,
        ["10", "11", "9"],
        [(7, 13), (20, 23)],
        True,
        "é🎈 ! keep .",
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert values(
        find_contamination(documents(spark, ["x a", "b y"], 1), items(spark, "a b")),
        "n_hit",
    ) == [0, 0]


def test_drops_rows_at_five_percent_contamination_threshold(spark):
    rows = [(1, "hit " + "w " * 19), (2, "hit " + "w " * 20), (3, "w " * 2_000_000)]
    rows += [(2, None), (2, None), (None, "hit")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    decontaminated_df = drop_contaminated(docs, items(spark, "hit"))
    assert decontaminated_df.columns == docs.columns
    assert_same_rows(decontaminated_df.collect(), docs.filter("doc_id > 1").collect())
    assert values(find_contamination(docs, items(spark, "hit")), "n_words") == [
        0,
        0,
        1,
        20,
        2_000_000,
        21,
    ]


def test_empty_tables(spark):
    assert find_contamination(documents(spark, []), items(spark, "a")).collect() == []
    assert find_contamination(documents(spark, ["a"]), items(spark)).collect() == [
        (0, 1, 0, [], [], False, "a")
    ]
