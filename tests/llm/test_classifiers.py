"""Tests for the quality and toxicity classifiers on held-out labels. The "toxic" words are meaningless placeholders."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from fareloom.llm import quality, queries, toxicity
from fareloom.llm.datasets import has_held_out_label, read_dataset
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

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "one"),
    (20, "very long " * 300_000),
]
EDGE_CASE_LABELS = [
    (0, 1, 1),
    (3, 1, 0),
    (3, 0, 1),
    (4, None, None),
    (None, 1, 1),
    (5, 0, None),
    (99, 1, 1),
]


def test_computes_text_statistics():
    statistics = dict(
        zip(
            quality.STATISTICS,
            quality.compute_text_statistics(pa.array(["go GO\ngo GO\nstop!"]))[0],
        )
    )
    expected = {
        "short_words": 4 / 5,
        "repeated_words": 3 / 5,
        "repeated_word_pairs": 2 / 4,
        "repeated_lines": 1 / 3,
    }
    expected |= {"commonest_word": 3 / 5, "upper_case": 4 / 18, "log_words": np.log(6)}
    assert {name: statistics[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000))
    )(points)[:, :-1]
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_isotonic_regression_pools_adjacent_violators():
    knots, probabilities = quality.fit_isotonic_regression(
        np.array([[1, 0, 0], [1, 1, 1], [0, 0, 0], [3, 6, 0], [2, 6, 2]], float)
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_quality_model_learns_nonlinear_decision_boundary(spark):
    rng = random.Random(3)
    lengths = [rng.choice([5, 60, 700]) + rng.randrange(4) for _ in range(240)]
    docs = documents(spark, [generate_words(rng, length) for length in lengths])
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [(n, int(50 < length < 100), 0) for n, length in enumerate(lengths[:150])],
    )
    filtered_df = quality.drop_low_quality(
        docs.filter("doc_id >= 150"), quality.fit_quality_model(docs, labels_df)
    )
    assert values(filtered_df, "doc_id") == [
        n for n in range(150, 240) if 50 < lengths[n] < 100
    ]


def test_quality_model_predicts_held_out_labels_without_leakage(
    spark, shop_data, tmp_path
):
    scored = queries.document_quality(spark, shop_data).collect()
    true_labels = dict(
        corpora.read_table_rows(shop_data, "labels", "doc_id", "quality")
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.97
    )
    assert (
        np.mean([(row.score - true_labels[row.doc_id]) ** 2 for row in held_out]) < 0.02
    )

    flipped_label = when(has_held_out_label(), 1 - col("quality")).otherwise(
        col("quality")
    )
    read_dataset(spark, shop_data, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_dataset(spark, shop_data, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(queries.document_quality(spark, str(tmp_path)).collect(), scored)


@pytest.mark.parametrize(
    ("labels", "usual"),
    [(EDGE_CASE_LABELS, None), ([], 0.5), ([(3, 1, 0), (4, 1, 0)], 1.0)],
)
def test_quality_model_handles_edge_case_rows(spark, labels, usual):
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))
    model = quality.fit_quality_model(docs, make_df(spark, SCHEMAS["labels"], labels))
    scores = quality.score_quality(docs, model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.score for row in scores[:3]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in scores
    )
    assert usual is None or {row.score for row in scores[3:]} == {usual}
    assert quality.drop_low_quality(docs, model).columns == docs.columns


def test_toxicity_model_predicts_held_out_labels(spark, large_data):
    true_labels = dict(corpora.read_table_rows(large_data, "labels", "doc_id", "toxic"))
    scored = queries.document_toxicity(spark, large_data).collect()
    held_out = [row for row in scored if row.held_out and row.doc_id in true_labels]
    assert np.mean([row.toxic for row in held_out if true_labels[row.doc_id]]) > 0.9
    assert (
        np.mean([row.toxic for row in held_out if not true_labels[row.doc_id]]) < 0.01
    )


def test_classifier_chain_uses_earlier_category_probability_as_feature(spark):
    # Each text labelled as a threat has a different marker, so threats can only be predicted via the fully labelled first category.
    rng, texts, labels = random.Random(4), [], []
    for doc_id in range(1200):
        is_positive = doc_id % 3 == 0
        texts.append(
            generate_words(rng, 40)
            + [f"zork{doc_id // 3 % 20}" if is_positive else "fine"]
        )
        labels.append(
            (doc_id, int(is_positive), int(is_positive) if doc_id < 60 else None)
        )
    docs = documents(spark, texts)
    labels_df = make_df(spark, "doc_id bigint, insult int, threat int", labels[:900])

    def compute_accuracy(*categories):
        chain = toxicity.fit_classifier_chain(docs, labels_df, categories)
        scores = toxicity.score_categories(
            docs.filter("doc_id >= 900"), chain
        ).collect()
        return np.mean([(row.threat >= 0.5) == (row.doc_id % 3 == 0) for row in scores])

    assert (
        compute_accuracy("threat") < 0.8 and compute_accuracy("insult", "threat") > 0.99
    )


def test_top_terms_of_one_category_do_not_displace_terms_of_another(spark):
    # Ten perfect spam indicators fill one lexicon block, and each of the ten toxic terms is less frequent than they are.
    rng, texts, labels = random.Random(6), [], []
    for doc_id in range(800):
        is_spam = doc_id % 2 == 0
        is_toxic = doc_id % 5 == 0
        markers = (
            [f"offer{n}" for n in range(10)] if is_spam else generate_words(rng, 10)
        )
        texts.append(
            generate_words(rng, 30)
            + markers
            + [f"zork{rng.randrange(10)}" if is_toxic else "fine"]
        )
        labels.append((doc_id, int(is_spam), int(is_toxic)))
    docs = documents(spark, texts)
    labels_df = make_df(spark, "doc_id bigint, spam int, toxic int", labels[:600])

    def fit_and_score(max_terms):
        chain = toxicity.fit_classifier_chain(
            docs, labels_df, ["spam", "toxic"], max_terms
        )
        return toxicity.score_categories(docs.filter("doc_id >= 600"), chain).collect()

    small_block_scores = fit_and_score(10)
    assert all(row.toxic >= 0.5 for row in small_block_scores if row.doc_id % 5 == 0)
    assert_same_rows(small_block_scores, fit_and_score(toxicity.MAX_TERMS))


def test_classifier_chain_does_not_overfit_random_labels(spark):
    rng = random.Random(5)
    docs = documents(spark, [generate_words(rng, 100) for _ in range(800)])
    labels_df = make_df(
        spark,
        SCHEMAS["labels"],
        [(doc_id, 1, int(rng.random() < 0.2)) for doc_id in range(600)],
    )
    probabilities = values(
        toxicity.score_categories(
            docs, toxicity.fit_classifier_chain(docs, labels_df, ["toxic"])
        ),
        "toxic",
    )
    assert np.mean(np.array(probabilities) > 0.5) < 0.02


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, []])
def test_toxicity_model_handles_edge_case_rows(spark, labels):
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS))
    chain = toxicity.fit_classifier_chain(
        docs, make_df(spark, SCHEMAS["labels"], labels), ["quality", "toxic"]
    )
    scores = toxicity.score_categories(docs, chain).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.toxic for row in scores[:3]] == [0, 0, 0] and all(
        0 <= row.toxic <= 1 for row in scores
    )
    assert labels or {row.toxic for row in scores[3:]} == {0.5}


def test_empty_corpus_returns_no_scores(spark):
    docs = documents(spark, [])
    labels_df = make_df(spark, SCHEMAS["labels"], EDGE_CASE_LABELS)
    assert (
        quality.score_quality(
            docs, quality.fit_quality_model(docs, labels_df)
        ).collect()
        == []
    )
    assert (
        toxicity.score_categories(
            docs, toxicity.fit_classifier_chain(docs, labels_df, ["toxic"])
        ).collect()
        == []
    )
