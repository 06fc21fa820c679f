"""Tests for word frequency scores against their SQL definition and for the language model on held-out texts."""

import math
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fareloom.definitions import load_definition
from fareloom.llm import language_model, maxent
from fareloom.llm.language_model import Vocabulary, fit_language_model, score_texts
from fareloom.llm.maxent import Tokens
from fareloom.llm.queries import language_model_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    corpus_sql_rows,
    documents,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df


def gain_per_token(rows):
    return sum(row.score - row.base_score for row in rows) / sum(
        row.n_tokens for row in rows
    )


def make_vocabulary(tokens):
    counts = np.ones(len(tokens) + 1, int)
    return Vocabulary(
        pa.array(tokens, pa.binary()),
        counts,
        np.zeros_like(counts),
        1,
        len(tokens),
        len(tokens),
    )


def make_untrained_model_and_tokens(hash_bits):
    leaves = np.arange(40_000) % maxent.N_LEAVES
    words = np.random.default_rng(1).integers(0, 40_000, 10_000)
    trees = maxent.WordTrees.of(leaves, np.ones(len(leaves)))
    model = maxent.MaxEntModel.untrained(
        np.bincount(leaves) / len(leaves), trees, hash_bits
    )
    return model, Tokens(words, leaves[words], np.full(100, 100))


def test_query_matches_sql_definition_and_outperforms_baseline_on_held_out_texts(
    spark, shop_data
):
    scored = language_model_scores(spark, shop_data).collect()
    assert_same_rows(
        [row[:-1] for row in scored],
        corpus_sql_rows(load_definition("word_frequency_scores"), shop_data),
    )
    held_out = [row for row in scored if row.held_out]
    assert (
        gain_per_token(held_out) > 0.1
        and np.mean([row.score > row.base_score for row in held_out]) > 0.9
    )


@pytest.mark.parametrize("most_frequent", [0, 20, 10_000])
def test_base_scores_of_edge_case_rows_are_exact_for_any_vocabulary_limit(
    spark, most_frequent
):
    rng = random.Random(10)
    training_rows = [
        *enumerate(
            EDGE_CASE_TEXTS + [" ".join(generate_words(rng, 200)) for _ in range(20)]
        ),
        (3, "one"),
        (None, "one"),
    ]
    rows = [*training_rows, (50, "unseen " + "x" * 301), (51, "long text " * 100_000)]
    counts = Counter(
        token for _, text in training_rows for token in [*split_words(text), ""]
    )
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*split_words(text), ""]]
        base_score = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), base_score)
        )

    model = fit_language_model(
        make_df(spark, DOCUMENT_SCHEMA, training_rows),
        updates=1,
        hash_bits=8,
        most_frequent=most_frequent,
    )
    scored = score_texts(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows)), model
    ).collect()
    assert len(
        model.vocabulary.tokens
    ) <= most_frequent and model.maxent.leaf_shares.sum() == pytest.approx(1)
    assert_same_rows([row[:-1] for row in scored], expected)
    assert all(-math.inf < row.score < 0 for row in scored)


def test_distributed_training_learns_skip_gram_pattern_and_probabilities_sum_to_one(
    spark, monkeypatch
):
    # Tokens alternate between a random word and an incrementing counter.
    rng = random.Random(11)
    texts = [
        [f"r{rng.randrange(200)} n{(start + n) % 20}" for n in range(100)]
        for start in range(600)
    ]
    docs = documents(spark, texts)
    monkeypatch.setattr(language_model, "_TOKENS_PER_TASK", 10_000)
    model = fit_language_model(docs.filter("doc_id >= 50"))
    assert (
        gain_per_token(score_texts(docs.filter("doc_id < 50"), model).collect()) > 0.8
    )

    leaves = np.flatnonzero(model.maxent.leaf_shares)
    trigrams = np.array([[leaves[0], leaves[5], leaf] for leaf in leaves]).ravel()
    gains = model.maxent.log10_gains(
        Tokens(trigrams, trigrams, np.full(len(leaves), 3))
    )[2::3]
    assert (10**gains * model.maxent.leaf_shares[leaves]).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_context_distinguishes_words_in_same_leaf(spark):
    # Each cue is always followed by its matching word, and there are more words than leaves.
    rng = random.Random(12)
    texts = [
        [f"{n}cue {n}word" for n in rng.sample(range(1500), 100)] for _ in range(900)
    ]
    model = fit_language_model(documents(spark, texts), updates=1)
    leaf_by_token = dict(
        zip(model.vocabulary.tokens.cast("string").to_pylist(), model.vocabulary.leaves)
    )
    last_in_leaf = {leaf_by_token[f"{n}word"]: n for n in range(1500)}
    same_leaf_pairs = [
        (n, other)
        for n in range(1500)
        if (other := last_in_leaf[leaf_by_token[f"{n}word"]]) != n
    ]

    def compute_gains(bigrams):
        tokens = model.vocabulary.look_up(
            pa.array(np.ravel(bigrams).tolist(), pa.binary()), np.full(len(bigrams), 2)
        )
        return model.maxent.log10_word_gains(tokens)[1::2]

    eval_docs = documents(
        spark, [f"{pair[0]}cue {n}word" for pair in same_leaf_pairs for n in pair]
    )
    gains = np.array(
        [
            row.score - row.base_score
            for row in sorted(score_texts(eval_docs, model).collect())
        ]
    )
    assert len(same_leaf_pairs) > 500 and np.mean(gains[::2] > gains[1::2] + 0.05) > 0.9
    unigram_probabilities = (
        model.vocabulary.counts[:-1] + 0.1
    ) / model.vocabulary.smoothed_total
    assert 10 ** compute_gains(
        [("7cue", word) for word in leaf_by_token]
    ) @ unigram_probabilities == pytest.approx(1, abs=1e-5)


def test_word_tree_paths_are_unique_for_any_leaf_size():
    leaves = np.repeat([0, 2, 3, 4, 5], [1, 2, 32, 33, 40_000])
    word_weights = np.random.default_rng(0).uniform(1, 9, len(leaves))
    trees = maxent.WordTrees.of(leaves, word_weights)
    probabilities = np.ones(len(leaves))
    for words, softmax, branch in trees.choices(np.arange(len(leaves))):
        probabilities[words] *= trees.priors[softmax, branch]
    assert len(set(trees.word_slots)) == len(leaves)
    assert np.allclose(
        probabilities, word_weights / np.bincount(leaves, word_weights)[leaves], atol=0
    )


@pytest.mark.parametrize("n_rows", [1, 300, 100_000])
def test_weight_table_accumulates_updates_for_duplicate_indices(n_rows):
    rng = np.random.default_rng(2)
    initial_weights = rng.normal(size=(n_rows, maxent.BRANCHES)).astype(np.float16)
    table = maxent._WeightTable(initial_weights)
    expected = initial_weights.astype(np.float32)
    for n_updates in (1024, 1, 700):
        row_indices = rng.integers(0, n_rows, n_updates)
        updates = rng.random((n_updates, maxent.BRANCHES), np.float32)
        np.add.at(expected, row_indices, updates)
        table.add(row_indices, updates)
    assert np.array_equal(table.weights, expected)


def test_training_vectorizes_most_row_updates(monkeypatch):
    (model, tokens), add_spy = make_untrained_model_and_tokens(hash_bits=15), Mock(
        wraps=np.add
    )
    monkeypatch.setattr(maxent, "np", SimpleNamespace(**{**vars(np), "add": add_spy}))
    n_row_updates = model.descent(iter([tokens]))[:, -1].sum()
    assert n_row_updates >= 3 * len(maxent.FEATURES) * len(tokens.words)
    assert (
        sum(len(call.args[1]) for call in add_spy.at.call_args_list) < 4 * n_row_updates
    )


def test_averaging_updates_makes_no_extra_copy_of_weights():
    model, _ = make_untrained_model_and_tokens(hash_bits=15)
    tracemalloc.start()
    try:
        summed_updates = model.descent(iter(()))
        model.updated(summed_updates, 1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.1 * (summed_updates.nbytes + model.weights.nbytes)


def test_context_does_not_cross_document_boundaries():
    texts = [np.array(text, int) for text in ([7], [], [1, 2, 3], [4], [5, 6], [])]
    words = np.concatenate(texts)
    counts = np.array([len(text) for text in texts])
    hashes = Tokens(words, words, counts).feature_hashes()
    assert hashes[0].tolist() == hashes[2].tolist() == [0, 0, 2, 3, 0, 0, 6]
    assert hashes[3].tolist() == [0, 0, 0, 2, 0, 0, 0]


@pytest.mark.parametrize("n_known", [0, 1, 2, 400])
def test_lookup_distinguishes_tokens_with_same_prefix_and_suffix(n_known):
    tokens = [
        b"",
        b"\0",
        b"a",
        b"a\0",
        *(b"prefixed%03dsuffixed" % n for n in range(300)),
    ]
    tokens += [b"%d" % n for n in range(300)]
    vocabulary = make_vocabulary(tokens[:n_known])
    for token_slice in (slice(None), slice(5, 9), slice(1), slice(0)):
        query_tokens = pa.array(tokens)[token_slice]
        expected = np.minimum(np.arange(len(tokens)), n_known)[token_slice]
        assert np.array_equal(
            vocabulary.look_up(query_tokens, np.array([len(query_tokens)])).words,
            expected,
        )


def test_lookup_does_not_scan_full_vocabulary_per_chunk(monkeypatch):
    vocabulary = make_vocabulary([b"word%d" % n for n in range(50_000)])
    index_in_spy = Mock(wraps=pc.index_in)
    monkeypatch.setattr(pc, "index_in", index_in_spy)
    for _ in range(4):
        assert vocabulary.look_up(
            pa.array([b"word7", b"other"]), np.array([2])
        ).words.tolist() == [7, 50_000]
    assert (
        sum(len(arg) for call in index_in_spy.call_args_list for arg in call.args)
        < 50_000
    )


def test_model_handles_empty_corpus(spark):
    model = fit_language_model(documents(spark, []), hash_bits=4)
    assert score_texts(documents(spark, []), model).collect() == []
    assert_same_rows(
        score_texts(documents(spark, ["a b"]), model).collect(), [(0, 3, 0, 0.0, 0.0)]
    )
