"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import ragged
from fareloom.llm.minhash import MinHashConfig
from fareloom.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from fareloom.llm.queries import document_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_words,
    word_ngrams,
    with_conflicting_columns,
    split_words,
)
from tests.samples import make_df, values


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {
        doc_id: set(
            word_ngrams(words, min(shingle_size, len(words)))
            if (words := split_words(text))
            else []
        )
        for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_adversarial_corpus(shingle_size):
    """Build a corpus with clusters near the similarity threshold, a long transitive chain and a shared template."""
    rng, texts = random.Random(shingle_size), []
    for n_edits in (2, 8, 11, 14, 20):
        original = generate_words(rng, 200)
        texts += [
            replace_random_words(
                rng, original, 2 * n_edits // shingle_size + rng.randrange(2)
            )
            for _ in range(25)
        ]
    chain_words = generate_words(rng, 500)
    template = generate_words(rng, 80)
    texts += [chain_words[start : start + 100] for start in range(0, 400, 8)]
    texts += [template + generate_words(rng, rng.randrange(5, 25)) for _ in range(60)]
    texts += [generate_words(rng, rng.randrange(1, 9), vocabulary=4) for _ in range(80)]
    texts += [
        replace_random_words(rng, long_doc, 150)
        for long_doc in [generate_words(rng, 12_000)] * 3
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("size", "block_nodes"), [(2, 1024), (2, 8), (5, 16)])
def test_groups_match_brute_force(spark, many_partitions, size, block_nodes):
    texts = make_adversarial_corpus(size)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), MinHashConfig(shingle_words=size), block_nodes
    )
    assert_same_rows(
        groups_df.collect(), brute_force_near_duplicates(enumerate(texts), size)
    )


def test_query_matches_brute_force(spark, shop_data):
    expected = brute_force_near_duplicates(
        corpora.read_table_rows(shop_data, "documents", "doc_id", "text"), 2
    )
    assert_same_rows(document_near_duplicates(spark, shop_data).collect(), expected)


def test_minhash_collisions_at_threshold_are_binomial():
    config = MinHashConfig(shingle_words=1)
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(start, start + 45))
        for pair in range(3000)
        for start in (0, 5)
    ]
    signatures = ragged.to_matrix(
        config.sketches(pa.array(texts))["signature"], config.coordinates
    )
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(96 * 0.8, rel=0.005)
    assert collisions.std() == pytest.approx(np.sqrt(96 * 0.8 * 0.2), rel=0.05)
    assert config.least_matches() < collisions.mean() - 5 * collisions.std()


def test_jaccard_threshold_is_inclusive_and_edge_case_rows_are_handled(spark):
    rows = [
        (1, "a b c d"),
        (2, "A b c d e"),
        (3, "p q r"),
        (4, "p q r s"),
        (5, None),
        (6, None),
        (7, "x"),
        (7, "x"),
    ]
    rows += [(8, "a b c d"), (8, "z"), (None, "x"), (None, "x")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    config = MinHashConfig(shingle_words=1)
    expected = [
        (1, 1),
        (2, 1),
        *[(doc_id, doc_id) for doc_id in (3, 4, 5, 6, 7, 8, None, None)],
    ]
    assert (
        values(find_near_duplicate_groups(docs, config), "doc_id", "component_id")
        == expected
    )

    deduplicated_df = drop_near_duplicates(docs, config)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        rows[n] for n in (0, 2, 3, 4, 5, 6, 9, 10, 11)
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
