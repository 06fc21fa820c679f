"""Property-based tests that compare the NumPy text primitives with pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fareloom.llm import ragged
from fareloom.llm.compact_windows import (
    PassageMatchConfig,
    build_cartesian_tree_nodes,
    build_compact_windows,
)
from fareloom.llm.fm_index import FmIndex, suffix_array
from fareloom.llm.tasks import iter_chunk_slices
from fareloom.llm.words import NOT_ALPHANUMERIC, Words, mix64
from tests.llm.corpora import word_ngrams, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb\x00é. \n\u00a0", max_size=60), min_size=1, max_size=5
)
SYMBOLS = st.lists(st.integers(1, 3), min_size=1, max_size=150)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def hashes_are_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@deterministic_settings
@given(TEXTS)
def test_word_splitting_matches_regex(texts):
    array = pa.array(texts, pa.string())
    for words, pattern in (
        (Words.of(array), r"[^\x20\x09-\x0D]+"),
        (Words.of(array, NOT_ALPHANUMERIC), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        expected = [split_words(text, pattern) for text in texts]
        assert words.counts.tolist() == [len(text_words) for text_words in expected]
        assert [word.decode() for word in words.spellings().to_pylist()] == sum(
            expected, []
        )
        assert hashes_are_one_to_one(sum(expected, []), words.hashes())


@deterministic_settings
@given(TEXTS, st.integers(1, 7))
def test_shingle_hashes_map_one_to_one_to_ngrams(texts, size):
    expected = [
        (
            word_ngrams(words, min(size, len(words)))
            if (words := split_words(text))
            else []
        )
        for text in texts
    ]
    hashes, counts = Words.of(pa.array(texts, pa.string())).shingles(
        size, whole_if_short=True
    )
    assert counts.tolist() == [
        len(ngrams) for ngrams in expected
    ] and hashes_are_one_to_one(sum(expected, []), hashes)


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_cover_the_same_positions(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = ragged.merge_spans(starts, starts + lengths)
    assert ragged.concat_ranges(
        merged_starts, merged_ends - merged_starts
    ).tolist() == sorted(set(ragged.concat_ranges(starts, lengths)))
    assert (merged_starts[1:] > merged_ends[:-1]).all()


def test_chunking_keeps_all_rows_without_splitting_long_texts():
    texts = pa.array(["a", None, "b" * 5000, "c", ""])
    assert [
        len(texts[chunk_slice]) for chunk_slice in iter_chunk_slices(texts, size=1000)
    ] == [3, 2]


@deterministic_settings
@given(SYMBOLS)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@deterministic_settings
@given(SYMBOLS, st.integers(1, 6), st.integers(1, 9))
def test_fm_index_locates_every_occurrence(symbols, length, sample_rate):
    index = FmIndex(np.array(symbols), sample_rate)
    phrases = word_ngrams(symbols[::-1], length)
    match_ranges = index.search(
        np.array(symbols[::-1]), np.arange(len(phrases)), np.full(len(phrases), length)
    )
    for phrase, first, count in zip(phrases, *match_ranges, strict=True):
        expected = [
            start
            for start, ngram in enumerate(word_ngrams(symbols, length))
            if ngram == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@deterministic_settings
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=40), min_size=1, max_size=4))
def test_compact_windows_cover_each_passage_minhash_exactly_once(texts):
    config = PassageMatchConfig(words=6, shingle_words=2, hashes=2, least_hashes=1)
    expected = []
    for doc_id, words in enumerate(texts):
        shingles, _ = Words.of(pa.array([" ".join(words)])).shingles(
            config.shingle_words
        )
        for seed in range(config.hashes):
            passages = word_ngrams(mix64(shingles, seed).tolist(), config.width)
            expected += [
                (doc_id, 2 * start, min(passage))
                for start, passage in enumerate(passages)
            ]
    chunk = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [" ".join(words) for words in texts]}
    )
    windows = pa.record_batch(build_compact_windows(chunk, config)).to_pylist()
    actual = [
        (w["doc_id"], start, w["key"] % 2**64)
        for w in windows
        for start in range(w["first"], w["next"], 2)
    ]
    assert sorted(actual) == sorted(expected)


def test_cartesian_tree_stays_small_for_identical_hashes():
    assert (
        build_cartesian_tree_nodes(
            np.zeros(100_000, np.uint64), np.array([0, 100_000]), 50
        ).shape[1]
        < 5000
    )
