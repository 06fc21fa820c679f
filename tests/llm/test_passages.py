"""Tests for passage deduplication against a brute-force comparison of passages across all documents."""

import random
import re
from collections import defaultdict

import pyarrow as pa

from fareloom.llm import passage_tiles
from fareloom.llm.compact_windows import PassageMatchConfig, build_compact_windows
from fareloom.llm.passages import remove_repeated_passages
from fareloom.llm.queries import repeated_passages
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

RULE = PassageMatchConfig()


def find_exact_duplicate_words(texts_by_id):
    """Return (doc_id, position) for each word in a passage that appears verbatim in an earlier document."""
    first_doc_by_passage, duplicates = {}, set()
    for doc_id, text in sorted(texts_by_id.items()):
        for start, passage in enumerate(word_ngrams(split_words(text), RULE.words)):
            if first_doc_by_passage.setdefault(passage, doc_id) < doc_id:
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + RULE.words)
                )
    return duplicates


def find_near_duplicate_words(texts_by_id):
    """Return (doc_id, position) for each word in a passage with Jaccard similarity >= 0.8 to one in an earlier document."""
    passages_by_shingle = defaultdict(set)
    duplicates = set()
    for doc_id, text in sorted(texts_by_id.items()):
        passages = [
            frozenset(window)
            for window in word_ngrams(
                list(map(hash, word_ngrams(split_words(text), 5))), RULE.width
            )
        ]
        for start, passage in enumerate(passages):
            candidates = set().union(
                *[passages_by_shingle[shingle] for shingle in sorted(passage)[:10]]
            )
            if any(
                5 * len(passage & candidate) >= 4 * len(passage | candidate)
                for candidate in candidates
            ):
                duplicates.update(
                    (doc_id, pos) for pos in range(start, start + RULE.words)
                )
        for passage in passages:
            for shingle in sorted(passage)[:10]:
                passages_by_shingle[shingle].add(passage)
    return duplicates


def min_hashes(passage):
    return set(
        build_compact_windows(
            pa.record_batch({"doc_id": [0], "text": [" ".join(passage)]}), RULE
        )["key"]
    )


def removed_words(texts_by_id, cleaned_rows):
    """Return (doc_id, position) for each word in the removed spans, asserting that the other columns match the spans."""
    removed = set()
    assert sorted(row.doc_id for row in cleaned_rows) == sorted(texts_by_id)
    for row in cleaned_rows:
        text_bytes = (texts_by_id[row.doc_id] or "").encode()
        removed_offsets = {
            offset for start, end in row.spans for offset in range(start, end)
        }
        assert row.clean_text.encode() == bytes(
            byte
            for offset, byte in enumerate(text_bytes)
            if offset not in removed_offsets
        )
        assert (row.n_removed_bytes, row.has_repeats, bool(row.source_ids)) == (
            len(removed_offsets),
            bool(removed_offsets),
            bool(removed_offsets),
        )
        removed |= {
            (row.doc_id, pos)
            for pos, word in enumerate(re.finditer(rb"\S+", text_bytes))
            if word.start() in removed_offsets
        }
    return removed


def test_removes_all_exact_duplicates_without_false_positives(spark, many_partitions):
    rng = random.Random(6)
    passages = [
        generate_words(rng, length) for length in (30, 49, 50, 51, 70, 120, 200)
    ]
    passages += [["echo"] * 80, ["tick", "tock"] * 40]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        parts = [
            replace_random_words(rng, passage, rng.choice([0, 0, 1, 2, 6]))
            for passage in rng.sample(passages, 2)
        ]
        words = (
            generate_words(rng, rng.randrange(30))
            + parts[0]
            + generate_words(rng, rng.randrange(60))
            + parts[1]
        )
        texts.append(
            "".join(
                word.replace("a", rng.choice("aA")) + rng.choice([" ", "\n", "  "])
                for word in words
            )
        )
    texts_by_id = dict(enumerate(texts))

    removed = removed_words(
        texts_by_id, remove_repeated_passages(documents(spark, texts)).collect()
    )
    exact_duplicates = find_exact_duplicate_words(texts_by_id)
    near_duplicates = find_near_duplicate_words(texts_by_id)
    assert exact_duplicates < removed <= near_duplicates and len(removed) > 0.9 * len(
        near_duplicates
    )


def test_earlier_partial_matches_do_not_mask_exact_duplicate(spark):
    rng, texts = random.Random(7), []
    for _ in range(20):
        passage = generate_words(rng, 50)
        parts = [passage[:40], passage[10:], passage, passage]
        for i, part in enumerate(parts):
            texts.append(
                [
                    *generate_words(rng, 60),
                    f"before{len(texts)}",
                    *part,
                    f"after{i}",
                    *generate_words(rng, 60),
                ]
            )
    cleaned_df = remove_repeated_passages(documents(spark, texts)).filter("has_repeats")
    assert dict(values(cleaned_df, "doc_id", "source_ids")) == {
        doc_id: [doc_id - 1] for doc_id in range(3, 80, 4)
    }


def test_earlier_partial_matches_do_not_mask_near_duplicate(spark, monkeypatch):
    # Synthetic texts, in order: two fragments of a passage, the full passage, then two copies with one word changed.
    rng, texts, expected = random.Random(7), [], {}
    for _ in range(20):
        passage = generate_words(rng, 50)
        edited_copies = [
            [*passage[:25], word, *passage[26:]] for word in ("changed", "altered")
        ]
        for i, edited_copy in enumerate(edited_copies):
            if len(min_hashes(edited_copy) & min_hashes(passage)) >= RULE.least_hashes:
                expected[len(texts) + 3 + i] = len(texts) + 2
        for i, part in enumerate([passage[:40], passage[10:], passage, *edited_copies]):
            texts.append(
                [
                    *generate_words(rng, 60),
                    f"before{len(texts)}",
                    *part,
                    f"after{i}",
                    *generate_words(rng, 60),
                ]
            )
    texts_by_id = {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}

    cleaned_rows = sorted(remove_repeated_passages(documents(spark, texts)).collect())
    copied_words = {(doc_id, pos) for doc_id in expected for pos in range(61, 111)}
    assert len(expected) > 35 and copied_words <= removed_words(
        texts_by_id, cleaned_rows
    ) <= find_near_duplicate_words(texts_by_id)
    assert all(
        source_id in cleaned_rows[doc_id].source_ids
        for doc_id, source_id in expected.items()
    )

    monkeypatch.setattr("fareloom.llm.passages._BLOCK_PIECES", 1)
    assert (
        sorted(remove_repeated_passages(documents(spark, texts)).collect())
        == cleaned_rows
    )


def test_highly_repetitive_text_produces_no_postings():
    def count_postings(words):
        removed_spans = pa.array(
            [[]], pa.list_(pa.struct({"cut_start": pa.int32(), "cut_end": pa.int32()}))
        )
        shared_shingles = [
            (2 << 32) + 2 * pos + 1
            for pos in range(len(words) - RULE.shingle_words + 1)
        ]
        segment = {
            "doc_id": [1],
            "start": [0],
            "text": [" ".join(words)],
            "shared": [shared_shingles],
            "cut": removed_spans,
        }
        return len(
            passage_tiles.build_segment_postings(
                pa.record_batch(segment), RULE, as_suspects=True
            )["list"]
        )

    assert (
        count_postings(["tick", "tock"] * 100)
        == 0
        < count_postings(generate_words(random.Random(1), 200))
    )


def test_tile_only_compares_postings_with_same_list_key_and_enough_shared_shingles(
    monkeypatch,
):
    def make_posting(list_key, doc_id, shingles, is_candidate=False):
        positions = list(range(len(shingles))) if is_candidate else None
        return {
            "list": list_key,
            "doc_id": doc_id,
            "shingles": list(shingles),
            "starts": positions,
            "ends": positions,
        }

    sources = [
        make_posting(1, 2, range(1, 47)),
        make_posting(2, 1, range(1, 47)),
        make_posting(1, 9, range(7, 53)),
    ]
    candidates = [
        make_posting(1, 3, range(6, 52), is_candidate=True),
        make_posting(1, 4, range(7, 53), is_candidate=True),
    ]
    calls = []
    original_fn = passage_tiles._first_alike
    monkeypatch.setattr(
        passage_tiles,
        "_first_alike",
        lambda *args: calls.append(args) or original_fn(*args),
    )
    monkeypatch.setattr(passage_tiles, "_SHINGLES_AT_ONCE", 10)
    matches = passage_tiles.match_tile(pa.Table.from_pylist(sources + candidates), RULE)
    assert (
        matches.to_pylist() == [{"doc_id": 3, "start": 0, "end": 45, "source_id": 2}]
        and len(calls) == 1
    )


def test_detects_near_duplicate_with_one_edit_per_fifty_words(spark):
    passage = generate_words(random.Random(8), 400)
    edited_copy = [
        f"edit{pos}" if pos % 50 == 25 else word for pos, word in enumerate(passage)
    ]
    original_row, duplicate_row = sorted(
        remove_repeated_passages(documents(spark, [passage, edited_copy])).collect()
    )
    assert not original_row.has_repeats and len(duplicate_row.clean_text.split()) < 40


def test_query_is_consistent_with_brute_force(spark, shop_data):
    texts_by_id = dict(
        corpora.read_table_rows(shop_data, "documents", "doc_id", "text")
    )
    cleaned_rows = repeated_passages(spark, shop_data).collect()
    matched_texts = {
        doc_id: texts_by_id[doc_id]
        for row in cleaned_rows
        if row.has_repeats
        for doc_id in (row.doc_id, *row.source_ids)
    }
    assert (
        find_exact_duplicate_words(texts_by_id)
        <= removed_words(texts_by_id, cleaned_rows)
        <= find_near_duplicate_words(matched_texts)
    )


def test_handles_null_ids_duplicate_ids_and_very_long_duplicate(spark):
    rng = random.Random(9)
    text = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 300_000, vocabulary=10**9))
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (5, None),
    ]
    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    )
    assert values(cleaned_df, "doc_id", "clean_text") == [
        (1, text),
        (2, ""),
        (3, long_text),
        (4, ""),
        (5, ""),
        (None, text),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
