"""Compact window generation and candidate verification for near-duplicate passage detection.

See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation"
(2023). The tokens of a text (word shingles here) are hashed and arranged in a Cartesian tree. Each node is the min-hash
of every subsequence that contains it and lies within its subtree, so one compact window represents all of them.

All document positions returned by this module are UTF-8 byte offsets from the start of the document.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fareloom.llm import ragged
from fareloom.llm.words import Words, mix64

Columns = dict[str, pa.Array | np.ndarray]

# An odd multiplier and its inverse modulo 2^32, used to hash positions reversibly.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)

_PASSAGE_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class PassageMatchConfig:
    """Settings for near-duplicate passage matching.

    Two passages of `words` words match if the Jaccard similarity of their shingle sets is at least `percent` percent.
    They are compared only if their min-hashes collide under at least `least_hashes` of the `hashes` hash functions.
    """

    words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 4
    least_hashes: int = 2

    def __post_init__(self):
        has_valid_sizes = (
            0 < self.shingle_words < self.words and 0 < self.least_hashes <= self.hashes
        )
        if not (has_valid_sizes and 0 < self.percent <= 100):
            raise ValueError(
                f"{self} needs passages longer than shingles, 1 to 100 percent, and enough hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """The minimum number of shingles two passages must share to match."""
        return math.ceil(2 * self.width * self.percent / (100 + self.percent))


def build_cartesian_tree_nodes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return the Cartesian tree nodes whose subtrees span at least `width` tokens, sorted by position.

    The result has three rows: `left`, `centre` and `right` (exclusive). The trees of all texts are built together, one
    level per iteration. Ties are broken by hashed position, which keeps the tree shallow for repetitive text.
    """
    tiebreakers = np.arange(len(hashes) + 1, dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    ranks = (
        np.append(hashes, np.uint64(0)) & np.uint64(0xFFFFFFFF00000000) | tiebreakers
    )
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.zeros((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        min_ranks = np.minimum.reduceat(ranks, subtrees.ravel())[::2]
        left = subtrees[:, 0]
        centre = min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        right = subtrees[:, 1]
        levels.append(np.stack([left, centre, right]))
        subtrees = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    nodes = np.hstack(levels)
    return nodes[:, np.argsort(nodes[1])]


def build_compact_windows(chunk: pa.RecordBatch, config: PassageMatchConfig) -> Columns:
    """Build the compact windows of each document for every hash function.

    Passages starting in the byte range [`first`, `next`) have the min-hash `key`. The last passage ends at `stop`.
    """
    words = Words.of(chunk["text"])
    shingles, counts = words.shingles(config.shingle_words)
    offsets = ragged.lengths_to_offsets(counts)
    windows = []
    for seed in range(config.hashes):
        hashes = mix64(shingles, seed)
        left, centre, right = build_cartesian_tree_nodes(hashes, offsets, config.width)
        keys = hashes[centre].view(np.int64)
        doc_idx = np.searchsorted(offsets, centre, side="right") - 1
        first = np.maximum(left, centre - config.width + 1)
        last = np.minimum(centre, right - config.width)
        run_starts = ragged.find_run_starts(keys, doc_idx)
        windows.append(
            np.stack(
                [
                    keys[run_starts],
                    doc_idx[run_starts],
                    first[run_starts],
                    np.maximum.reduceat(last, run_starts),
                ]
            )
        )
    keys, doc_idx, first, last = np.hstack(windows)
    word_shift = (words.offsets - offsets)[doc_idx]
    doc_starts = words.text_starts[doc_idx]
    return {
        "key": keys,
        "doc_id": chunk["doc_id"].take(doc_idx),
        "first": (words.starts[first + word_shift] - doc_starts).astype(np.int32),
        "next": (words.starts[last + word_shift + 1] - doc_starts).astype(np.int32),
        "stop": (words.ends[last + word_shift + config.words - 1] - doc_starts).astype(
            np.int32
        ),
    }


def verify_candidate_spans(
    chunk: pa.RecordBatch, config: PassageMatchConfig
) -> Columns:
    """Compare candidate excerpts (`text`, at byte offset `start`) with their source excerpts (`source_text`).

    Returns the merged spans of passages that are near-duplicates of a source passage.
    """
    words = Words.of(chunk["text"])
    shingles, counts = words.shingles(config.shingle_words)
    source_shingles, source_counts = Words.of(chunk["source_text"]).shingles(
        config.shingle_words
    )
    pair_idx = ragged.owners(counts)
    offsets = ragged.lengths_to_offsets(counts)
    source_idx = pc.index_in(
        mix64(shingles, pair_idx),
        pa.array(mix64(source_shingles, ragged.owners(source_counts))),
    )
    source_idx = source_idx.fill_null(-config.width).to_numpy()

    starts = ragged.concat_ranges(
        offsets[:-1], np.maximum(counts - config.width + 1, 0)
    )
    cum_matches = ragged.lengths_to_offsets(source_idx >= 0)
    starts = starts[
        cum_matches[starts + config.width] - cum_matches[starts] >= config.least_shared
    ]
    cum_gaps = ragged.lengths_to_offsets(np.diff(source_idx) != 1)
    is_exact = cum_gaps[starts + config.width - 1] == cum_gaps[starts]
    exact_starts = starts[is_exact]
    fuzzy_starts = starts[~is_exact]

    # Align each inexact candidate with the source, using its middle matching shingle as the anchor.
    anchors = np.flatnonzero(source_idx >= 0)[
        (cum_matches[fuzzy_starts] + cum_matches[fuzzy_starts + config.width]) // 2
    ]
    source_offsets = ragged.lengths_to_offsets(source_counts)
    bounds = (
        source_offsets[pair_idx[fuzzy_starts]],
        source_offsets[pair_idx[fuzzy_starts] + 1] - config.width,
    )
    source_starts = (source_idx[anchors] - (anchors - fuzzy_starts)).clip(*bounds)
    n_shared = _count_shared_shingles(
        source_idx, fuzzy_starts, source_starts, config.width
    )
    match_starts = np.concatenate(
        [exact_starts, fuzzy_starts[n_shared >= config.least_shared]]
    )
    first_word = match_starts + (words.offsets - offsets)[pair_idx[match_starts]]
    merged_spans = ragged.merge_spans(
        words.starts[first_word], words.ends[first_word + config.words - 1]
    )
    row_idx, spans = _to_document_spans(chunk, words, *merged_spans)
    return {**spans, "source_id": chunk["source_id"].take(row_idx)}


def fingerprint_passages(chunk: pa.RecordBatch, config: PassageMatchConfig) -> Columns:
    """Return the span and 64-bit hash (`key`) of every passage in each excerpt (`text`, at byte offset `start`)."""
    words = Words.of(chunk["text"])
    fingerprints, counts = words.shingles(config.words)
    first_word = ragged.concat_ranges(words.offsets[:-1], counts)
    _, spans = _to_document_spans(
        chunk,
        words,
        words.starts[first_word],
        words.ends[first_word + config.words - 1],
    )
    return {**spans, "key": fingerprints.view(np.int64)}


def _count_shared_shingles(
    source_idx: np.ndarray, starts: np.ndarray, source_starts: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct shingles that each passage shares with its aligned source passage."""
    n_shared = np.zeros(len(starts), np.int64)
    for batch in (
        slice(offset, offset + _PASSAGE_BATCH_SIZE)
        for offset in range(0, len(starts), _PASSAGE_BATCH_SIZE)
    ):
        positions = np.sort(
            source_idx[starts[batch, None] + np.arange(width)]
            - source_starts[batch, None]
        )
        n_shared[batch] = (
            (positions >= 0)
            & (positions < width)
            & (np.diff(positions, prepend=-1) != 0)
        ).sum(axis=1)
    return n_shared


def _to_document_spans(
    chunk: pa.RecordBatch, words: Words, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, Columns]:
    """Convert spans over the chunk's concatenated excerpts to row indices and document-relative spans."""
    row_idx = np.searchsorted(words.text_starts, starts, side="right") - 1
    shift = chunk["start"].to_numpy()[row_idx] - words.text_starts[row_idx]
    starts = (starts + shift).astype(np.int32)
    ends = (ends + shift).astype(np.int32)
    return row_idx, {
        "doc_id": chunk["doc_id"].take(row_idx),
        "start": starts,
        "end": ends,
    }
