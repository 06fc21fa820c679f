"""Exact passage similarity join using prefix filtering on the rarest shingles.

Two passages that share `least_shared` shingles must share one of the `width - least_shared + 1` rarest of each, so only
those are indexed. A common line in otherwise different texts therefore produces no candidate pairs.

Adjacent passages in a posting list are shuffled together as one segment. Shingles that occur in no other document are
replaced with 0, so segments that differ only in those shingles compare equal.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import least, lit, shiftleft

from fareloom.llm import ragged
from fareloom.llm.compact_windows import Columns, PassageMatchConfig
from fareloom.llm.words import Words, distinct_per_text

_PASSAGE_BATCH_SIZE = 2**12
_SHINGLES_AT_ONCE = 2**11


def extract_positional_shingles(
    batch: pa.RecordBatch, rule: PassageMatchConfig
) -> Columns:
    """Return the hash (`key`) and position (`place`) of every shingle in each excerpt (`text`, at byte offset `start`)."""
    shingles, counts = Words.of(batch["text"]).shingles(rule.shingle_words)
    excerpt_keys = {
        name: batch[name].take(ragged.owners(counts)) for name in ("doc_id", "start")
    }
    return {
        **excerpt_keys,
        "place": ragged.concat_ranges(0, counts).astype(np.int32),
        "key": shingles.view(np.int64),
    }


def pack_shared_shingle(
    place: Column, frequency: Column, in_earlier_doc: Column
) -> Column:
    """Pack a shingle's frequency, its position and whether it occurs in an earlier document into one bigint.

    The frequency is capped at 31 bits. It is only used to rank shingles by rarity, so ties at the cap are harmless.
    """
    return (
        shiftleft(least(frequency, lit(2**31 - 1)), 32)
        + 2 * place.cast("bigint")
        + in_earlier_doc.cast("bigint")
    )


def build_segment_postings(
    batch: pa.RecordBatch, rule: PassageMatchConfig, as_suspects: bool
) -> Columns:
    """Split excerpts into segments, each keyed by the rare shingle that identifies its posting list.

    `shared` holds one `pack_shared_shingle` value per shared shingle, and `cut` holds the spans marked for removal.
    With `as_suspects`, only suspect passages are indexed: those that are not fully covered by `cut` and share enough
    shingles with earlier documents.
    """
    words = Words.of(batch["text"])
    shingles, counts = words.shingles(rule.shingle_words)
    offsets = ragged.lengths_to_offsets(counts)
    row_idx = ragged.owners(counts)
    word_idx = ragged.concat_ranges(words.offsets[:-1], counts)
    shift = batch["start"].to_numpy() - words.text_starts[:-1]
    starts = words.starts[word_idx] + shift[row_idx]
    ends = words.ends[word_idx + rule.shingle_words - 1] + shift[row_idx]

    shared, shared_offsets = ragged.from_lists(batch["shared"])
    shared_idx = offsets[:-1].repeat(np.diff(shared_offsets)) + (
        (shared & 0xFFFFFFFF) >> 1
    )
    frequencies = np.zeros(len(shingles), np.int64)
    eligible = np.zeros(len(shingles), bool)
    frequencies[shared_idx], eligible[shared_idx] = shared >> 32, (
        shared & 1 if as_suspects else True
    )
    shingles = np.where(frequencies > 0, shingles.view(np.int64), 0)

    passages = ragged.concat_ranges(
        offsets[:-1], np.maximum(counts - rule.width + 1, 0)
    )
    eligible_cumsum = ragged.lengths_to_offsets(eligible)
    passages = passages[
        eligible_cumsum[passages + rule.width] - eligible_cumsum[passages]
        >= rule.least_shared
    ]
    if as_suspects:
        passages = passages[
            ~_is_span_covered(
                batch["cut"],
                row_idx[passages],
                starts[passages],
                ends[passages + rule.width - 1],
            )
        ]

    key_idx, first, last = _select_rarest_shingles(
        shingles, frequencies, passages, rule
    )
    lengths = last - first + rule.width
    # Drop highly repetitive segments, which have too few distinct shingles to match anything.
    can_match = (
        distinct_per_text(shingles[ragged.concat_ranges(first, lengths)], lengths)[2]
        >= rule.least_shared
    )
    key_idx, first, lengths = key_idx[can_match], first[can_match], lengths[can_match]
    shingle_idx = ragged.concat_ranges(first, lengths)
    columns = (
        {"shingles": shingles, "starts": starts, "ends": ends}
        if as_suspects
        else {"shingles": shingles}
    )
    segments = {
        name: ragged.to_lists(values[shingle_idx], lengths)
        for name, values in columns.items()
    }
    return {
        "list": shingles[key_idx],
        "doc_id": batch["doc_id"].take(row_idx[key_idx]),
        **segments,
    }


def match_tile(tile: pa.Table, rule: PassageMatchConfig) -> pa.Table:
    """Match each suspect passage to the first earlier source in its posting list that contains a similar passage.

    Rows with a non-null `starts` are suspects; the rest are sources.
    """
    is_suspect = pc.is_valid(tile["starts"])
    suspects = tile.filter(is_suspect)
    sources = tile.filter(pc.invert(is_suspect)).sort_by("doc_id")
    (own, offsets), (other, source_offsets) = (
        ragged.from_lists(side["shingles"]) for side in (suspects, sources)
    )
    vocabulary, other = np.unique(other, return_inverse=True)
    own = (
        pc.index_in(pa.array(own, mask=own == 0), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    n_passages = np.diff(source_offsets) - rule.width + 1
    source_starts = ragged.concat_ranges(source_offsets[:-1], n_passages)
    source_ids = sources["doc_id"].to_numpy().repeat(n_passages)

    may_match = (
        _count_shared_shingles(own, offsets, other, source_offsets) >= rule.least_shared
    )
    may_match &= suspects["list"].to_numpy()[:, None] == sources["list"].to_numpy()
    may_match &= suspects["doc_id"].to_numpy()[:, None] > sources["doc_id"].to_numpy()
    matches = np.full(len(own), -1)
    for segment in np.flatnonzero(may_match.any(axis=1)):
        start = offsets[segment]
        stop = offsets[segment + 1]
        candidates = np.flatnonzero(may_match[segment].repeat(n_passages))
        candidate_idx = _first_alike(
            own[start:stop], other, source_starts[candidates], len(vocabulary), rule
        )
        matches[start : start + len(candidate_idx)] = np.where(
            candidate_idx >= 0, candidates[candidate_idx], -1
        )
    matched_idx = np.flatnonzero(matches >= 0)
    return pa.table(
        {
            "doc_id": suspects["doc_id"].take(
                ragged.owners(np.diff(offsets))[matched_idx]
            ),
            "start": ragged.from_lists(suspects["starts"])[0][matched_idx].astype(
                np.int32
            ),
            "end": ragged.from_lists(suspects["ends"])[0][
                matched_idx + rule.width - 1
            ].astype(np.int32),
            "source_id": source_ids[matches[matched_idx]],
        }
    )


def _flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent row indices followed by one array per field."""
    row_idx = ragged.owners(lists.value_lengths().to_numpy())
    return [
        row_idx,
        *(field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()),
    ]


def _is_span_covered(
    cut: pa.ListArray, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return whether each span is contained in one of its row's `cut` spans, which must be sorted and disjoint."""
    cut_row_idx, *bounds = _flatten_struct_lists(cut)
    cut_starts, cut_ends = (
        np.append(-1, (cut_row_idx << 32) + bound) for bound in bounds
    )
    return (row_idx << 32) + ends <= cut_ends[
        np.searchsorted(cut_starts, (row_idx << 32) + starts, side="right") - 1
    ]


def _select_rarest_shingles(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    passages: np.ndarray,
    rule: PassageMatchConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of shared shingles that rank among a passage's rarest, with the first and last such passage."""
    order = np.lexsort((shingles, frequencies))
    prefix_length = rule.width - rule.least_shared + 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    first = np.full(len(order), len(order))
    last = np.full(len(order), -1)
    for batch in (
        passages[i : i + _PASSAGE_BATCH_SIZE]
        for i in range(0, len(passages), _PASSAGE_BATCH_SIZE)
    ):
        rarest = order[
            np.sort(ranks[batch[:, None] + np.arange(rule.width)])[:, :prefix_length]
        ].ravel()
        np.minimum.at(first, rarest, batch.repeat(prefix_length))
        np.maximum.at(last, rarest, batch.repeat(prefix_length))
    key_idx = np.flatnonzero((last >= 0) & (frequencies > 0))
    return key_idx, first[key_idx], last[key_idx]


def _count_shared_shingles(
    own: np.ndarray, offsets: np.ndarray, other: np.ndarray, source_offsets: np.ndarray
) -> np.ndarray:
    """Count the distinct shingles shared by each suspect-source pair, an upper bound for any two of their passages."""
    shared_ids = np.unique(own[own >= 0])
    counts = np.zeros((len(offsets) - 1, len(source_offsets) - 1), np.float32)
    for batch in (
        shared_ids[i : i + _SHINGLES_AT_ONCE]
        for i in range(0, len(shared_ids), _SHINGLES_AT_ONCE)
    ):
        column_idx = np.zeros(other.max() + 2, np.int32)
        column_idx[batch] = np.arange(1, len(batch) + 1)
        suspect_matrix, source_matrix = (
            np.zeros((n_segments, len(batch) + 1), np.float32)
            for n_segments in counts.shape
        )
        suspect_matrix[ragged.owners(np.diff(offsets)), column_idx[own]] = 1
        source_matrix[ragged.owners(np.diff(source_offsets)), column_idx[other]] = 1
        counts += suspect_matrix[:, 1:] @ source_matrix[:, 1:].T
    return counts


def _first_alike(
    own: np.ndarray,
    other: np.ndarray,
    offered: np.ndarray,
    n_distinct: int,
    rule: PassageMatchConfig,
) -> np.ndarray:
    """For each passage in segment `own`, return the index into `offered` of its first match, or -1 if there is none.

    `offered` holds the start offsets of the candidate passages in `other`. Shingles are encoded as ids below
    `n_distinct`, with -1 for those absent from `other`.
    """
    shared_ids = np.unique(own[own >= 0])
    column_idx = np.zeros(n_distinct + 1, np.int32)
    column_idx[shared_ids] = np.arange(1, len(shared_ids) + 1)

    def encode_multi_hot(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(starts), len(shared_ids) + 1), np.float32)
        matrix[
            np.arange(len(starts))[:, None],
            shingles[starts[:, None] + np.arange(rule.width)],
        ] = 1
        return matrix[:, 1:]

    own = column_idx[own]
    other = column_idx[other[offered[0] : offered[-1] + rule.width]]
    offered = offered - offered[0]
    shared_cumsum = ragged.lengths_to_offsets(other > 0)
    candidates = np.flatnonzero(
        shared_cumsum[offered + rule.width] - shared_cumsum[offered]
        >= rule.least_shared
    )
    unmatched = np.arange(len(own) - rule.width + 1)
    matches = np.full(len(unmatched), -1)
    suspect_matrix = encode_multi_hot(own, unmatched)
    batch_size = rule.width
    # Start with a small batch, since most passages match one of the first few candidates.
    while len(unmatched) and len(candidates):
        is_similar = (
            suspect_matrix[unmatched]
            @ encode_multi_hot(other, offered[candidates[:batch_size]]).T
            >= rule.least_shared
        )
        is_matched = is_similar.any(axis=1)
        matches[unmatched[is_matched]] = candidates[
            is_similar.argmax(axis=1)[is_matched]
        ]
        unmatched = unmatched[~is_matched]
        candidates = candidates[batch_size:]
        batch_size = min(4 * batch_size, _PASSAGE_BATCH_SIZE)
    return matches
