"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds a word-level FM-index per shard, and runs a backward search for
every benchmark window. Documents are never shuffled, and the benchmark is read in blocks, so it can be any size.
Every shard scans the full benchmark, so search dominates indexing cost when the benchmark is much larger than
`shard_bytes`. Larger shards then reduce runtime but use more memory. The number of rows per shard is capped by
`spark.sql.execution.arrow.maxRecordsPerBatch`.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is an n-gram of
`window` consecutive words from a benchmark item. A shorter item yields one window; an item with no words yields none.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from fareloom.llm import ragged
from fareloom.llm.fm_index import FmIndex
from fareloom.llm.spans import remove_spans
from fareloom.llm.tasks import QuerySet, apply_text_udf, query_set, text_chunks
from fareloom.llm.words import NOT_ALPHANUMERIC, Words

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
SHARD_BYTES = 2 * 2**20

_ITEMS_PER_BLOCK = 4096
_END_OF_TEXT, _FIRST_WORD = 1, 2
_OVERLAP_SCHEMA = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start: int, end: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute the overlap between each row of `docs` and `benchmark` (item_id, text).

    Output columns:
        doc_id: The document ID.
        n_words: The number of words in the document.
        n_hit: The number of words covered by a matching window.
        item_ids: The distinct IDs of the matched items, sorted as strings.
        spans: The merged byte spans of the matched words.
        contaminated: Whether there are matches and they cover at least `percent` percent of the words.
        clean_text: The text with the spans removed.

    Null or empty texts have no words and are never contaminated. Long texts are searched in full. Every input row
    produces an output row, even if its ID is null or duplicated. Items that share an ID count as one. Items with a
    null ID still match but are omitted from `item_ids`. An empty benchmark yields no matches, and empty `docs` yields
    no rows.
    """
    overlap_df = docs.select(
        "doc_id",
        "text",
        _compute_benchmark_overlap(benchmark, window, shard_bytes).alias("found"),
    )
    return overlap_df.select(
        "doc_id",
        "found.*",
        _is_contaminated(col("found"), percent).alias("contaminated"),
        remove_spans(col("text"), col("found.spans")).alias("clean_text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated. Remaining rows keep all columns unchanged."""
    overlap_df = docs.select(
        struct("*").alias("row"),
        _compute_benchmark_overlap(benchmark, window, shard_bytes).alias("found"),
    )
    return overlap_df.filter(~_is_contaminated(col("found"), percent)).select("row.*")


def _is_contaminated(overlap: Column, percent: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= percent * overlap["n_words"]
    )


def _compute_benchmark_overlap(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> Column:
    items = query_set(
        benchmark.select(col("item_id").cast("string"), "text").distinct()
    )
    return apply_text_udf(
        lambda texts: _Shard(texts).findings(items, window),
        _OVERLAP_SCHEMA,
        shard_bytes,
    )


class _Shard:
    """A batch of documents and its word-level FM-index. A separator after each text prevents cross-document matches."""

    def __init__(self, texts: pa.Array):
        self.words = Words.of(texts, NOT_ALPHANUMERIC)
        encoded = self.words.spellings().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.index = FmIndex(
            np.insert(
                encoded.indices.to_numpy() + _FIRST_WORD,
                self.words.offsets[1:],
                _END_OF_TEXT,
            )
        )
        self.text_positions = self.words.offsets[:-1] + np.arange(len(texts))

    def findings(self, items: QuerySet, window: int) -> pa.StructArray:
        """Search for all benchmark items and aggregate the matches per document."""
        n_docs = len(self.text_positions)
        starts = ends = np.zeros(0, np.int64)
        item_ids = [set() for _ in range(n_docs)]
        for block in text_chunks(items.blocks(_ITEMS_PER_BLOCK)):
            item_idx, *windows = self._found_windows(block["text"], window)
            # Identical windows map to the same index rows, so deduplicate them and locate each only once.
            (first_rows, counts, lengths), phrase_ids = np.unique(
                windows, axis=1, return_inverse=True
            )
            positions = self.index.locate(ragged.concat_ranges(first_rows, counts))
            starts, ends = ragged.merge_spans(
                np.concatenate([starts, positions]),
                np.concatenate([ends, positions + np.repeat(lengths, counts)]),
            )
            for doc_idx, ids in self._items_per_text(
                positions, counts, phrase_ids.ravel(), block["item_id"].take(item_idx)
            ):
                item_ids[doc_idx].update(ids)

        doc_idx = self._text_at(starts)
        doc_starts = self.words.text_starts[doc_idx]
        byte_spans = (
            self.words.starts[starts - doc_idx] - doc_starts,
            self.words.ends[ends - doc_idx - 1] - doc_starts,
        )
        spans = pa.StructArray.from_arrays(
            [offsets.astype(np.int32) for offsets in byte_spans], ["start", "end"]
        )
        n_spans = np.bincount(doc_idx, minlength=n_docs)
        columns = {
            "n_words": self.words.counts,
            "n_hit": ragged.sums(ends - starts, ragged.lengths_to_offsets(n_spans)),
            "item_ids": pa.array(
                [sorted(ids) for ids in item_ids], pa.list_(pa.string())
            ),
            "spans": ragged.to_lists(spans, n_spans),
        }
        return pa.record_batch(columns).to_struct_array()

    def _found_windows(
        self, item_texts: pa.Array, window: int
    ) -> tuple[np.ndarray, ...]:
        """Return the item index, first FM-index row, occurrence count and length of each matching window."""
        words = Words.of(item_texts, NOT_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        item_idx, starts = ragged.owners(n_windows), ragged.concat_ranges(
            words.offsets[:-1], n_windows
        )
        lengths = np.minimum(words.counts, window)[item_idx]

        cum_unknown = ragged.lengths_to_offsets(word_ids < 0)
        in_vocabulary = cum_unknown[starts + lengths] == cum_unknown[starts]
        item_idx, starts, lengths = (
            item_idx[in_vocabulary],
            starts[in_vocabulary],
            lengths[in_vocabulary],
        )
        first_rows, counts = self.index.search(word_ids + _FIRST_WORD, starts, lengths)
        return tuple(
            column[counts > 0] for column in (item_idx, first_rows, counts, lengths)
        )

    def _items_per_text(
        self,
        positions: np.ndarray,
        counts: np.ndarray,
        phrase_ids: np.ndarray,
        item_ids: pa.Array,
    ) -> Iterator[tuple[int, list[str]]]:
        """Join phrase occurrences to their benchmark items and return the distinct item IDs per document."""
        occurrences = pa.table(
            {"phrase": ragged.owners(counts), "text": self._text_at(positions)}
        )
        phrase_doc_pairs = occurrences.group_by(
            ["phrase", "text"], use_threads=False
        ).aggregate([])
        matches = phrase_doc_pairs.join(
            pa.table({"phrase": phrase_ids, "id": item_ids}),
            "phrase",
            use_threads=False,
        )
        items_per_doc = matches.group_by("text", use_threads=False).aggregate(
            [("id", "distinct")]
        )
        return zip(
            items_per_doc["text"].to_pylist(), items_per_doc["id_distinct"].to_pylist()
        )

    def _text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_positions, positions, side="right") - 1
