"""Exact top-k inner product search with term-at-a-time scoring.

Each task builds an inverted index over each block of its vectors, with one posting list per dimension. For each query,
it scatter-adds the weighted postings of the non-zero terms into a dense score array and selects the block's top k.
Spark then merges the per-block results. Vectors are never shuffled, and queries are streamed in batches, so there is no
limit on their number. Posting lists that cover most rows of a block are stored densely and added in a single pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    transform,
)

from fareloom.llm import ragged
from fareloom.llm.tasks import query_set

_QUERIES_PER_BLOCK = 1024
_COMPONENTS_PER_BLOCK = 2**21
_INT = np.iinfo(np.int32)
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize (vec_id, embedding) to (vec_id, weights) using floor(scale * x), clamped to the bigint range.

    Null vectors and vectors with a null or non-finite component are dropped.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    weights = transform(vector, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", weights.alias("weights"))


def find_top_k_matches(
    queries: DataFrame, vectors: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as (query_id, rank, vec_id, score).

    Both inputs need `vec_id` and integer `weights`. `skip_own` excludes vectors with the same id as the query. Ties
    are broken by ascending id, and a query with fewer than `k` candidates returns all of them.

    Rows with a null id, vector or component are ignored. Short or empty vectors are treated as zero-padded.
    Scores are clamped to the bigint range. With duplicate ids, each (query_id, vec_id) pair keeps its maximum
    score. The result is empty if either input is empty.
    """
    shared_queries = query_set(_filter_valid_vectors(queries).distinct())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(_Postings, _blocks(batches)):
            for query_batch in shared_queries.blocks(_QUERIES_PER_BLOCK):
                yield postings.best(query_batch, k, skip_own)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    candidates = _filter_valid_vectors(vectors).mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("bigint"), col("weights").cast("array<bigint>")
    )
    return typed.filter(isnotnull("vec_id") & forall("weights", isnotnull))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into larger blocks, since each block scans all queries and adds candidates to the merge."""
    buffer, size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        size += len(batch) + len(batch["weights"].flatten())
        if size >= _COMPONENTS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class _Postings:
    """Inverted index over a block of vectors sorted by id, mapping each dimension to its non-zero rows and weights."""

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("vec_id")
        self.n_rows = len(vectors)
        self.ids, self.first_rows = np.unique(
            vectors["vec_id"].to_numpy(), return_index=True
        )
        weights, offsets = ragged.from_lists(vectors["weights"])
        self.greatest_weight = np.abs(weights.astype(float)).max(initial=0)
        if self.greatest_weight < _INT.max:
            weights = weights.astype(np.int32)
        rows = ragged.owners(np.diff(offsets))
        terms = ragged.concat_ranges(0, np.diff(offsets))
        nonzero_indices = np.flatnonzero(weights)
        nonzero_indices = nonzero_indices[
            np.argsort(terms[nonzero_indices], kind="stable")
        ]
        self.lists = {
            int(terms[indices[0]]): self._list_of(rows[indices], weights[indices])
            for indices in np.split(
                nonzero_indices, ragged.find_run_starts(terms[nonzero_indices])
            )[1:]
        }

    def _list_of(
        self, rows: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray | slice, np.ndarray]:
        if 2 * len(rows) < self.n_rows:
            return rows, weights
        dense_weights = np.zeros(self.n_rows, weights.dtype)
        dense_weights[rows] = weights
        return slice(None), dense_weights

    def best(self, queries: pa.RecordBatch, k: int, skip_own: bool) -> pa.RecordBatch:
        """Return the top `k` vectors in this block for each query."""
        query_ids = queries["vec_id"].to_numpy()
        weights, offsets = ragged.from_lists(queries["weights"])
        top_ids, top_scores = [], []
        for query_id, query in zip(query_ids, np.split(weights, offsets[1:-1])):
            ids, scores = self.ids, self._scores(query)
            if skip_own:
                ids, scores = ids[ids != query_id], scores[ids != query_id]
            top_indices = _top_k_indices(scores, k)
            top_ids.append(ids[top_indices])
            top_scores.append(scores[top_indices])
        return pa.record_batch(
            {
                "query_id": np.repeat(query_ids, [len(ids) for ids in top_ids]),
                "vec_id": np.concatenate(top_ids),
                "score": np.concatenate(top_scores, dtype=np.int64),
            }
        )

    def _scores(self, query: np.ndarray) -> np.ndarray:
        """Score each id, accumulating in the narrowest type that cannot overflow: int32, int64 or Python int."""
        bound = np.abs(query.astype(float)).sum() * self.greatest_weight
        scores = np.zeros(
            self.n_rows,
            (
                np.int32
                if bound < _INT.max
                else np.int64 if bound < _LONG.max / 2 else object
            ),
        )
        for term in np.flatnonzero(query).tolist():
            if term in self.lists:
                rows, weights = self.lists[term]
                scores[rows] += weights.astype(scores.dtype, copy=False) * int(
                    query[term]
                )
        if scores.dtype == object:
            scores = scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        return (
            scores
            if len(self.ids) == self.n_rows
            else np.maximum.reduceat(scores, self.first_rows)
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )
