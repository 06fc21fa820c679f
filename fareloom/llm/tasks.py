"""Helpers for running NumPy code over DataFrames with bounded memory per process."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyarrow.parquet import ParquetFile
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor

from fareloom.llm import ragged
from fareloom.workspace import stored

CHUNK_BYTES = 2**20
_ROW_BYTES = 64

_SLAB_SCHEMA = "part bigint, start bigint, slab binary"
_SLAB_BYTES = 2**16
_SLABS_PER_GROUP = 256
_COLLECTED_BYTES = 4 * 2**20

Value = TypeVar("Value")


def iter_chunk_slices(*columns: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `size` bytes of text. Rows are never split, so a chunk may exceed `size` by one row."""
    lengths = (
        sum(
            pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
            for texts in columns
        )
        + _ROW_BYTES
    )
    chunk_starts = ragged.find_run_starts(
        ragged.lengths_to_offsets(lengths)[:-1] // size
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(lengths)])


def text_chunks(
    batches: Iterable[pa.RecordBatch],
    size: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks whose text columns total about `size` bytes."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(*batch.select(columns).columns, size=size)
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, pa.Array | np.ndarray]],
    schema: str,
    size: int = CHUNK_BYTES,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply `func` to each chunk of `df`. It must return a mapping of output column names to arrays."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            pa.record_batch(func(chunk))
            for chunk in text_chunks(batches, size, columns)
        )
        release_memory()

    return df.mapInArrow(map_partition, schema)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, size: int = CHUNK_BYTES
) -> Column:
    """Apply `func` to chunks of the `text` column as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[rows]) for rows in iter_chunk_slices(texts, size=size)]
        )
        release_memory()
        return results

    # Mark the UDF nondeterministic so Spark does not inline it into filters on its result and evaluate it twice.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        col("text").cast("string")
    )


def sum_partition_arrays(
    df: DataFrame, partial_sum: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Compute the element-wise sum of the arrays that `partial_sum` returns for each partition.

    `partial_sum` must always return the same shape and dtype, and zeros for an empty partition. The arrays are split
    into slabs and tree-reduced on the executors until they are small enough to collect or only one array remains.
    """
    total = partial_sum(iter(()))
    dtype = total.dtype
    slab_len = _SLAB_BYTES // total.itemsize

    def compute_slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial_sum(batches).ravel()
        partition_id = TaskContext.get().partitionId()
        for start in range(0, len(values), slab_len):
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "start": [start],
                    "slab": [values[start:][:slab_len].tobytes()],
                }
            )

    def sum_slabs(group: pa.Table) -> pa.Table:
        slab = sum(np.frombuffer(slab.as_buffer(), dtype) for slab in group["slab"])
        return group.select(["part", "start"])[:1].append_column(
            "slab", [[slab.tobytes()]]
        )

    slabs = df.mapInArrow(compute_slabs, _SLAB_SCHEMA)
    n_parts = df.rdd.getNumPartitions()
    while n_parts > 1 and n_parts * total.nbytes > _COLLECTED_BYTES:
        groups = slabs.withColumn(
            "part", floor(col("part") / _SLABS_PER_GROUP)
        ).groupBy("part", "start")
        slabs = stored(groups.applyInArrow(sum_slabs, _SLAB_SCHEMA), "sums")
        n_parts = math.ceil(n_parts / _SLABS_PER_GROUP)
    for _, start, slab in slabs.collect():
        total.flat[start : start + slab_len] += np.frombuffer(slab, dtype)
    return total


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a getter for tasks. The broadcast is reused across jobs."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(broadcast.value)


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a path or URI to its file system and the path within it."""
    return (
        FileSystem.from_uri(path)
        if urlsplit(path).scheme
        else (LocalFileSystem(), path)
    )


@dataclass(frozen=True)
class QuerySet:
    """A side input that every task reads in full, such as the queries of a search.

    Rows are kept in shared storage and streamed in batches, so they do not need to fit in memory.
    """

    files: tuple[str, ...]

    def blocks(self, batch_size: int) -> Iterator[pa.RecordBatch]:
        """Yield all rows in batches of at most `batch_size`."""
        for file in self.files:
            fs, path = resolve_file_system(file)
            with fs.open_input_file(path) as source:
                yield from ParquetFile(source).iter_batches(
                    batch_size, use_threads=False
                )


def query_set(df: DataFrame) -> QuerySet:
    """Write `df` to shared storage as a `QuerySet`, rebalanced into as few files as its size allows."""
    return QuerySet(
        tuple(sorted(stored(df.hint("rebalance"), "query-set").inputFiles()))
    )


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused across tasks and would otherwise stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
