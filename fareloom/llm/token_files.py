"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

A corpus is a directory of shards in ascending `doc_id` order. Each shard has three headerless little-endian files:

    <name>.tokens    uint16 if the vocabulary fits, otherwise uint32: the concatenated token ids of its documents
    <name>.offsets   uint64: the start offset of each document in .tokens, followed by the end offset of the last
    <name>.doc_ids   int64: the id of each document

The `shards` Parquet table in that directory is the manifest. It lists each shard with its `base`, the total number of
tokens in all preceding shards. The manifest is written last, and every task attempt uses unique file names, so it never
lists orphaned files from a lost executor.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from fareloom.llm import ragged
from fareloom.llm.documents import select_id_and_text
from fareloom.llm.tasks import resolve_file_system, release_memory, text_chunks
from fareloom.llm.tokenizing import ENCODING_CHUNK_BYTES, Encoder, TokenizerFile
from fareloom.llm.words import to_binary_array
from fareloom.session import overridden
from fareloom.sources.filesystem import Folder
from fareloom.workspace import stored

SHARD_TOKENS = 2**26

_SHARD_SCHEMA = "shard array<bigint>, name string, token_type string, n_documents bigint, n_without_id bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 2**19
# The executor and its Python worker hold several off-heap copies of each text batch. This size fits in one chunk.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": ENCODING_CHUNK_BYTES * 3 // 4
}

# (document ids, concatenated token ids, token count per document)
_EncodedChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Encode each text, append `end_id`, write the corpus to `folder` and return the shard manifest.

    Each task writes a range of ids and rolls over to a new shard after reaching `shard_tokens`. Null or empty text
    encodes to just `end_id`, and long texts are not truncated. No rows are dropped: null ids sort first, and rows
    with duplicate ids are ordered by text hash. Empty input produces no shards.
    """
    spark = docs.sparkSession
    if "shards" in Folder(spark, folder).names():
        raise FileExistsError(f"{folder} holds a corpus already")
    uri = Folder(spark, folder).create()
    get_encoder = tokenizer.encoder_per_worker(spark)
    token_type = "<u2" if max(Encoder(tokenizer).greatest_id, end_id) < 2**16 else "<u4"
    # The source partition id is only a salt, so that heavily duplicated rows can spread across shards.
    sort_keys = ["doc_id", "text_hash", "origin"]
    sorted_docs = (
        select_id_and_text(docs)
        .withColumn("text", make_valid_utf8("text"))
        .withColumns({"text_hash": xxhash64("text"), "origin": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        chunks = text_chunks(batches, ENCODING_CHUNK_BYTES)
        encoded_chunks = (
            _encode_chunk(chunk, get_encoder(), token_type, end_id) for chunk in chunks
        )
        for shard_index, first_chunk in enumerate(encoded_chunks):
            name = f"shard-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}"
            entry = {
                "shard": [partition_id, shard_index],
                "name": name,
                "token_type": token_type,
            }
            entry |= _write_shard(
                chain([first_chunk], encoded_chunks), f"{uri}/{name}", shard_tokens
            )
            yield pa.RecordBatch.from_pylist([entry])

    with overridden(spark, _SMALL_BATCH_CONF):
        shards = stored(
            sorted_docs.select("doc_id", "text").mapInArrow(
                write_partition, _SHARD_SCHEMA
            ),
            "token-shards",
        )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards.withColumn(
        "base", zeroifnull(F.sum("n_tokens").over(preceding_shards))
    ).write.parquet(f"{folder}/shards")
    return list_shards(docs.sparkSession, folder)


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard manifest of a corpus."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, base bigint").parquet(
        f"{folder}/shards"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read a corpus as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array, or a binary value of little-endian uint32 ids if `packed` is set.
    """
    uri = Folder(spark, folder).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard.open(uri, entry["name"], entry["token_type"])
            yield from _iter_document_batches(
                shard, entry["base"], entry["n_without_id"], packed
            )
        release_memory()

    shards = list_shards(spark, folder)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<bigint>'}"
    return shards.repartition(max(1, shards.count())).mapInArrow(read_partition, schema)


@dataclass(frozen=True)
class Shard:
    """The token, offset and document id arrays of a shard. `shard[i]` returns the token ids of the i-th document."""

    tokens: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray

    @classmethod
    def open(cls, folder: str, name: str, token_type: str) -> "Shard":
        """Memory-map a local shard. Shards in an object store cannot be mapped and are read into memory instead."""
        fs, path = resolve_file_system(f"{folder}/{name}")

        def load_array(suffix: str, dtype: str) -> np.ndarray:
            if isinstance(fs, LocalFileSystem):
                return np.memmap(path + suffix, dtype, mode="r")
            with fs.open_input_stream(path + suffix) as stream:
                return np.frombuffer(stream.read(), dtype)

        return cls(
            load_array(".tokens", token_type),
            load_array(".offsets", "<u8"),
            load_array(".doc_ids", "<i8"),
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens[self.offsets[position] : self.offsets[position + 1]]


def _encode_chunk(
    chunk: pa.RecordBatch, encoder: Encoder, token_type: str, end_id: int
) -> _EncodedChunk:
    token_ids, counts = encoder.encode(chunk["text"])
    release_memory()
    return (
        chunk["doc_id"],
        np.insert(token_ids.astype(token_type), np.cumsum(counts), end_id),
        counts + 1,
    )


def _write_shard(
    chunks: Iterator[_EncodedChunk], path_prefix: str, shard_tokens: int
) -> dict[str, int]:
    """Write chunks until the shard reaches `shard_tokens` or input ends, and return its document and token counts."""
    fs, path = resolve_file_system(path_prefix)
    n_documents = n_without_id = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}.tokens") as token_file,
        fs.open_output_stream(f"{path}.offsets") as offset_file,
        fs.open_output_stream(f"{path}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, tokens, counts in chunks:
            token_file.write(tokens)
            offset_file.write((n_tokens + np.cumsum(counts)).astype("<u8"))
            id_file.write(doc_ids.fill_null(0).to_numpy().astype("<i8"))
            n_documents += len(doc_ids)
            n_without_id += doc_ids.null_count
            n_tokens += len(tokens)
            if n_tokens >= shard_tokens:
                break
    return {
        "n_documents": n_documents,
        "n_without_id": n_without_id,
        "n_tokens": n_tokens,
    }


def _iter_document_batches(
    shard: Shard, base_offset: int, n_without_id: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = ragged.find_run_starts(shard.offsets[:-1] // _TOKENS_PER_BATCH)
    for start, end in zip(batch_starts, [*batch_starts[1:], len(shard)]):
        offsets = shard.offsets[start : end + 1].astype(np.int64)
        tokens = shard.tokens[offsets[0] : offsets[-1]]
        counts = np.diff(offsets)
        if packed:
            token_ids = to_binary_array(
                tokens.astype("<u4"), 4 * ragged.lengths_to_offsets(counts)
            ).cast(pa.binary())
        else:
            token_ids = ragged.to_lists(tokens.astype(np.int64), counts)
        doc_ids = pa.array(
            shard.doc_ids[start:end], mask=np.arange(start, end) < n_without_id
        )
        columns = {
            "doc_id": doc_ids,
            "start": base_offset + offsets[:-1],
            "n_tokens": counts,
            "token_ids": token_ids,
        }
        yield pa.record_batch(columns)
