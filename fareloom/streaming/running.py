"""Helpers for reading file streams, writing micro-batches to tables and running streaming queries.

Each job returns a `DataStreamWriter`. `start` runs it indefinitely; `run_available_now` processes the backlog and stops.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    raise_error,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fareloom.schemas import DATE
from fareloom.session import is_local, overridden
from fareloom.sources.exports import EXPORT_DATE_PATTERN, file_name
from fareloom.sources.filesystem import Folder
from fareloom.sources.tables import Batch, ParquetTable
from fareloom.workspace import cached

# Late rows must not be dropped, so state grows with history. RocksDB keeps it off-heap, and changelog checkpointing
# persists only each batch's changes. No output depends on time advancing, so no-data micro-batches are disabled.
_STATE_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`. A backlog is processed in bounded micro-batches."""
    Folder(spark, input_dir).create()
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "recursiveFileLookup": "true",
    }
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def read_export_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """The lines of the raw export files that appear in `<inbox>/export_date=<day>/`.

    A stream cannot number lines, so `line_id` is a hash of the file's path and the line.
    """
    Folder(spark, input_dir).create()
    options = {
        "maxFilesPerTrigger": max_files_per_trigger,
        "recursiveFileLookup": "true",
        "lineSep": "\n",
    }
    path = col("_metadata.file_path")
    invalid_path_error = raise_error(
        concat(path, lit(" does not lie in a folder export_date=<day>"))
    )
    return (
        spark.readStream.options(**options)
        .text(input_dir)
        .select(
            xxhash64(path, "value").alias("line_id"),
            coalesce(
                regexp_extract(path, EXPORT_DATE_PATTERN, 1).try_cast(DATE),
                invalid_path_error,
            ).alias("export_date"),
            file_name().alias("file_id"),
            col("value").alias("line_text"),
        )
    )


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream by `keys`, emitting one row per key in the micro-batch where it first appears.

    Spark does no map-side deduplication on streams, so all rows of a hot key would go to one task. A first pass is
    therefore salted by input partition ID, leaving one row per key and partition. Its state expires after one day, so
    only the second pass retains keys indefinitely. The watermark uses processing time, so no row is dropped as late.
    """
    salted = stream.withColumns(
        {"_reader": spark_partition_id(), "_read_at": current_timestamp()}
    )
    partially_deduplicated = salted.withWatermark(
        "_read_at", "1 day"
    ).dropDuplicatesWithinWatermark([*keys, "_reader"])
    return partially_deduplicated.drop("_reader", "_read_at").dropDuplicates(keys)


def get_or_create_state_setting(
    spark: SparkSession, progress_folder: str, name: str, initial_value: int
) -> int:
    """Return a setting that streaming state depends on. The first value is saved with the checkpoint and never changes."""
    folder = Folder(spark, f"{progress_folder}/settings")
    if name not in folder.names():
        folder.publish_text(name, str(initial_value))
    return int(folder.read_text(name))


def foreach_batch_writer(
    stream: DataFrame,
    progress_folder: str,
    write_batch: Callable[[DataFrame, Batch], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Call `write_batch` on each non-empty micro-batch. A restart may replay the last one with the same `Batch`.

    Batch identity includes the checkpoint location, so use a new `progress_folder` and a new target to start over.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() forces all state partitions to commit, even if `write_batch` skips an already processed batch.
            if batch_df.count():
                write_batch(batch_df, Batch(progress_folder, batch_id))

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", progress_folder)
        .foreachBatch(process_batch)
    )


def append_stream_writer(
    stream: DataFrame, target: ParquetTable, progress_folder: str
) -> DataStreamWriter:
    """Append each row of the stream exactly once."""
    return foreach_batch_writer(stream, progress_folder, target.append)


def upsert_stream_writer(
    aggregates: DataFrame, keys: list[str], target: ParquetTable, progress_folder: str
) -> DataStreamWriter:
    """Upsert a streaming aggregate into `target`, writing only the groups updated by each micro-batch."""

    def upsert_batch(updates: DataFrame, batch: Batch) -> None:
        target.merge(updates, replacing=updates.select(*keys), batch=batch)

    return foreach_batch_writer(
        aggregates, progress_folder, upsert_batch, mode="update"
    )


def default_state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions for a new streaming query: one per core."""
    return spark.sparkContext.defaultParallelism


def start(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query. The number of state partitions cannot change after the first start."""
    defaults = _STATE_SETTINGS | (_LOCAL_SETTINGS if is_local(spark) else {})
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    settings["spark.sql.shuffle.partitions"] = (
        state_partitions or default_state_partitions(spark)
    )
    # A streaming query copies the session config when it starts.
    with overridden(spark, settings):
        return writer.start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None
) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    query = start(spark, writer.trigger(availableNow=True), state_partitions)
    try:
        query.awaitTermination()
    finally:
        query.stop()
