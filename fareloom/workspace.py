"""Shared storage for intermediate results that is accessible to all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from fareloom.session import is_local, overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`.

    A local session without one gets a temporary folder, which goes when the process ends.
    A cluster must name one, because no machine's own disk is visible to the others.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        shared_dir = _get_temp_dir()
    if (
        not current_checkpoint_dir
        or urlsplit(shared_dir).path not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so the result is durable and is not recomputed downstream."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but materialize large results as Parquet for column pruning and size statistics.

    Spark cleans up the upstream shuffle files as soon as the write completes.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with overridden(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across writes within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="fareloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
