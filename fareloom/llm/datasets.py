"""Read and split the corpus datasets, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `embeddings` dataset."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Return whether a row is in the given fold. Uses the CRC-32 of `doc_id` so other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % folds == fold


def has_held_out_label() -> Column:
    """Return whether a row is in the classifier test split, which contains one third of the documents."""
    return in_fold(1, folds=3)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifier training labels, excluding the held-out test split."""
    return read_dataset(spark, data_dir, "labels").filter(~has_held_out_label())
