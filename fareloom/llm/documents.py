"""Normalize and deduplicate document DataFrames for use as operator input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from fareloom.operators.joins import broadcast_if_small
from fareloom.workspace import stored


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` (as bigint) and `text`, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, choosing the lexicographically greatest text. All rows with a null ID are kept.

    If there are no duplicate IDs, only the ID column is scanned.
    """
    id_counts = docs.dropna(subset="doc_id").groupBy("doc_id").count()
    duplicate_ids = stored(
        id_counts.filter("count > 1").select("doc_id"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    rows = docs.select(
        struct("*").alias("row"), "doc_id", coalesce("text", lit("")).alias("text")
    )
    deduplicated = (
        rows.groupBy("doc_id")
        .agg(max_by("row", "text").alias("row"))
        .join(duplicate_ids, "doc_id", "left_semi")
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
