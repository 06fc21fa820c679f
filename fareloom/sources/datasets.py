"""Readers for the shop's tables, each stored as `<name>.parquet` in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fareloom.operators.frames import select_fields
from fareloom.operators.mailings import MailingLookups
from fareloom.schemas import (
    BOOLEAN,
    DATE,
    EXPORT_LINE_SCHEMA,
    LONG,
    REPORT_SCHEMA,
    TEXT,
    TIME,
    VISIT_SCHEMA,
    make_schema,
)

TABLE_SCHEMAS = {
    "visits": VISIT_SCHEMA,
    "visit_export": EXPORT_LINE_SCHEMA,
    "report_files": make_schema(file_id=LONG, file_text=TEXT),
    "mailing_report": REPORT_SCHEMA,
    "mailing_recipients": make_schema(
        client_id=LONG, mailing_id=TEXT, send_date=DATE, held_out=BOOLEAN
    ),
    "unfiltered_visits": VISIT_SCHEMA,
    "visit_starts": make_schema(visit_id=LONG, started_at=TIME),
    "client_reviews": make_schema(client_id=LONG, reviewed_on=DATE, is_robot=BOOLEAN),
    "campaign_map": make_schema(mailing_name=TEXT, utm_campaign=TEXT),
    "transactional_mailings": make_schema(mailing_name=TEXT),
    "product_categories": make_schema(category=TEXT),
}


def scan_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read a table from `data_dir` with its declared schema, optionally selecting only `columns`."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return select_fields(df, columns) if columns else df


def scan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw mailing report with enough partitions to parse it on all cores."""
    return ensure_min_parallelism(scan_table(spark, data_dir, "mailing_report"))


def scan_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export lines with enough partitions to parse them on all cores."""
    return ensure_min_parallelism(scan_table(spark, data_dir, "visit_export"))


def scan_lookups(spark: SparkSession, data_dir: str) -> MailingLookups:
    """Read the two lookup tables used to tag mailings."""
    return MailingLookups(
        scan_table(spark, data_dir, "campaign_map"),
        scan_table(spark, data_dir, "transactional_mailings"),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive per-row work.

    Large tables already have enough partitions and are not shuffled.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )
