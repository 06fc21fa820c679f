"""Storage layouts (schema, sort order and partitioning) of the tables maintained by the batch jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fareloom.schemas import (
    COUNTERS,
    DATE,
    INT,
    KEYED_ORDER_SCHEMA,
    LONG,
    MAILING_SCHEMA,
    ORDER_SCHEMA,
    TEXT,
    VISIT_SCHEMA,
    extend_schema,
    make_schema,
)
from fareloom.sources.exports import LINE_POSITION
from fareloom.sources.tables import Layout, ParquetTable
from fareloom.workspace import new_scratch_path

# Visits with purchases, plus lineage columns for the source export line (null for imported history).
VISIT_TABLE = Layout(
    extend_schema(VISIT_SCHEMA, export_date=DATE, file_id=TEXT, line_id=LINE_POSITION),
    order_by=("visit_id",),
    partition_by="visit_date",
)
COMPACT_VISIT_TABLE = Layout(
    VISIT_SCHEMA,
    order_by=("visit_id",),
    partition_by="visit_date",
    ordered_across_files=True,
)
LINE_QUARANTINE = Layout(
    make_schema(
        export_date=DATE,
        file_id=TEXT,
        line_id=LINE_POSITION,
        verdict=TEXT,
        line_text=TEXT,
    ),
    order_by=("line_id",),
    partition_by="export_date",
)
# Tombstones for visits whose latest merged version has no purchase, so an older export cannot reinsert them.
WITHDRAWALS = Layout(
    make_schema(visit_id=LONG, export_date=DATE),
    order_by=("visit_id",),
    partition_by="export_date",
)

ORDER_TABLE = Layout(ORDER_SCHEMA, order_by=("visitID",), ordered_across_files=True)
KEYED_ORDER_TABLE = Layout(
    KEYED_ORDER_SCHEMA, order_by=("visitID",), ordered_across_files=True
)
# Maps each purchase ID to the stored visits that contain or once contained it. The bucket is a hash of the ID.
PURCHASE_INDEX = Layout(
    make_schema(purchase_id=TEXT, visit_id=LONG, visit_date=DATE, bucket=LONG),
    order_by=("purchase_id",),
    partition_by="bucket",
)
ORDER_HISTORY = Layout(
    StructType(
        [
            *make_schema(
                purchase_id=TEXT, version_no=INT, valid_from=DATE, valid_to=DATE
            ),
            *ORDER_SCHEMA,
        ]
    ),
    order_by=("visitID",),
    partition_by="valid_from",
    ordered_across_files=True,
)

MAILING_TABLE = Layout(
    MAILING_SCHEMA, order_by=("date", "mailing_id"), ordered_across_files=True
)
COUNTER_KEY = ("report_date", "mailing_id", "variant_num")
COUNTER_TABLE = Layout(
    make_schema(
        report_date=DATE,
        mailing_id=TEXT,
        variant_num=TEXT,
        **dict.fromkeys(COUNTERS, LONG),
    ),
    order_by=COUNTER_KEY,
    ordered_across_files=True,
)
RECORD_QUARANTINE = Layout(
    make_schema(file_id=TEXT, record_no=INT, fault=TEXT, record_text=TEXT),
    order_by=("file_id", "record_no"),
)


def get_quarantine_table(table: ParquetTable, layout: Layout) -> ParquetTable:
    """Return the quarantine table for raw input rejected while loading `table`."""
    return ParquetTable(table.spark, f"{table.path}/quarantine", layout)


def get_withdrawals_table(visits: ParquetTable) -> ParquetTable:
    """Return the tombstone table for visits that were merged without a purchase."""
    return ParquetTable(visits.spark, f"{visits.path}/withdrawals", WITHDRAWALS)


def get_purchase_index_table(visits: ParquetTable) -> ParquetTable:
    """Return the index table that maps purchase IDs to visits."""
    return ParquetTable(visits.spark, f"{visits.path}/purchases", PURCHASE_INDEX)


def create_table(spark: SparkSession, purpose: str, layout: Layout) -> ParquetTable:
    """Create an empty table in the shared scratch directory."""
    return ParquetTable(spark, new_scratch_path(spark, purpose), layout)
