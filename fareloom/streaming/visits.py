"""Streaming alternative to the weekly job that updates the visit and order tables as data arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, floor, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    is_bad,
    is_purchase_line,
    parse_visits,
)
from fareloom.operators.orders import group_by_purchase, order_parts
from fareloom.operators.visits import filter_has_purchase
from fareloom.plans.layouts import get_quarantine_table
from fareloom.schemas import (
    DATE,
    KEYED_ORDER_SCHEMA,
    LONG,
    TEXT,
    VISIT_SCHEMA,
    extend_schema,
    make_schema,
)
from fareloom.sources.tables import Batch, Layout, ParquetTable
from fareloom.streaming.running import (
    foreach_batch_writer,
    deduplicate_stream,
    get_or_create_state_setting,
)

VISIT_LOG = Layout(
    make_schema(
        line_id=LONG,
        export_date=DATE,
        **{field.name: field.dataType for field in VISIT_SCHEMA}
    ),
    order_by=("line_id",),
    partition_by="export_date",
)
VISIT_LOG_QUARANTINE = Layout(
    make_schema(
        line_id=LONG, export_date=DATE, file_id=TEXT, line_text=TEXT, verdict=TEXT
    ),
    order_by=("line_id",),
)
LIVE_ORDERS = Layout(
    extend_schema(KEYED_ORDER_SCHEMA, cohort=LONG),
    order_by=("visitID",),
    partition_by="cohort",
)


def ingest_lines(
    lines: DataFrame, target: ParquetTable, progress_folder: str
) -> DataStreamWriter:
    """Append every valid purchase line exactly once, regardless of its date, and quarantine invalid lines."""
    quarantine = get_quarantine_table(target, VISIT_LOG_QUARANTINE)

    def append_batch(classified_lines: DataFrame, batch: Batch) -> None:
        quarantine.append(classified_lines.filter(is_bad()), batch)
        target.append(parse_visits(classified_lines.filter(is_purchase_line())), batch)

    return foreach_batch_writer(
        classify_lines(clean_lines(lines)).filter(is_bad() | is_purchase_line()),
        progress_folder,
        append_batch,
    )


def maintain_orders(
    visits: DataFrame,
    target: ParquetTable,
    progress_folder: str,
    cohort: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Upsert the orders affected by each micro-batch of visits.

    Uses the same transformations as the batch build. The streaming aggregation keeps each order and its first arrival
    time in state, so new orders are appended without a lookup. The table is partitioned into cohorts by that time,
    so updating an order scans only its own partition.

    The table records the latest batch timestamp. If a batch's timestamp is not later (e.g. clock skew after a restart
    on another machine), new orders cannot be identified by arrival time, so all cohorts are scanned.
    """
    cohort_millis = get_or_create_state_setting(
        target.spark,
        progress_folder,
        "cohort_millis",
        cohort // timedelta(milliseconds=1),
    )
    parts = order_parts(deduplicate_stream(filter_has_purchase(visits), "visit_id"))
    timestamped_parts = parts.withColumn("arrived", _batch_millis())
    orders = group_by_purchase(
        timestamped_parts,
        cohort=floor(F.min("arrived") / cohort_millis),
        is_stored=F.min("arrived") < F.max("arrived"),
    )

    def upsert_batch(updates: DataFrame, batch: Batch) -> None:
        (batch_millis,) = updates.select("now").first()
        high_water_mark = int(target.built_from or batch_millis)
        if batch_millis > high_water_mark:
            keys_to_replace = updates.filter("is_stored").select(
                "cohort", "purchase_id"
            )
        else:
            keys_to_replace = updates.select("purchase_id")
        target.merge(
            updates,
            keys_to_replace,
            batch,
            built_from=str(max(batch_millis, high_water_mark)),
        )

    return foreach_batch_writer(
        orders.withColumn("now", _batch_millis()),
        progress_folder,
        upsert_batch,
        mode="update",
    )


def _batch_millis() -> Column:
    return unix_millis(current_timestamp())
