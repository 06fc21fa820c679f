"""Maintain an SCD Type 2 order history so past reports can be reproduced after the order table is overwritten."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when, zeroifnull

from fareloom.operators.frames import get_latest_per_key, select_fields
from fareloom.plans.order_builds import (
    get_affected_purchase_ids,
    rebuild_orders,
    rebuild_orders_incrementally,
)
from fareloom.plans.visit_loads import upsert_visits
from fareloom.schemas import DATE, KEYED_ORDER_SCHEMA, ORDER_SCHEMA
from fareloom.sources.exports import Paths, compute_export_fingerprint
from fareloom.sources.tables import Batch, ParquetTable
from fareloom.workspace import checkpoint

_SNAPSHOTS = "snapshots"


def record_snapshot(
    exports: Paths,
    visits: ParquetTable,
    orders: ParquetTable,
    history: ParquetTable,
    snapshot_date: date,
) -> None:
    """Update visits and orders from the exports up to `snapshot_date` and record the order changes in `history`.

    Snapshots must be recorded chronologically. A date on or before the last recorded snapshot is a no-op.

    Snapshots are incremental: only lines new since the last snapshot are merged, and only the affected orders are
    rebuilt and compared. Falls back to a full refresh if the tables or earlier exports have changed since then,
    e.g. after an interrupted run.
    """
    snapshot = Batch(_SNAPSHOTS, snapshot_date.toordinal())
    if history.has_taken(snapshot):
        return
    export_fingerprint = compute_export_fingerprint(
        history.spark, exports, snapshot_date
    )
    last_snapshot_date = _get_resumable_snapshot_date(exports, visits, orders, history)
    changed_visits = upsert_visits(
        exports,
        visits,
        as_of=snapshot_date,
        exported_by=snapshot_date,
        merged_on=last_snapshot_date,
    )
    if last_snapshot_date:
        affected_ids = checkpoint(get_affected_purchase_ids(changed_visits))
        versions = history.matching(affected_ids)
        current_orders = rebuild_orders_incrementally(visits, orders, affected_ids)
    else:
        rebuild_orders(visits, orders)
        versions = history.read()
        current_orders = orders.read()

    order_struct = struct(*ORDER_SCHEMA.names)
    latest_versions = get_latest_per_key(
        versions, ["purchase_id"], ["version_no"]
    ).select(
        "purchase_id",
        "version_no",
        "valid_from",
        when(isnull("valid_to"), order_struct).alias("old"),
    )
    comparison = latest_versions.join(
        current_orders.select("purchase_id", order_struct.alias("new")),
        "purchase_id",
        "full",
    )
    changed_orders = checkpoint(comparison.filter(~col("old").eqNullSafe(col("new"))))
    expired_versions = changed_orders.filter(isnotnull("old")).select(
        "purchase_id",
        "version_no",
        "valid_from",
        lit(snapshot_date).alias("valid_to"),
        "old.*",
    )
    new_versions = changed_orders.filter(isnotnull("new")).select(
        "purchase_id",
        zeroifnull("version_no") + 1,
        lit(snapshot_date),
        lit(None).cast(DATE),
        "new.*",
    )
    merge_keys = expired_versions.select("valid_from", "visitID", "purchase_id")
    history.merge(
        expired_versions.union(new_versions),
        merge_keys,
        snapshot,
        built_from=_snapshot_fingerprint(export_fingerprint, visits, orders),
    )


def get_orders_as_of(history: ParquetTable, as_of: date) -> DataFrame:
    """Return the order table as of the latest snapshot on or before `as_of`."""
    is_valid = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )
    return select_fields(history.read().filter(is_valid), KEYED_ORDER_SCHEMA.names)


def _get_resumable_snapshot_date(
    exports: Paths, visits: ParquetTable, orders: ParquetTable, history: ParquetTable
) -> date | None:
    """Return the last snapshot's date if its exports and the tables are unchanged since then, otherwise None."""
    if not (batch_number := history.last_batch(_SNAPSHOTS)):
        return None
    snapshot_date = date.fromordinal(batch_number)
    fingerprint = _snapshot_fingerprint(
        compute_export_fingerprint(history.spark, exports, snapshot_date),
        visits,
        orders,
    )
    return snapshot_date if history.built_from == fingerprint else None


def _snapshot_fingerprint(
    export_fingerprint: int, visits: ParquetTable, orders: ParquetTable
) -> str:
    return f"{export_fingerprint} {visits.fingerprint()} {orders.fingerprint()}"
