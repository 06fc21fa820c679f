"""Full and incremental builds of the order table from the stored visits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, struct, when, xxhash64

from fareloom.operators.frames import conform_schema, rename_positional, select_fields
from fareloom.operators.joins import broadcast_if_small, filter_by_keys
from fareloom.operators.orders import (
    Alignment,
    build_orders,
    group_by_purchase,
    order_parts,
)
from fareloom.operators.purchases import explode_purchases, filter_has_pnr
from fareloom.operators.visits import get_latest_visit_versions
from fareloom.periods import VISIT_HISTORY
from fareloom.plans.layouts import (
    KEYED_ORDER_TABLE,
    ORDER_TABLE,
    create_table,
    get_purchase_index_table,
)
from fareloom.plans.visit_loads import (
    apply_visit_changes,
    load_visits,
    get_visit_changes,
)
from fareloom.schemas import ORDER_SCHEMA
from fareloom.sources.database import Database
from fareloom.sources.datasets import scan_table
from fareloom.sources.exports import Paths
from fareloom.sources.tables import ParquetTable
from fareloom.workspace import checkpoint

PUBLISHED_ORDERS_TABLE = "orders"
INDEX_BUCKETS = 32


def rebuild_orders(
    visits: ParquetTable, orders: ParquetTable, alignment: Alignment = Alignment.COUNTER
) -> None:
    """Rebuild the order table from the latest version of every stored visit.

    No-op if the table was already built or merged from the current visit table state with the same alignment.
    """
    fingerprint = _build_fingerprint(visits, alignment.value)
    if orders.built_from != fingerprint:
        orders.replace(
            group_by_purchase(
                order_parts(get_latest_visit_versions(visits.read()), alignment)
            ),
            fingerprint,
        )


def get_affected_purchase_ids(visits: DataFrame) -> DataFrame:
    """Return the distinct `purchase_id` of each order these visits may contribute to."""
    return (
        _build_purchase_index_rows(visits, INDEX_BUCKETS)
        .select("purchase_id")
        .distinct()
    )


def rebuild_orders_incrementally(
    visits: ParquetTable, orders: ParquetTable, purchase_ids: DataFrame
) -> DataFrame:
    """Rebuild only the orders in `purchase_ids` and return those that exist after the rebuild.

    Assumes all other orders are up to date. `purchase_ids` is evaluated multiple times.
    """
    stored_visits = visits.read()
    affected_ids = broadcast_if_small(purchase_ids)
    visit_ids = checkpoint(
        _build_purchase_index_rows(stored_visits, INDEX_BUCKETS)
        .join(affected_ids, "purchase_id", "left_semi")
        .select("visit_id")
    )
    related_visits = filter_by_keys(stored_visits, visit_ids).unionByName(
        stored_visits.filter(isnull("visit_id"))
    )
    parts = order_parts(get_latest_visit_versions(related_visits)).join(
        affected_ids, "purchase_id", "left_semi"
    )
    rebuilt_orders = checkpoint(group_by_purchase(parts))
    orders.merge(
        rebuilt_orders,
        replacing=purchase_ids,
        built_from=_build_fingerprint(visits, Alignment.COUNTER.value),
    )
    return rebuilt_orders


def run_weekly_refresh(
    exports: Paths,
    visits: ParquetTable,
    orders: ParquetTable,
    as_of: date,
    export_date: date | None = None,
    database: Database | None = None,
) -> None:
    """Append new visits with purchases, rebuild the orders, and publish them if `database` is given.

    A retry after an interrupted run skips the steps that already completed.
    """
    load_visits(exports, visits, as_of, export_date=export_date)
    rebuild_orders(visits, orders)
    if database:
        publish_orders(orders, database)


def publish_orders(orders: ParquetTable, database: Database) -> None:
    """Overwrite the `orders` database table with the 33 `ORDER_SCHEMA` columns of the stored orders."""
    database.publish(
        select_fields(orders.read(), ORDER_SCHEMA.names), PUBLISHED_ORDERS_TABLE
    )


def merge_orders(
    exports: Paths,
    visits: ParquetTable,
    orders: ParquetTable,
    as_of: date,
    export_date: date | None = None,
    alignment: Alignment = Alignment.COUNTER,
    num_buckets: int = INDEX_BUCKETS,
) -> DataFrame:
    """Merge exports into the visit table and recompute only the orders referenced by the changed visits.

    `orders` must have a `purchase_id` column. Returns each recomputed `purchase_id` with its
    `merge_status`: 'inserted', 'updated', 'unchanged' or 'deleted'.

    A purchase index with `num_buckets` hash partitions is used to look up the dates and IDs of these orders' other
    visits. The index and the orders are rebuilt first if stale, e.g. after an import, reload or interrupted merge.
    """
    index = get_purchase_index_table(visits)
    rebuild_orders(visits, orders, alignment)
    if index.built_from != _build_fingerprint(visits, num_buckets):
        index.replace(
            _build_purchase_index_rows(visits.read(), num_buckets),
            _build_fingerprint(visits, num_buckets),
        )

    changes = get_visit_changes(exports, visits, as_of, export_date)
    incoming_entries = _build_purchase_index_rows(changes, num_buckets)
    superseded_entries = _build_purchase_index_rows(
        apply_visit_changes(changes, visits), num_buckets
    )
    affected_keys = checkpoint(
        incoming_entries.union(superseded_entries)
        .select("bucket", "purchase_id")
        .distinct()
    )
    existing_entries = checkpoint(
        select_fields(index.matching(affected_keys), incoming_entries.columns)
    )
    new_entries = index.append(
        incoming_entries.subtract(existing_entries),
        built_from=_build_fingerprint(visits, num_buckets),
    )

    related_visits = get_latest_visit_versions(
        visits.matching(
            existing_entries.union(new_entries).select("visit_date", "visit_id")
        )
    )
    parts = order_parts(related_visits, alignment).join(
        affected_keys, "purchase_id", "left_semi"
    )
    recomputed = checkpoint(group_by_purchase(parts))
    # Orders are stored under one of their visit IDs, so new orders need no lookup and existing ones a pruned scan.
    merge_keys = existing_entries.select(
        col("visit_id").alias("visitID"), "purchase_id"
    )
    previous = orders.merge(
        recomputed,
        replacing=merge_keys,
        built_from=_build_fingerprint(visits, alignment.value),
    )
    return _classify_order_changes(previous, recomputed)


def materialize_query(sql: str, target: ParquetTable, **tables: DataFrame) -> None:
    """Overwrite `target` with the result of a Spark SQL query whose `{name}` placeholders refer to `tables`.

    As with INSERT ... SELECT, columns are matched by position and cast to the target schema.
    """
    schema = target.layout.schema
    target.replace(
        conform_schema(
            rename_positional(target.spark.sql(sql, **tables), schema.names), schema
        )
    )


def orders_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 33-column order table sorted by visit ID and read it back."""
    orders = create_table(spark, "orders", ORDER_TABLE)
    orders.replace(build_orders(scan_table(spark, data_dir, "visits")))
    return orders.read()


def orders_position_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the corrected order table, with each product's fields aligned by position."""
    orders = create_table(spark, "corrected-orders", KEYED_ORDER_TABLE)
    orders.replace(
        build_orders(scan_table(spark, data_dir, "visits"), Alignment.POSITION)
    )
    return orders.read()


def orders_database_load(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish the orders to the `orders` database table and read it back."""
    orders = build_orders(scan_table(spark, data_dir, "visits")).drop("purchase_id")
    database = database or Database.of_session(spark)
    return database.publish(
        orders, PUBLISHED_ORDERS_TABLE, split_by=("purchaseDate", VISIT_HISTORY)
    )


def _build_fingerprint(visits: ParquetTable, build_option: object) -> str:
    return f"{visits.fingerprint()} by {build_option}"


def _build_purchase_index_rows(visits: DataFrame, num_buckets: int) -> DataFrame:
    """Build purchase index rows. IDs without a PNR (e.g. empty IDs) are skipped, as they never produce an order."""
    bucket = pmod(xxhash64("purchase_id"), lit(num_buckets)).alias("bucket")
    return filter_has_pnr(explode_purchases(visits)).select(
        "purchase_id", "visit_id", "visit_date", bucket
    )


def _classify_order_changes(previous: DataFrame, recomputed: DataFrame) -> DataFrame:
    old_orders = previous.select(
        "purchase_id", struct(*ORDER_SCHEMA.names).alias("old")
    )
    new_orders = recomputed.select(
        "purchase_id", struct(*ORDER_SCHEMA.names).alias("new")
    )
    status = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("updated")
    )
    return old_orders.join(new_orders, "purchase_id", "full").select(
        "purchase_id", status.alias("merge_status")
    )
