"""Load raw visit exports into the table of visits with purchases.

Each job reads the export once and quarantines invalid lines along with their raw text. `exports` and `export_date`
are passed to `scan_export_parts`: either a directory of dated exports, or plain files with an explicit date.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    is_bad,
    is_purchase_line,
    is_valid_line,
    parse_visits,
    with_visit_keys,
)
from fareloom.operators.frames import (
    create_empty_df,
    create_literal_df,
    pad_to_schema,
    select_fields,
)
from fareloom.operators.joins import filter_by_keys
from fareloom.operators.visits import (
    filter_has_purchase,
    has_purchase,
    get_latest_visit_versions,
)
from fareloom.periods import VISIT_HISTORY_START, Period
from fareloom.plans.dead_letters import (
    EXPORT_FILE,
    clear_dead_letters,
    write_dead_letter,
)
from fareloom.plans.layouts import (
    LINE_QUARANTINE,
    get_quarantine_table,
    get_withdrawals_table,
)
from fareloom.schemas import VISIT_SCHEMA
from fareloom.sources.database import Database
from fareloom.sources.exports import Paths, list_export_parts, scan_export_parts
from fareloom.sources.tables import ParquetTable
from fareloom.workspace import cached, checkpoint


def import_history(visits: DataFrame, target: ParquetTable) -> None:
    """Bootstrap the table from typed visits loaded elsewhere, keeping only visits with purchases."""
    if target.partitions():
        raise ValueError(f"{target.path} holds visits already")
    target.replace(pad_to_schema(filter_has_purchase(visits), target.layout.schema))


def get_pending_period(
    target: ParquetTable, as_of: date, initial_date: date = VISIT_HISTORY_START
) -> Period:
    """Return the complete days after the latest partition, or from `initial_date` if the table is empty."""
    return Period.pending(
        max(map(date.fromisoformat, target.partitions()), default=None),
        as_of,
        initial_date,
    )


def is_purchase_in_period(period: Period) -> Column:
    """Return whether a classified line is a purchase line with a visit date in `period`."""
    return is_purchase_line() & col("visit_date").between(period.first, period.last)


def load_visits(
    exports: Paths,
    target: ParquetTable,
    as_of: date,
    initial_date: date = VISIT_HISTORY_START,
    export_date: date | None = None,
) -> DataFrame:
    """Run the weekly load: append visits with purchases for the pending period and return the written rows.

    The append is atomic, so an interrupted run leaves its days pending and a repeated run adds
    nothing. The exports are not read if no days are pending.
    """
    period = get_pending_period(target, as_of, initial_date)
    if period.is_empty:
        return create_empty_df(target.spark, target.layout.schema)
    with _read_lines_with_quarantine(
        exports,
        export_date,
        get_quarantine_table(target, LINE_QUARANTINE),
        is_purchase_in_period(period),
    ) as lines:
        return target.append(parse_visits(lines))


def load_visits_into_database(
    exports: Paths,
    database: Database,
    table: str,
    quarantine: ParquetTable,
    dead_letter_dir: str,
    as_of: date,
    initial_date: date = VISIT_HISTORY_START,
    export_date: date | None = None,
) -> None:
    """Run the weekly load into a database table, using its max `visit_date` as the high-water mark.

    The table is created if missing. If the append fails, no rows are added: the source lines are written to
    `dead_letter_dir` and the error is re-raised. A successful retry clears those dead letters.
    """
    spark = quarantine.spark
    database.create_if_missing(create_empty_df(spark, VISIT_SCHEMA), table)
    period = Period.pending(
        database.greatest(spark, table, "visit_date"), as_of, initial_date
    )
    if period.is_empty:
        return
    files = create_literal_df(
        spark, EXPORT_FILE, list_export_parts(spark, exports, export_date)
    )
    with _read_lines_with_quarantine(
        exports, export_date, quarantine, is_purchase_in_period(period), keep_text=True
    ) as lines:
        try:
            database.append(
                select_fields(parse_visits(lines), VISIT_SCHEMA.names), table
            )
        except Exception:
            write_dead_letter(lines, dead_letter_dir, replacing=files)
            raise
    clear_dead_letters(files, dead_letter_dir)


def reload_days(
    exports: Paths,
    target: ParquetTable,
    period: Period,
    export_date: date | None = None,
) -> None:
    """Overwrite the partitions in `period` with the exported visits with purchases. Other partitions are unchanged."""
    with _read_lines_with_quarantine(
        exports,
        export_date,
        get_quarantine_table(target, LINE_QUARANTINE),
        is_purchase_in_period(period),
    ) as lines:
        target.replace_partitions(parse_visits(lines), also=period.days())


def get_visit_changes(
    exports: Paths,
    target: ParquetTable,
    as_of: date,
    export_date: date | None = None,
    exported_by: date = date.max,
    merged_on: date | None = None,
) -> DataFrame:
    """Return the latest exported version of each visit dated before `as_of`.

    A version without purchases is a withdrawal. A version is skipped if the target already has the visit, or its
    tombstone, from a later export. `merged_on` indicates that exports up to that date were already merged as of that
    date, so only the visits that merge deferred as too recent are read from them.
    """
    quarantine = get_quarantine_table(target, LINE_QUARANTINE)
    predicate = is_valid_line() & (col("visit_date") < as_of)
    with _read_lines_with_quarantine(
        exports,
        export_date,
        quarantine,
        predicate,
        exported_by=exported_by,
        after=merged_on,
    ) as lines:
        if merged_on:
            lines = lines.unionByName(
                _read_deferred_lines(
                    target.spark, exports, export_date, merged_on, predicate
                )
            )
        stored_versions, tombstones = (
            table.matching(lines.select("visit_id")).selectExpr(
                "visit_id AS known_id", "export_date AS known_from"
            )
            for table in (target, get_withdrawals_table(target))
        )
        is_superseded = (col("visit_id") == col("known_id")) & (
            col("export_date") < col("known_from")
        )
        return checkpoint(
            parse_visits(
                get_latest_visit_versions(lines).join(
                    stored_versions.union(tombstones), is_superseded, "left_anti"
                )
            )
        )


def apply_visit_changes(changes: DataFrame, target: ParquetTable) -> DataFrame:
    """Upsert changed visits that have a purchase, delete the rest, and return the replaced or deleted rows."""
    withdrawn_visits = changes.filter(~has_purchase())
    get_withdrawals_table(target).merge(
        withdrawn_visits, replacing=withdrawn_visits.select("visit_id")
    )
    return target.merge(
        filter_has_purchase(changes), replacing=changes.select("visit_id")
    )


def upsert_visits(
    exports: Paths,
    target: ParquetTable,
    as_of: date,
    export_date: date | None = None,
    exported_by: date = date.max,
    merged_on: date | None = None,
) -> DataFrame:
    """Merge exports on `visit_id`, applying late-arriving, restated and withdrawn purchases for any date.

    Merges are idempotent and can run in any order. Exports dated after `exported_by` are not read. See
    `get_visit_changes` for `merged_on`. Returns both the incoming versions and the replaced or deleted ones.
    """
    changes = get_visit_changes(
        exports, target, as_of, export_date, exported_by, merged_on
    )
    return changes.unionByName(apply_visit_changes(changes, target))


def _read_deferred_lines(
    spark: SparkSession,
    exports: Paths,
    export_date: date | None,
    merged_on: date,
    wanted: Column,
) -> DataFrame:
    """Read the lines deferred by a merge as of `merged_on`, filtered by `wanted`.

    Includes other lines for the same visits in the same export.
    """

    def read_keyed_lines(export_dates: set[date]) -> DataFrame:
        return with_visit_keys(
            clean_lines(scan_export_parts(spark, exports, export_date, export_dates))
        )

    merged_lines = read_keyed_lines(
        {
            day
            for day, _ in list_export_parts(spark, exports, export_date)
            if day <= merged_on
        }
    )
    deferred_keys = checkpoint(
        merged_lines.filter(col("visit_date") >= merged_on).select(
            "export_date", "visit_id"
        )
    )
    lines = filter_by_keys(
        read_keyed_lines(
            {day for (day,) in deferred_keys.select("export_date").distinct().collect()}
        ),
        deferred_keys,
    )
    return checkpoint(
        classify_lines(lines.drop("visit_id", "visit_date")).filter(wanted)
    )


@contextmanager
def _read_lines_with_quarantine(
    exports: Paths,
    export_date: date | None,
    quarantine: ParquetTable,
    wanted: Column,
    keep_text: bool = False,
    exported_by: date = date.max,
    after: date | None = None,
) -> Iterator[DataFrame]:
    """Yield the lines matching `wanted`. Invalid lines overwrite the quarantine partitions of the exports read."""
    spark = quarantine.spark
    parts = list_export_parts(spark, exports, export_date)
    export_dates = {
        day for day, _ in parts if day <= exported_by and (not after or day > after)
    }
    lines = scan_export_parts(spark, exports, export_date, export_dates)
    relevant_lines = classify_lines(clean_lines(lines)).filter(is_bad() | wanted)
    with cached(
        relevant_lines.withColumn(
            "line_text", when(is_bad() | keep_text, col("line_text"))
        )
    ) as cached_lines:
        quarantine.replace_partitions(cached_lines.filter(is_bad()), also=export_dates)
        yield cached_lines.filter(wanted)
