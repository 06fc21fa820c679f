import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from fareloom.schemas import DATE, LONG, TEXT, extend_schema, make_schema
from fareloom.session import overridden
from fareloom.sources.tables import Batch, Layout, ParquetTable
from tests.samples import get_input_files, make_df, values

SCHEMA = make_schema(id=LONG, day=DATE, note=TEXT)
BY_DAY = Layout(SCHEMA, order_by=("id",), partition_by="day")
BY_ID = Layout(SCHEMA, order_by=("id",), ordered_across_files=True)
MONDAY = date(2024, 10, 7)
TUESDAY = date(2024, 10, 8)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda layout=BY_DAY: ParquetTable(spark, tmp_path / "a table", layout)


@pytest.fixture
def rows(spark):
    return lambda *ids, day=MONDAY, note="old": make_df(
        spark, SCHEMA, [(row_id, day, note) for row_id in ids]
    )


def test_missing_table_reads_as_empty(open_table):
    table = open_table()
    assert (
        table.read().isEmpty()
        and table.read().columns == SCHEMA.names
        and table.partitions() == []
    )


def test_open_rejects_schema_mismatch_and_plain_parquet(
    spark, tmp_path, open_table, rows
):
    open_table().replace(rows(1))
    with pytest.raises(ValueError, match="without more"):
        open_table(Layout(extend_schema(SCHEMA, more=TEXT), order_by=("id",)))
    rows(1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="plain Parquet"):
        ParquetTable(spark, tmp_path / "plain", BY_ID)


def test_append_matches_columns_by_name(open_table, rows):
    open_table().append(rows(1))
    appended_df = open_table().append(
        rows(1, 2, day=TUESDAY).select("note", "day", "id")
    )
    assert values(appended_df, "id") == [1, 2]
    assert values(open_table().read(), "id", "day") == [
        (1, MONDAY),
        (1, TUESDAY),
        (2, TUESDAY),
    ]


def test_failed_write_leaves_table_unchanged(open_table, rows):
    open_table().replace(rows(1))
    with pytest.raises(PySparkException, match="made-up failure"):
        open_table().replace(
            rows(2).withColumn("note", raise_error("made-up failure").cast("string"))
        )
    assert values(open_table().read(), "id") == [1]


def test_read_snapshot_is_isolated_from_replace(open_table, rows):
    open_table().replace(rows(1))
    snapshot_df = open_table().read()
    open_table().replace(rows(2))
    assert values(snapshot_df, "id") == [1] and values(open_table().read(), "id") == [2]


def test_conflicting_concurrent_write_is_rejected(open_table, rows):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(rows(1))
    with pytest.raises(FileExistsError):
        second_writer.append(rows(1))
    assert values(open_table().read(), "id") == [1]


def test_batch_append_is_idempotent(open_table, rows):
    for batch in [
        Batch("a", 0),
        Batch("a", 0),
        Batch("b", 0),
        Batch("a", 1),
        Batch("a", 0),
    ]:
        open_table().append(rows(batch.number, note=batch.source), batch)
    assert values(open_table().read(), "note", "id") == [("a", 0), ("a", 1), ("b", 0)]


def test_replace_partitions_preserves_other_partitions(open_table, rows):
    table = open_table()
    table.replace(rows(1).union(rows(2, day=TUESDAY)))
    files_before = get_input_files(table)
    table.replace_partitions(rows(), also=[TUESDAY])
    assert table.partitions() == [str(MONDAY)] and get_input_files(table) < files_before


@pytest.mark.parametrize("layout", [BY_DAY, BY_ID])
def test_merge_rewrites_only_affected_files(spark, open_table, rows, layout):
    table = open_table(layout)
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        table.replace(rows(1, 2, 3, 4, 5, 6))
    files_before = get_input_files(table)
    table.merge(rows(2, 7, note="new"), replacing=rows(2, 7).select("id"))
    table.merge(rows(), replacing=rows(3).select("id"))
    assert len(files_before & get_input_files(table)) == 1

    for path in table.unused_paths():
        os.unlink(path)
    assert len(list(Path(table.path).rglob("*.parquet"))) == len(get_input_files(table))
    assert len(list(Path(table.path).glob("versions/*.json"))) == 1
    expected = [(1, "old"), (2, "new"), (4, "old"), (5, "old"), (6, "old"), (7, "new")]
    assert values(open_table(layout).read(), "id", "note") == expected


@pytest.mark.parametrize(
    "layout", [BY_ID, BY_DAY, replace(BY_DAY, ordered_across_files=True)]
)
def test_rows_are_sorted_across_files(open_table, rows, many_partitions, layout):
    table = open_table(layout)
    table.replace(rows(*range(99, 49, -1), day=TUESDAY).union(rows(*range(49, -1, -1))))
    files = sorted(Path(table.path).rglob("*.parquet"))
    stored_ids = [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert len(files) > 1 and stored_ids == list(range(100))
