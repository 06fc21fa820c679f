"""End-to-end tests for the CLI commands on synthetic input files."""

from datetime import date

import pytest

from fareloom.cli import main
from fareloom.plans.layouts import MAILING_TABLE, ORDER_TABLE, VISIT_TABLE
from fareloom.sources.tables import ParquetTable
from fareloom.streaming.visits import VISIT_LOG
from tests.samples import (
    buyer,
    make_report_row,
    format_report,
    values,
    visit,
    write_export,
    write_report,
)

SATURDAY = date(2024, 10, 12)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name, dir_options, *extra_args):
        return main(
            [
                name,
                *[f"--{option}={tmp_path / option}" for option in dir_options.split()],
                *extra_args,
            ]
        )

    return run_command


def test_nightly_stores_and_publishes_mailing_stats(
    spark, run, tmp_path, odd_data, database
):
    write_report(
        tmp_path / "reports",
        format_report([make_report_row(report_message_name="Café sale")]),
    )
    assert (
        run(
            "nightly",
            "reports mailings",
            f"--data={odd_data}",
            "--as-of=2024-03-06",
            "--publish",
        )
        == 0
    )
    assert values(database.read(spark, "mailing_stats"), "utm_campaign") == ["spring"]
    assert values(
        ParquetTable(spark, tmp_path / "mailings", MAILING_TABLE).read(), "utm_campaign"
    ) == ["spring"]


def test_weekly_then_merge_then_reload(spark, run, tmp_path):
    write_export(tmp_path / "exports", SATURDAY, [buyer(1), buyer(2)])
    assert run("weekly", "exports visits orders", f"--as-of={SATURDAY}") == 0
    write_export(tmp_path / "exports", date(2024, 10, 19), [visit(1)])
    assert run("merge", "exports visits orders", "--as-of=2024-10-19") == 0
    assert values(
        ParquetTable(spark, tmp_path / "orders", ORDER_TABLE).read(), "visitID"
    ) == [2]
    date_args = ["--first=2024-10-01", "--last=2024-10-01", f"--export-date={SATURDAY}"]
    assert run("reload-days", "exports visits", *date_args) == 0
    assert values(
        ParquetTable(spark, tmp_path / "visits", VISIT_TABLE).read(), "visit_id"
    ) == [1, 2]


def test_weekly_job_loads_unpartitioned_exports_into_database(
    spark, run, tmp_path, database
):
    export_dir = (
        write_export(tmp_path, SATURDAY, [buyer(1), buyer(2)])
        + f"/export_date={SATURDAY}"
    )
    args = [
        f"--exports={export_dir}",
        f"--export-date={SATURDAY}",
        f"--as-of={SATURDAY}",
        f"--jdbc-url={database.url}",
    ]
    assert run("weekly", "visits orders", *args) == 0
    assert run("append-to-database", "quarantine dead-letters", *args) == 0
    assert database.read(spark, "orders").columns == ORDER_TABLE.schema.names
    assert values(database.read(spark, "orders"), "visitID") == [1, 2]
    assert values(database.read(spark, "visits"), "visit_id") == [1, 2]


def test_stream_exports_ingests_new_files_incrementally(spark, run, tmp_path):
    for n in (1, 2):
        write_export(
            tmp_path / "inbox", date(2024, 10, 10 + n), [buyer(n), visit(9), "?"]
        )
        assert run("stream-exports", "inbox visit-log progress") == 0
    visit_log_df = ParquetTable(spark, tmp_path / "visit-log", VISIT_LOG).read()
    assert values(visit_log_df, "visit_id", "export_date") == [
        (1, date(2024, 10, 11)),
        (2, SATURDAY),
    ]


def test_load_files_exits_nonzero_when_a_file_fails(run, tmp_path, capsys):
    write_export(tmp_path / "exports", SATURDAY, ["a broken line"])
    assert run("load-files", "exports visits dead-letters") == 1
    assert "1 file(s) failed" in capsys.readouterr().err


def test_query_writes_result_to_parquet(spark, run, tmp_path, odd_data):
    assert run("query", "output", f"--data={odd_data}", "load_progress") == 0
    assert values(spark.read.parquet(str(tmp_path / "output")), "next_start") == [
        date(2024, 10, 5)
    ]
