"""Streaming tests that restart each query between input batches. All visits and report rows are synthetic."""

from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from fareloom.operators.orders import build_orders
from fareloom.plans.layouts import get_quarantine_table
from fareloom.schemas import EXPORT_LINE_SCHEMA, REPORT_SCHEMA, VISIT_SCHEMA
from fareloom.sources.tables import ParquetTable
from fareloom.streaming import mailings, purchases, visits
from fareloom.streaming.running import run_available_now, read_parquet_stream
from tests import samples
from tests.comparing import assert_same_rows
from tests.samples import (
    make_arrow_table,
    buyer,
    format_export_line,
    get_input_files,
    make_mailing_lookups,
    make_report_row,
    values,
    track_files_read,
)

SCHEMAS = {"lines": EXPORT_LINE_SCHEMA, "report": REPORT_SCHEMA, "visits": VISIT_SCHEMA}
NIGHT = datetime(2024, 3, 10, 2)


class CrashBeforeCommit(ParquetTable):
    """Sink that fails after writing a micro-batch but before the checkpoint commit, forcing a replay."""

    def append(self, *args, **kwargs):
        super().append(*args, **kwargs)
        raise InterruptedError

    def merge(self, *args, **kwargs):
        super().merge(*args, **kwargs)
        raise InterruptedError


@pytest.fixture
def deliver(spark, tmp_path):
    def run(job, layout, *static_inputs, interrupted=False, **rows_by_source):
        streams = [
            read_parquet_stream(spark, str(tmp_path / name), SCHEMAS[name])
            for name in rows_by_source
        ]
        for name, rows in rows_by_source.items():
            file_index = len(list((tmp_path / name).iterdir()))
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows),
                tmp_path / name / f"{file_index}.parquet",
            )

        def run_query(table):
            run_available_now(
                spark,
                job(*streams, *static_inputs, table, str(tmp_path / "progress")),
                state_partitions=2,
            )
            return table

        if interrupted:
            with pytest.raises(StreamingQueryException):
                run_query(CrashBeforeCommit(spark, tmp_path / "target", layout))
        return run_query(ParquetTable(spark, tmp_path / "target", layout))

    return run


def make_purchase_visit(visit_id, offset_minutes, **fields):
    return buyer(
        visit_id,
        purchase_date_time=[NIGHT + timedelta(minutes=offset_minutes)],
        **fields,
    )


def test_lines_are_ingested_exactly_once(deliver):
    day = date(2024, 10, 12)
    line = format_export_line(buyer(1))
    job = visits.ingest_lines, visits.VISIT_LOG
    deliver(*job, lines=[(1, day, 1, line), (2, day, 1, "")])
    table = deliver(*job, interrupted=True, lines=[(3, day, 2, line), (4, day, 2, "?")])
    assert values(table.read(), "line_id", "visit_id") == [(1, 1), (3, 1)]
    assert values(
        get_quarantine_table(table, visits.VISIT_LOG_QUARANTINE).read(), "line_text"
    ) == ["?"]


def test_orders_match_batch_rebuild_when_visits_arrive_out_of_order(spark, deliver):
    later_visit = buyer(9, purchase="1&AB&DOE")
    first_visit = buyer(1, purchase="1&AB&DOE", products_id=["CCC-DDD"])
    deliver(visits.maintain_orders, visits.LIVE_ORDERS, visits=[later_visit, buyer(5)])
    table = deliver(
        visits.maintain_orders,
        visits.LIVE_ORDERS,
        interrupted=True,
        visits=[later_visit, first_visit],
    )
    assert values(table.read(), "ticket", "departure") == [(1, "AAA"), (2, "CCC")]
    rebuilt_df = build_orders(
        samples.visits(spark, [later_visit, first_visit, buyer(5)])
    )
    assert_same_rows(table.read().drop("cohort").collect(), rebuilt_df.collect())


def test_order_upsert_reads_and_rewrites_only_cohorts_of_updated_orders(
    deliver, monkeypatch
):
    job = (
        partial(visits.maintain_orders, cohort=timedelta(milliseconds=1)),
        visits.LIVE_ORDERS,
    )
    for visit_id in range(4):
        files_before = get_input_files(
            deliver(*job, visits=[buyer(visit_id), buyer(10 + visit_id)])
        )
    files_read = track_files_read(monkeypatch)
    table = deliver(*job, visits=[buyer(20), buyer(21, purchase="1&P1&DOE")])
    assert (
        len(files_before),
        len(files_read & files_before),
        len(files_before - get_input_files(table)),
    ) == (4, 1, 1)
    assert values(table.read(), "ticket") == [1] * 8 + [2]


def test_orders_are_not_duplicated_when_batch_timestamp_repeats_or_decreases(
    deliver, monkeypatch
):
    job = (
        partial(visits.maintain_orders, cohort=timedelta(seconds=1)),
        visits.LIVE_ORDERS,
    )
    for ticket_count, millis in enumerate([5000, 5000, 1000, 9000], start=1):
        monkeypatch.setattr(visits, "_batch_millis", partial(lit, millis))
        table = deliver(*job, visits=[buyer(ticket_count, purchase="1&AB&DOE")])
        assert values(table.read(), "ticket") == [ticket_count]


def test_feed_deduplicates_purchase_ids_across_restarts(deliver):
    deliver(
        purchases.feed_purchases,
        purchases.PURCHASE_FEED,
        visits=[buyer(1, purchase_id=["a&B", "", "a&B"])],
    )
    visit_with_duplicate = buyer(
        2, purchase_id=["a&B", "c"], purchase_revenue=[1.0, 2.0]
    )
    table = deliver(
        purchases.feed_purchases, purchases.PURCHASE_FEED, visits=[visit_with_duplicate]
    )
    assert values(table.read(), "payment_id", "pnr", "visit_id") == [
        ("a", "B", 1),
        ("c", "", 2),
    ]
    assert values(table.read().filter("visit_id = 2"), "revenue") == [2.0]


def test_purchases_are_deduplicated_across_tasks(tmp_path, deliver):
    (tmp_path / "visits").mkdir()
    for name in "abc":
        pq.write_table(
            make_arrow_table(VISIT_SCHEMA, [buyer(1)] * 50),
            tmp_path / "visits" / f"{name}.parquet",
        )
    table = deliver(
        purchases.maintain_hourly_revenue,
        purchases.HOURLY_REVENUE,
        visits=[buyer(1), buyer(2)],
    )
    assert values(table.read(), "purchase_count") == [2]


def test_late_purchase_updates_hourly_window(deliver):
    job = purchases.maintain_hourly_revenue, purchases.HOURLY_REVENUE
    deliver(*job, visits=[make_purchase_visit(1, 0), make_purchase_visit(2, 60)])
    table = deliver(
        *job,
        visits=[
            make_purchase_visit(1, 0),
            make_purchase_visit(3, 59, purchase_revenue=[150.0]),
        ],
    )
    expected = [
        (NIGHT, "", 2, 250.0, 150.0),
        (NIGHT + timedelta(hours=1), "", 1, 100.0, 100.0),
    ]
    assert_same_rows(table.read().drop("month").collect(), expected)


def test_late_purchase_merges_two_sessions(deliver):
    job = purchases.maintain_sessions, purchases.PURCHASE_SESSIONS
    table = deliver(
        *job,
        visits=[
            make_purchase_visit(1, 0),
            make_purchase_visit(2, 60),
            make_purchase_visit(3, 91),
            make_purchase_visit(4, 30, client_id=2),
        ],
    )
    assert table.read().count() == 4
    table = deliver(
        *job,
        interrupted=True,
        visits=[make_purchase_visit(5, 30), make_purchase_visit(1, 0)],
    )
    assert values(table.read(), "client_id", "purchase_count") == [
        (1, 1),
        (1, 3),
        (2, 1),
    ]


def test_session_batch_reads_and_rewrites_only_affected_week_partitions(
    deliver, monkeypatch
):
    job = (purchases.maintain_sessions, purchases.PURCHASE_SESSIONS)
    week_minutes = 7 * 24 * 60
    # The first purchase is ten minutes before the end of its week.
    files_before = get_input_files(
        deliver(
            *job,
            visits=[
                make_purchase_visit(n, 22 * 60 - 10 + 3 * n * week_minutes)
                for n in range(20)
            ],
        )
    )
    files_read = track_files_read(monkeypatch)
    table = deliver(
        *job,
        visits=[
            make_purchase_visit(20, 22 * 60 + 10),
            make_purchase_visit(21, 70 * week_minutes),
        ],
    )
    assert (
        len(files_before),
        len(files_read & files_before),
        len(files_before - get_input_files(table)),
    ) == (20, 1, 1)
    assert values(table.read(), "purchase_count") == [1] * 20 + [2]


def test_report_batch_reads_and_rewrites_only_affected_month_partitions_even_on_replay(
    spark, deliver, monkeypatch
):
    def get_campaign_files(totals_table):
        return get_input_files(
            totals_table,
            ParquetTable(
                spark, f"{totals_table.path}/records", mailings.CAMPAIGN_RECORDS
            ),
        )

    job = (
        mailings.maintain_campaign_totals,
        mailings.CAMPAIGN_TOTALS,
        make_mailing_lookups(spark).campaign_map,
    )
    files_before = get_campaign_files(
        deliver(
            *job,
            report=[
                make_report_row(report_date=f"1.{month}.2024") for month in range(1, 13)
            ],
        )
    )
    files_read = track_files_read(monkeypatch)
    table = deliver(
        *job,
        interrupted=True,
        report=[
            make_report_row(report_date="1.3.2024", opened="55"),
            make_report_row(),
        ],
    )
    assert (
        len(files_before),
        len(files_read & files_before),
        len(files_before - get_campaign_files(table)),
    ) == (24, 2, 2)
    assert values(table.read(), "record_count", "opened") == [(1, 40)] * 11 + [(2, 95)]


def test_restated_report_row_is_not_double_counted(spark, deliver):
    job = (
        mailings.maintain_campaign_totals,
        mailings.CAMPAIGN_TOTALS,
        make_mailing_lookups(spark).campaign_map,
    )
    deliver(
        *job,
        report=[
            make_report_row(),
            make_report_row(mailing_id="m2"),
            make_report_row(report_date="1.4.2024"),
        ],
    )
    table = deliver(
        *job, report=[make_report_row(report_date="5.3.2024", sent="1", opened="55")]
    )
    expected = [("2024-03", 2, 200, 95), ("2024-04", 1, 100, 40)]
    assert (
        values(table.read(), "report_month", "record_count", "send", "opened")
        == expected
    )


def test_sends_match_purchases_regardless_of_arrival_order(spark, deliver):
    def make_campaign_purchase(day):
        return buyer(day, date(2024, 3, day), utm_campaign="spring")

    job = (
        mailings.match_sends_to_purchases,
        mailings.SEND_MATCHES,
        make_mailing_lookups(spark).campaign_map,
    )
    deliver(
        *job,
        report=[make_report_row(report_date="1.3.2024")],
        visits=[make_campaign_purchase(7), make_campaign_purchase(8)],
    )
    sends = [
        make_report_row(report_date=f"{day}.3.2024", sent=sent)
        for day, sent in [(1, "1"), (8, "1"), (7, "0.9")]
    ]
    # The salt count is fixed on the first run; a different value passed on restart is ignored.
    table = deliver(
        partial(job[0], salts=97),
        *job[1:],
        report=sends,
        visits=[make_campaign_purchase(1), make_campaign_purchase(7)],
    )
    assert values(table.read(), "visit_id", "days_after") == [(1, 0), (7, 6), (8, 0)]
