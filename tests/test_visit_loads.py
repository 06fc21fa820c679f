"""Tests for the visit and order jobs, using small export files of synthetic visits and malformed lines."""

from datetime import date

import pytest
from fareloom.operators.orders import build_orders
from fareloom.periods import Period
from fareloom.plans import order_builds, visit_loads
from fareloom.plans.layouts import (
    KEYED_ORDER_TABLE,
    LINE_QUARANTINE,
    ORDER_HISTORY,
    VISIT_TABLE,
    get_purchase_index_table,
    get_quarantine_table,
)
from fareloom.plans.order_history import get_orders_as_of, record_snapshot
from fareloom.plans.visit_loads import (
    import_history,
    load_visits,
    get_pending_period,
    reload_days,
    upsert_visits,
)
from fareloom.schemas import VISIT_SCHEMA
from fareloom.session import overridden
from fareloom.sources.exports import scan_export_parts
from fareloom.sources.tables import ParquetTable
from tests.comparing import assert_same_rows
from tests.samples import (
    buyer,
    get_input_files,
    values,
    visit,
    visits,
    track_files_read,
    write_export,
)


def october_date(day):
    return date(2024, 10, day)


SATURDAY = october_date(12)


@pytest.fixture
def exports(tmp_path):
    return tmp_path / "exports"


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "visits", VISIT_TABLE)


@pytest.fixture
def orders(spark, tmp_path):
    return ParquetTable(spark, tmp_path / "orders", KEYED_ORDER_TABLE)


def expect_interrupt_after_write(monkeypatch, table):
    def write_then_interrupt(df, folder):
        ParquetTable.write_files(table, df, folder)
        monkeypatch.undo()
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "write_files", write_then_interrupt)
    return pytest.raises(KeyboardInterrupt)


def test_line_ids_preserve_order_across_files_and_splits(spark, exports):
    for part in (9, 10):
        write_export(
            exports, SATURDAY, [f"{part}\r{n}" for n in range(300)], f"part-{part}.tsv"
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        lines = scan_export_parts(spark, str(exports)).collect()
    sorted_lines = [
        line.line_text
        for line in sorted(lines, key=lambda line: line.line_id)
        if "\r" in line.line_text
    ]
    assert sorted_lines == [f"{part}\r{n}" for part in (9, 10) for n in range(300)]


def test_unpartitioned_files_require_export_date(spark, tmp_path):
    assert scan_export_parts(spark, str(tmp_path)).isEmpty()
    (tmp_path / "part-1.tsv").write_text("line")
    with pytest.raises(ValueError, match="export_date"):
        scan_export_parts(spark, str(tmp_path))
    assert scan_export_parts(spark, str(tmp_path), SATURDAY).first()[:2] == (
        SATURDAY,
        "part-1.tsv",
    )


def test_import_history_rejects_non_empty_table(spark, target):
    import_history(visits(spark, [buyer(1)]), target)
    with pytest.raises(ValueError, match="already"):
        import_history(visits(spark, [buyer(2)]), target)


def test_load_appends_purchase_visits_in_pending_period(spark, exports, target):
    import_history(
        visits(spark, [buyer(1, october_date(4)), visit(2, october_date(6))]), target
    )
    expected = [
        buyer(4, october_date(5)),
        buyer(4, october_date(5)),
        visit(5, october_date(11), purchases=[""]),
    ]
    excluded = [
        buyer(3, october_date(4)),
        visit(6, october_date(7)),
        buyer(7, SATURDAY),
        "",
        "too\tshort ",
    ]
    folder = write_export(exports, SATURDAY, expected + excluded)

    appended_df = load_visits(folder, target, SATURDAY)
    assert_same_rows(
        appended_df.select(*VISIT_SCHEMA.names).collect(),
        visits(spark, expected).collect(),
    )
    quarantined_df = get_quarantine_table(target, LINE_QUARANTINE).read()
    assert values(quarantined_df, "verdict", "line_text") == [
        ("wrong_width", "too\tshort ")
    ]
    assert load_visits("a folder that is never read", target, SATURDAY).isEmpty()
    assert values(target.read(), "visit_id") == [1, 4, 4, 5]


def test_interrupted_load_leaves_period_pending_and_retries_are_idempotent(
    exports, target, monkeypatch
):
    folder = write_export(
        exports,
        SATURDAY,
        [
            buyer(1, october_date(2)),
            buyer(2, october_date(5)),
            buyer(3, october_date(9)),
            "?",
        ],
    )
    with expect_interrupt_after_write(monkeypatch, target):
        load_visits(folder, target, SATURDAY, initial_date=october_date(3))
    assert get_pending_period(target, SATURDAY, october_date(3)) == Period(
        october_date(3), october_date(11)
    )
    for _ in range(2):
        load_visits(folder, target, SATURDAY, initial_date=october_date(3))
    assert values(target.read(), "visit_id") == [2, 3]
    assert get_quarantine_table(target, LINE_QUARANTINE).read().count() == 1


def test_reload_overwrites_or_clears_only_partitions_in_period(spark, exports, target):
    import_history(
        visits(spark, [buyer(day, october_date(day)) for day in (1, 2, 3)]), target
    )
    write_export(exports, october_date(19), [buyer(9, october_date(3))])
    folder = write_export(
        exports, SATURDAY, [buyer(7, october_date(1)), buyer(8, october_date(2))]
    )
    reload_days(
        folder, target, Period(october_date(2), october_date(3)), export_date=SATURDAY
    )
    assert values(target.read(), "visit_id") == [1, 8]


def test_upsert_keeps_latest_version(spark, exports, target):
    import_history(
        visits(spark, [buyer(1, utm_source=None), buyer(2), buyer(3)]), target
    )
    write_export(
        exports, SATURDAY, [buyer(2, utm_source="older export"), visit(4)], "part-7.tsv"
    )
    lines = [
        buyer(2, utm_source="earlier line"),
        buyer(2, october_date(8), utm_source="moved"),
        visit(3),
        buyer(4),
    ]
    folder = write_export(exports, october_date(19), lines)
    for _ in range(2):
        upsert_visits(folder, target, october_date(19))
        expected = [
            (1, october_date(1), None),
            (2, october_date(8), "moved"),
            (4, october_date(1), ""),
        ]
        assert values(target.read(), "visit_id", "visit_date", "utm_source") == expected


def test_corrected_export_clears_quarantine(exports, target):
    for lines, n_quarantined in (([buyer(1), "?"], 1), ([buyer(1)], 0)):
        upsert_visits(write_export(exports, SATURDAY, lines), target, SATURDAY)
        assert (
            get_quarantine_table(target, LINE_QUARANTINE).read().count()
            == n_quarantined
        )


def test_older_export_does_not_revert_updates_or_deletes(exports, target, orders):
    write_export(exports, SATURDAY, [buyer(1), buyer(2), buyer(3)])
    folder = write_export(
        exports, october_date(19), [buyer(1, purchase_revenue=[7.0]), visit(2)]
    )
    for export_date in (october_date(19), SATURDAY, SATURDAY):
        order_builds.merge_orders(folder, target, orders, october_date(19), export_date)
    assert values(orders.read(), "visitID", "Revenue") == [(1, 7.0), (3, 100.0)]
    assert values(target.read(), "visit_id") == [1, 3]


def test_merge_after_import_or_reload_matches_full_rebuild(
    spark, exports, target, orders
):
    history = [
        buyer(day, october_date(day), "7&AB&DOE" if day < 3 else None)
        for day in range(1, 6)
    ]
    import_history(visits(spark, history), target)
    write_export(exports, SATURDAY, [buyer(6, october_date(2), "7&AB&DOE")])
    folder = write_export(
        exports, october_date(19), [buyer(7, october_date(9), "7&AB&DOE")]
    )
    for n_orders in (4, 3):
        order_builds.merge_orders(
            folder, target, orders, october_date(19), october_date(19)
        )
        assert orders.read().count() == n_orders
        assert_same_rows(orders.read().collect(), build_orders(target.read()).collect())
        reload_days(folder, target, Period(october_date(2), october_date(3)), SATURDAY)


def test_small_merge_prunes_index_reads_and_rewrites_few_files(
    spark, exports, target, orders, monkeypatch
):
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": 10}):
        import_history(
            visits(
                spark,
                [
                    buyer(visit_id, october_date(1 + visit_id // 30))
                    for visit_id in range(300)
                ],
            ),
            target,
        )
        order_builds.merge_orders(
            write_export(exports, SATURDAY, []), target, orders, SATURDAY
        )
    files_before = get_input_files(target, orders)
    index_files = get_input_files(get_purchase_index_table(target))
    folder = write_export(
        exports,
        SATURDAY,
        [
            buyer(300, october_date(11), "5&P5&DOE"),
            buyer(301, october_date(11)),
            visit(299),
        ],
    )
    files_read = track_files_read(monkeypatch)
    order_builds.merge_orders(folder, target, orders, SATURDAY)
    assert len(index_files) >= 30 and len(files_read & index_files) <= 6
    assert (
        len(files_before) >= 60
        and len(files_before - get_input_files(target, orders)) == 3
    )
    assert_same_rows(orders.read().collect(), build_orders(target.read()).collect())


def test_order_history_supports_point_in_time_queries(
    spark, exports, target, orders, tmp_path
):
    history = ParquetTable(spark, tmp_path / "history", ORDER_HISTORY)
    write_export(
        exports, october_date(5), [buyer(1), buyer(2), buyer(3, october_date(5))]
    )
    write_export(exports, SATURDAY, [visit(1), buyer(2, purchase_revenue=[7.0])])
    folder = write_export(exports, october_date(19), [buyer(1)])
    for snapshot_date in (
        october_date(5),
        SATURDAY,
        october_date(19),
        october_date(19),
        SATURDAY,
    ):
        record_snapshot(folder, target, orders, history, snapshot_date)
    expected = [
        (1, 1, october_date(5), SATURDAY),
        (1, 2, october_date(19), None),
        (2, 1, october_date(5), SATURDAY),
    ]
    expected += [(2, 2, SATURDAY, None), (3, 1, SATURDAY, None)]
    assert (
        values(history.read(), "visitID", "version_no", "valid_from", "valid_to")
        == expected
    )
    assert values(
        get_orders_as_of(history, october_date(18)), "visitID", "Revenue"
    ) == [(2, 7.0), (3, 100.0)]


def test_snapshot_is_incremental_unless_old_export_changed(
    spark, exports, target, orders, monkeypatch
):
    def track_input_counts(module, func_name):
        counts = []
        original_func = getattr(module, func_name)
        monkeypatch.setattr(
            module,
            func_name,
            lambda df, *args: counts.append(df.count()) or original_func(df, *args),
        )
        return counts

    def assert_snapshot(snapshot_date, n_versions):
        record_snapshot(str(exports), target, orders, history, snapshot_date)
        expected = build_orders(target.read()).collect()
        assert_same_rows(get_orders_as_of(history, snapshot_date).collect(), expected)
        assert_same_rows(orders.read().collect(), expected)
        assert history.read().count() == n_versions

    history = ParquetTable(spark, exports.with_name("history"), ORDER_HISTORY)
    import_history(visits(spark, [buyer(5) | {"visit_id": None}]), target)
    # Visit 20 is past the first snapshot's cutoff. So is one line of visit 21, which a later line supersedes.
    boundary_visits = [
        buyer(20, october_date(5)),
        buyer(21, october_date(5), purchase_revenue=[7.0]),
        buyer(21, october_date(4)),
    ]
    write_export(
        exports, october_date(5), [*map(buyer, range(20)), *boundary_visits, "?"]
    )
    record_snapshot(str(exports), target, orders, history, october_date(5))

    line_counts = track_input_counts(visit_loads, "classify_lines")
    rebuild_counts = track_input_counts(order_builds, "order_parts")
    write_export(
        exports, SATURDAY, [visit(1), buyer(22, october_date(6), "5&P5&DOE"), "?"]
    )
    assert_snapshot(SATURDAY, n_versions=23)
    # Seven lines are classified: the new export's header and three lines, plus the three old lines of visits 20 and 21.
    assert (sum(line_counts), sum(rebuild_counts)) == (7, 5) and get_quarantine_table(
        target, LINE_QUARANTINE
    ).read().count() == 2

    write_export(exports, october_date(5), [buyer(23)], "late.tsv")
    assert_snapshot(october_date(19), n_versions=24)


def test_weekly_refresh_resumes_between_visit_and_order_writes(
    spark, exports, target, orders, monkeypatch
):
    import_history(visits(spark, [buyer(1, purchase="7&AB&DOE"), buyer(2)]), target)
    lines = [
        buyer(3, october_date(8), "7&AB&DOE"),
        buyer(2, october_date(9), purchase_revenue=[5.0]),
    ]
    folder = write_export(exports, SATURDAY, lines)
    with expect_interrupt_after_write(monkeypatch, orders):
        order_builds.run_weekly_refresh(folder, target, orders, SATURDAY)
    order_builds.run_weekly_refresh(folder, target, orders, SATURDAY)
    assert values(target.read(), "visit_id") == [1, 2, 2, 3]
    assert values(orders.read(), "PaymentID", "ticket", "Revenue") == [
        ("2", 1, 5.0),
        ("7", 2, 100.0),
    ]

    versions_before = target.version, orders.version
    order_builds.run_weekly_refresh(folder, target, orders, SATURDAY)
    assert (target.version, orders.version) == versions_before


def test_merge_matches_full_rebuild_after_interruption(
    spark, exports, target, orders, monkeypatch
):
    shared_purchase = "7&AB&DOE"
    history = [
        buyer(1, purchase=shared_purchase),
        buyer(2, purchase=shared_purchase, purchase_revenue=[900.0]),
        *map(buyer, (3, 4, 5)),
    ]
    import_history(visits(spark, history), target)
    order_builds.rebuild_orders(target, orders)

    folder = write_export(exports, SATURDAY, [buyer(2), visit(3), buyer(4)])
    statuses_df = order_builds.merge_orders(folder, target, orders, SATURDAY)
    expected = {
        "2&P2&DOE": "inserted",
        "3&P3&DOE": "deleted",
        "4&P4&DOE": "unchanged",
        shared_purchase: "updated",
    }
    assert dict(statuses_df.collect()) == expected

    folder = write_export(exports, october_date(19), [visit(5)])
    with expect_interrupt_after_write(monkeypatch, target):
        order_builds.merge_orders(folder, target, orders, october_date(19))
    order_builds.merge_orders(folder, target, orders, october_date(19))
    assert values(target.read(), "visit_id") == [1, 2, 4]
    assert_same_rows(orders.read().collect(), build_orders(target.read()).collect())
