"""Tests for query plan properties that matter at scale, and for the shared checkpoint directory."""

import re
from datetime import date
from types import SimpleNamespace

import pytest

from fareloom.operators import joins
from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    is_purchase_line,
    parse_visits,
)
from fareloom.operators.frames import filter_date_range
from fareloom.periods import Period
from fareloom.plans.layouts import VISIT_TABLE, create_table
from fareloom.plans.visit_loads import import_history
from fareloom.reports.sales import traffic_revenue_rollup
from fareloom.session import overridden
from fareloom.sources.datasets import scan_table
from fareloom.steps.mailings import latest_mailings
from fareloom.steps.orders import current_orders
from fareloom.workspace import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_dir
from tests.samples import buyer, visits


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return set(
        re.findall(r"[<,](\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan)))
    )


def test_orders_plan_has_one_scan_two_shuffles_and_no_join(spark, shop_data, plan_of):
    plan = plan_of(current_orders(spark, shop_data))
    operators = get_plan_operators(plan)
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        len(get_scanned_columns(plan)),
    ) == (1, 2, 12)
    assert not re.search("Join|Window|Python", " ".join(operators))


def test_revenue_rollup_prunes_unused_array_columns(spark, shop_data, plan_of):
    scanned_columns = get_scanned_columns(
        plan_of(traffic_revenue_rollup(spark, shop_data))
    )
    assert "products_category1" in scanned_columns and not scanned_columns & {
        "products_id",
        "products_variant",
    }


def test_export_lines_are_split_once_and_never_shuffled(spark, shop_data, plan_of):
    lines_df = classify_lines(clean_lines(scan_table(spark, shop_data, "visit_export")))
    plan = plan_of(parse_visits(lines_df.filter(is_purchase_line())))
    assert len(re.findall(r"trim\(line_text", plan)) == 1
    assert not re.search("Exchange|Python", " ".join(get_plan_operators(plan)))


def test_small_lookups_are_broadcast(spark, shop_data, plan_of):
    assert (
        get_plan_operators(plan_of(latest_mailings(spark, shop_data))).count(
            "BroadcastHashJoin"
        )
        == 2
    )


def test_date_range_filter_prunes_visit_partitions(spark, plan_of):
    table = create_table(spark, "visits", VISIT_TABLE)
    day = date(2024, 10, 1)
    import_history(visits(spark, [buyer(1, day)]), table)
    plan = plan_of(filter_date_range(table.read(), "visit_date", Period(day, day)))
    assert re.search(r"PartitionFilters: .*visit_date#\d+ >= 2024-10-01", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [(1000, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_size_limit(
    spark, odd_data, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    keys_df = spark.range(5, 8).toDF("visit_id")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(
            joins.filter_by_keys(scan_table(spark, odd_data, "visits"), keys_df)
        )
    assert (
        join in get_plan_operators(plan)
        and "GreaterThanOrEqual(visit_id,5), LessThanOrEqual(visit_id,7)" in plan
    )


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "anything").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_missing_shared_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
