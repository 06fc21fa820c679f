import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from fareloom.operators import hot_keys
from fareloom.operators.components import connected_components
from fareloom.session import overridden
from tests.comparing import assert_same_rows
from tests.samples import make_df, values

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_scan_groups_matches_reference_when_hot_key_is_split(spark):
    rng = random.Random(1)
    # Non-null marks are sparse, so some blocks have none and must propagate values from adjacent blocks.
    rows = [
        (
            rng.choice(["hot"] * 9 + [None] * 6 + ["a", "z"]),
            n,
            n if n % 97 == 0 else None,
        )
        for n in range(400)
    ]
    mark_col = col("mark")
    scanned_df = hot_keys.scan_groups(
        make_df(spark, "key string, n int, mark int", rows),
        ["key"],
        ["n"],
        before=hot_keys.sum_before(mark_col),
        after=hot_keys.sum_after(mark_col),
        previous=hot_keys.value_before(mark_col),
        following=hot_keys.value_after(mark_col),
    )

    expected = []
    for key, n, mark in rows:
        earlier = [m for k, i, m in rows if k == key and i < n and m is not None]
        later = [m for k, i, m in rows if k == key and i > n and m is not None]
        expected.append(
            (
                key,
                n,
                mark,
                sum(earlier),
                sum(later),
                max(earlier, default=None),
                min(later, default=None),
            )
        )
    assert_same_rows(scanned_df.drop(hot_keys.BLOCK).collect(), expected)
    assert len(set(values(scanned_df.filter("key = 'hot'"), hot_keys.BLOCK))) > 1


def test_group_minimum_propagates_to_all_salt_buckets(spark):
    df = make_df(spark, "key int, n int", [(min(n, 2), n) for n in range(50)])
    result_df = hot_keys.with_group_minimum(df, ["key"], "n", "least")
    assert_same_rows(
        result_df.collect(), [(min(n, 2), n, min(n, 2)) for n in range(50)]
    )


def test_salted_join_splits_hot_keys_and_preserves_all_rows(spark):
    df = make_df(
        spark,
        "key string, n int",
        [(["hot", "hot", None, str(n)][n % 4], n) for n in range(200)],
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = hot_keys.salted_join(
            df, df.groupBy("key").count(), "key", "count", "n", piece_rows=10
        )
        actual = joined_df.select("n", "count", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, [100, 100, 50, 1][n % 4]) for n in range(200)
    ]
    assert len({partition_id for _, count, partition_id in actual if count == 100}) > 1


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled = random.Random(2).sample(range(300), 300)
    chain = list(zip(shuffled, shuffled[1:]))
    ascending_chain = [(n, n + 1) for n in range(1000, 1200)]
    hub = [(2**62, n) for n in range(2000, 2300)]
    cycle_with_duplicates = [(-1, -2), (-2, -3), (-3, -1), (-2, -1), (-1, -1)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*chain, *ascending_chain, *hub, *cycle_with_duplicates, (5000, 5000)],
    )

    expected = [(n, 0) for n in range(1, 300)] + [(n, 1000) for n in range(1001, 1201)]
    expected += [(n, 2000) for n in [*range(2001, 2300), 2**62]] + [(-1, -3), (-2, -3)]
    assert_same_rows(connected_components(edges_df).collect(), expected)


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_df(spark, "a bigint, b bigint", [])).isEmpty()
