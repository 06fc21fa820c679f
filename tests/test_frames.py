from datetime import date

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import least, lit, spark_partition_id

from fareloom.operators import frames
from fareloom.schemas import DATE, LONG, TEXT, make_schema
from tests.samples import make_df, values


def test_column_mismatch_raises_value_error(spark):
    df = make_df(spark, "a int, b int", [(1, 2)])
    with pytest.raises(ValueError, match="c, d"):
        frames.drop_columns(df, ["a", "c", "d"])
    with pytest.raises(ValueError, match="c"):
        frames.select_fields(df, ["c"])
    with pytest.raises(ValueError, match="2 columns for 1"):
        frames.rename_positional(df, ["x"])


def test_conform_schema_fills_defaults_and_rejects_invalid_values(spark):
    schema = make_schema(day=DATE, count=LONG, name=TEXT)
    raw_schema = "name string, count string, day string"
    conformed_df = frames.conform_schema(
        make_df(spark, raw_schema, [(None, "", None), ("NA", "7", "2024-01-02")]),
        schema,
    )
    assert values(conformed_df, *schema.names) == [
        (date(1970, 1, 1), 0, ""),
        (date(2024, 1, 2), 7, "NA"),
    ]
    with pytest.raises(NumberFormatException):
        frames.conform_schema(
            make_df(spark, raw_schema, [("", "seven", "")]), schema
        ).collect()


def test_sort_by_date_puts_nulls_last(spark, many_partitions):
    days = [None, date(2024, 3, 1), date(2023, 1, 1), None, date(2024, 2, 1)]
    sorted_df = frames.sort_by_date(
        make_df(spark, "day date", [(day,) for day in days]), "day"
    )
    assert [row.day for row in sorted_df.collect()] == [
        *sorted(filter(None, days)),
        None,
        None,
    ]


def test_cluster_by_splits_skewed_key_across_partitions(spark, many_partitions):
    df = spark.range(0, 4000, numPartitions=16).select(
        least("id", lit(100)).alias("key")
    )
    partition_sizes_df = (
        frames.cluster_by(df, "key").groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_sizes_df, "count")) < 2000


def test_get_latest_per_key_treats_null_version_as_oldest(spark):
    df = make_df(
        spark, "key int, version int", [(1, None), (1, 3), (1, 2), (2, None), (2, None)]
    )
    assert values(
        frames.get_latest_per_key(df, ["key"], ["version"]), "key", "version"
    ) == [(1, 3), (2, None)]
