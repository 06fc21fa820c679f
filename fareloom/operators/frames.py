"""Generic DataFrame operations, stricter than Spark's where a silent schema mismatch would corrupt a load."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.periods import Period
from fareloom.schemas import DATE, TEXT, TIME


def select_fields(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order, raising a single error that lists any missing ones."""
    _require_columns(df, names)
    return df.selectExpr(*[f"`{name}`" for name in names])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. A missing column indicates schema drift and raises an error."""
    _require_columns(df, names)
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"Got {len(df.columns)} columns for {len(names)} names")
    return df.toDF(*names)


def filter_date_range(df: DataFrame, date_col: str, period: Period) -> DataFrame:
    """Filter to rows dated within the period, inclusive of both bounds."""
    return df.where(col(date_col).between(period.first, period.last))


def sort_by_date(df: DataFrame, date_col: str) -> DataFrame:
    """Sort by a date column in ascending order, nulls last."""
    return cluster_by(df, col(date_col).asc_nulls_last())


def cluster_by(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition and sort the rows, splitting skewed values across several partitions."""
    return df.repartitionByRange(*sort_cols, spark_partition_id()).sortWithinPartitions(
        *sort_cols
    )


def union_by_position(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column count by position, keeping duplicates."""
    return reduce(DataFrame.union, dfs)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing values with the type's default."""
    _require_columns(df, schema.names)
    string_cols = {field.name for field in df.schema if field.dataType == TEXT}
    exprs = []
    for field in schema:
        name = f"`{field.name}`"
        sql_type = field.dataType.simpleString()
        value = (
            f"nullif({name}, '')"
            if field.name in string_cols and field.dataType != TEXT
            else name
        )
        exprs.append(
            f"coalesce({value}::{sql_type}, {_default_sql_literal(field.dataType)}::{sql_type}) AS {name}"
        )
    return df.selectExpr(*exprs)


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, adding missing columns as typed nulls."""
    existing = set(df.columns)
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema
        if f.name not in existing
    ]
    return select_fields(df.selectExpr("*", *null_exprs), schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins and unions."""
    return pad_to_schema(spark.range(1).select(), schema).where("false")


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as a file list, without needing a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `version_cols` with nulls treated as oldest.

    Spark also applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *[col(name).desc_nulls_last() for name in version_cols]
    )
    return (
        df.withColumn("_age", row_number().over(latest_first))
        .where("_age = 1")
        .drop("_age")
    )


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive new columns behind a predicate pushdown barrier, so filters do not recompute them.

    Spark pushes a filter below a projection by inlining each column's expression at every reference.
    It cannot do so through a generator, so the columns are produced by a single-row generator.
    """
    struct_col = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(struct_col)))


def _default_sql_literal(dtype: DataType) -> str:
    if isinstance(dtype, ArrayType):
        return "array()"
    return {TEXT: "''", DATE: "'1970-01-01'", TIME: "'1970-01-01'"}.get(dtype, "0")


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise ValueError(f"Missing columns: {', '.join(missing)}")
