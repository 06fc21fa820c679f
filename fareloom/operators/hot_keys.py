"""Window-like operations for skewed groups that may be too large for one task.

One agency can account for a third of all visits, and one channel for most mailings. A window partitioned by such a
key sorts the whole group in a single task. These operations compute the same results over bounded partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fareloom.session import get_shuffle_partitions
from fareloom.workspace import checkpoint

BLOCK = "block"
SALT = "salt"
MAX_SALTED_KEYS = 100_000


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add a `salt` column that splits each group into at most one bucket per shuffle partition.

    The salt is a hash of `spread_by`, so it is deterministic across task retries.
    """
    return df.withColumn(
        SALT, pmod(xxhash64(*spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    )


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the per-group minimum of `value_col` as `output_col`, using a salted join."""
    salted_df = with_salt(df, value_col)
    partial_min_df = salted_df.groupBy(*keys, SALT).agg(
        F.min(value_col).alias(output_col)
    )
    group_min_df = partial_min_df.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return salted_df.join(group_min_df, [*keys, SALT]).drop(SALT)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    size: str,
    spread_by: str,
    piece_rows: int = 1000,
) -> DataFrame:
    """Inner join with a lookup that is unique on `join_key` and holds each key's row count in column `size`.

    Rows with a hot key are hashed on `spread_by` into salt buckets of about `piece_rows` rows, and only the lookup
    rows for those keys are replicated. The join is null-safe. The lookup is read twice, so materialize it first.

    Only a hash and a bucket count for the `MAX_SALTED_KEYS` most frequent keys are broadcast. Any key beyond that
    limit accounts for less than 1 / `MAX_SALTED_KEYS` of the rows.
    """
    n_buckets = least(
        ceil(col(size) / piece_rows), lit(get_shuffle_partitions(df.sparkSession))
    )
    hot_keys_df = broadcast(
        lookup_df.filter(col(size) > piece_rows)
        .select(xxhash64(join_key).alias("_hash"), size)
        .orderBy(desc(size), "_hash")
        .limit(MAX_SALTED_KEYS)
        .groupBy("_hash")
        .agg(F.max(n_buckets).alias("_pieces"))
    )

    def with_buckets(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn("_hash", xxhash64(join_key))
            .join(hot_keys_df, "_hash", "left")
            .fillna({"_pieces": 1})
        )

    salted_df = (
        with_buckets(df)
        .withColumn("_piece", pmod(xxhash64(spread_by), "_pieces"))
        .drop("_hash", "_pieces")
    )
    replicated_df = (
        with_buckets(lookup_df)
        .withColumn("_copy", explode(sequence(lit(0), col("_pieces") - 1)))
        .drop("_hash", "_pieces")
        .withColumnRenamed(join_key, "_key")
    )
    join_condition = col(join_key).eqNullSafe(col("_key")) & (
        col("_piece") == col("_copy")
    )
    return salted_df.join(replicated_df, join_condition).drop("_key", "_piece", "_copy")


@dataclass(frozen=True)
class Scan:
    """A running aggregate that `scan_groups` computes over each row's preceding or following rows."""

    value: Column
    additive: bool
    backwards: bool

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Reverse the sort order to look ahead: an unbounded following frame takes quadratic time.
        sort_cols = [
            col(name).desc() if self.backwards else col(name) for name in order
        ]
        window = (
            Window.partitionBy(*keys)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(value) if self.additive else last(value, ignorenulls=True)).over(
            window
        )

    def summary(self, order: Sequence[str]) -> Column:
        """Return the block-level aggregate that is carried into the adjacent block."""
        if self.additive:
            return F.sum(self.value)
        agg_func = min_by if self.backwards else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order)))

    def combine(self, partial: Column, carry: Column) -> Column:
        if self.additive:
            return zeroifnull(partial) + zeroifnull(carry)
        return coalesce(partial, carry)


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum over the group's preceding rows, or 0 if there are none."""
    return Scan(value, additive=True, backwards=False)


def sum_after(value: Column) -> Scan:
    """Build a scan for the sum over the group's following rows, or 0 if there are none."""
    return Scan(value, additive=True, backwards=True)


def value_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    return Scan(value, additive=False, backwards=False)


def value_after(value: Column) -> Scan:
    """Build a scan for the first non-null value in the group's following rows."""
    return Scan(value, additive=False, backwards=True)


def scan_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add running sums and previous or next non-null values within each group, plus each row's `block` id.

    `order` must be unique within a group. Rows are range-partitioned by `keys` and `order` into evenly sized
    blocks, so a large group spans several. Window functions run within each block, and their results are
    combined with the aggregates carried in from other blocks.
    """
    # Spark resamples range boundaries on every execution, so checkpoint the blocks before they are reused.
    blocks_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn(BLOCK, spark_partition_id())
    )
    partial_cols = {
        name: scan.over(scan.value, [*keys, BLOCK], order)
        for name, scan in scans.items()
    }
    combined_cols = {
        name: scan.combine(col(name), col(f"_carried.{name}"))
        for name, scan in scans.items()
    }
    return (
        blocks_df.withColumns({**partial_cols, "_group": struct(*keys)})
        .join(
            broadcast(_compute_block_carries(blocks_df, keys, order, scans)),
            [BLOCK, "_group"],
            "left",
        )
        .withColumns(combined_cols)
        .drop("_group", "_carried")
    )


def with_row_numbers(df: DataFrame, order: str, output_col: str) -> DataFrame:
    """Add zero-based row numbers ordered by a unique column, without moving all rows to a single partition."""
    numbered_df = scan_groups(
        df.withColumn("_all", lit(0)),
        ["_all"],
        [order],
        **{output_col: sum_before(lit(1))},
    )
    return checkpoint(numbered_df.select(*df.columns, output_col))


def _compute_block_carries(
    blocks_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """Compute the aggregates carried into each block from the other blocks.

    Only a block's first and last groups can cross its boundaries. The result and the boundary groups therefore
    have at most two rows per shuffle partition, regardless of data size, and are safe to broadcast.
    """
    blocks_df = blocks_df.withColumn("_group", struct(*keys))
    boundary_groups_df = (
        blocks_df.groupBy(BLOCK)
        .agg(array(F.min("_group"), F.max("_group")).alias("_ends"))
        .select(BLOCK, explode("_ends").alias("_group"))
    )
    summaries_df = (
        blocks_df.join(broadcast(boundary_groups_df), [BLOCK, "_group"], "left_semi")
        .groupBy(BLOCK, "_group")
        .agg(*[scan.summary(order).alias(name) for name, scan in scans.items()])
    )
    carry_cols = [
        scan.over(col(name), ["_group"], [BLOCK]).alias(name)
        for name, scan in scans.items()
    ]
    return summaries_df.select(BLOCK, "_group", struct(*carry_cols).alias("_carried"))
