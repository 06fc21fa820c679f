"""Helpers for joining a large table with a DataFrame that is usually, but not always, small.

Spark estimates a derived DataFrame to be as large as its source table, and so would shuffle both sides.
These functions measure its actual size instead. They read it twice, so checkpoint or cache it first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

BROADCAST_LIMIT_BYTES = 16 * 2**20
_SIZE_BYTES_EXPR = "coalesce(sum(octet_length(string(struct(*)))), 0)"


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the DataFrame is within the broadcast size limit."""
    return df.selectExpr(_SIZE_BYTES_EXPR).first()[0] <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the size limit. Larger ones fall back to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `df` with `keys` on all columns of `keys`.

    The min and max keys are pushed down to the scan as literals, enabling partition pruning and file skipping.
    """
    bound_exprs = [
        f"array(string(min(`{name}`)), string(max(`{name}`)))" for name in keys.columns
    ]
    size_bytes, *key_ranges = keys.selectExpr(_SIZE_BYTES_EXPR, *bound_exprs).first()
    for field, bounds in zip(keys.schema, key_ranges):
        df = df.filter(
            col(field.name).between(
                *[lit(bound).cast(field.dataType) for bound in bounds]
            )
        )
    return df.join(
        broadcast(keys) if size_bytes <= BROADCAST_LIMIT_BYTES else keys,
        keys.columns,
        "left_semi",
    )
