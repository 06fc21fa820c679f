"""Lookups in a visit's parallel arrays. Positions are 1-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    coalesce,
    lit,
    size,
    transform,
    try_element_at,
    when,
)


def element_or_default(
    array: Column | str, position: Column, default: Column | str | float
) -> Column:
    """Return the element at `position`, or `default` if out of bounds, since parallel arrays may differ in length."""
    return coalesce(try_element_at(array, position), lit(default))


def array_has(array: Column | str, value: Column | str | int) -> Column:
    """Check whether the array contains an exact match for `value`. Never returns null."""
    return coalesce(array_contains(array, value), lit(False))


def count_equal(array: Column | str, value: Column | str) -> Column:
    """Count the elements equal to `value`."""
    return size(F.filter(array, lambda element: element == value))


def positions_of(array: Column | str, value: Column | str) -> Column:
    """Return all positions of `value` in ascending order."""
    positions = transform(
        array, lambda element, index: when(element == value, index + 1).otherwise(0)
    )
    return array_remove(positions, 0)


def elements_at(
    array: Column | str, positions: Column | str, default: str | float
) -> Column:
    """Return the elements at `positions`, using `default` for any that are out of bounds."""
    return transform(
        positions, lambda position: element_or_default(array, position, default)
    )


def array_sum(array: Column | str, dtype: str = "double") -> Column:
    """Sum the elements as `dtype`, returning 0 for an empty array."""
    return aggregate(array, lit(0).cast(dtype), lambda total, element: total + element)
