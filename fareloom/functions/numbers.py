"""Column helpers for parsing and aggregating report counters and computing rates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    greatest,
    lit,
    regexp_replace,
    rint,
    try_divide,
    when,
)

from fareloom.functions.text import matches_fully

_INTEGER_PATTERN = r"-?\d{1,12}"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.\d+)?"


def is_decimal(text: Column | str) -> Column:
    """Return whether the string is a plain decimal number with no whitespace, commas or exponent."""
    return matches_fully(text, _DECIMAL_PATTERN)


def round_counts(text: Column) -> Column:
    """Parse a counter string as a long, rounding half to even. Null or invalid values become 0."""
    # After the first decimal place, rounding only depends on whether any digit is non-zero. Replacing a non-zero
    # tail with 1 prevents a value just above .5 from becoming exactly .5 when cast to double.
    shortened = regexp_replace(text, r"(?<=\.\d)0*+[1-9]\d*+", "1")
    rounded = rint(shortened.try_cast("double")).try_cast("long")
    return (
        when(matches_fully(text, _INTEGER_PATTERN), text.try_cast("long"))
        .when(is_decimal(text), rounded)
        .otherwise(0)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return try_divide(numerator, greatest(denominator, lit(0)))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def max_per_column(*columns: str) -> list[Column]:
    """Return an independent max aggregate for each column, aliased to the column's name."""
    return [expr(f"max(`{name}`) AS `{name}`") for name in columns]
