"""Text helpers."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pandas_udf,
    regexp_like,
    regexp_replace,
    replace,
    trim,
)

from fareloom.schemas import TEXT


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def fill_null_strings(*columns: str) -> list[Column]:
    """Replace nulls with empty strings in the given columns, preserving their names."""
    return [null_to_empty(name).alias(name) for name in columns]


def strip_literal(text: Column | str, literal: str) -> Column:
    """Remove every occurrence of `literal`, matched as a plain substring rather than a regex."""
    return replace(text, lit(literal))


def matches_fully(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the regex. Unlike with `$`, a trailing newline is not ignored."""
    return regexp_like(text, lit(rf"(?s)\A(?:{pattern})\z"))


def sql_literal(text: str) -> str:
    """Quote and escape the text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def plain_form(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct values to limit cost.
    """

    @pandas_udf(TEXT)
    def normalize_and_lowercase(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC").str.lower()

    return trim(regexp_replace(normalize_and_lowercase(text), r"[ \t\r\n]+", " "))
