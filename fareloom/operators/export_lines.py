"""Clean, validate and parse the raw lines of a visit export. Lines are processed independently, with no shuffle."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, btrim, col, forall, get, lit, size, split, when
from pyspark.sql.types import DataType

from fareloom.functions.array_text import (
    get_array_element_types,
    is_array_text,
    parse_array_columns,
)
from fareloom.functions.dates import parse_iso_date
from fareloom.functions.text import matches_fully, strip_literal
from fareloom.operators.frames import with_pushdown_barrier
from fareloom.schemas import DATE, DOUBLE, LONG, TEXT, TIME, VISIT_SCHEMA

# The header line prefix, the padding to trim from lines, and a literal artifact that the exporter leaves in them.
HEADER_PREFIX = "ym:s:clientID"
PADDING_CHARS = " \t\r"
NOISE_PATTERN = r"\s*"

# Characters to strip from specific fields.
FIELD_NOISE_CHARS = {"products_name": '"', "purchase_date_time": "\\"}

VALID_VERDICTS = ("no_purchase", "purchase")
INVALID_VERDICTS = ("wrong_width", "bad_id", "bad_date", "bad_array")


def clean_lines(lines_df: DataFrame) -> DataFrame:
    """Add `fields` by stripping padding, noise and carriage returns from `line_text` and splitting it on tabs."""
    text = strip_literal(
        strip_literal(btrim("line_text", lit(PADDING_CHARS)), NOISE_PATTERN), "\r"
    )
    return with_pushdown_barrier(lines_df, fields=split(text, "\t"))


def get_raw_field(name: str) -> Column:
    """Return a visit field from a cleaned line as a string, or null if the line has too few fields."""
    text = get("fields", VISIT_SCHEMA.names.index(name))
    return (
        strip_literal(text, FIELD_NOISE_CHARS[name])
        if name in FIELD_NOISE_CHARS
        else text
    )


def drop_header_rows(cleaned_df: DataFrame) -> DataFrame:
    """Drop blank lines and headers at any position, since any part of an export may have a header."""
    return cleaned_df.filter(~_is_blank() & ~_is_header())


def has_expected_field_count() -> Column:
    """Check whether a cleaned line's field count matches the visit schema."""
    return size("fields") == len(VISIT_SCHEMA)


def has_empty_purchase_list() -> Column:
    """Check whether a cleaned line has the expected field count and an empty purchase list, ignoring other fields."""
    return has_expected_field_count() & (get_raw_field("purchase_id") == "[]")


def with_visit_keys(cleaned_df: DataFrame) -> DataFrame:
    """Add `visit_id` and `visit_date` to cleaned lines, null if unparseable. No other field is validated."""
    return with_pushdown_barrier(
        cleaned_df,
        visit_id=_parse_id(get_raw_field("visit_id")),
        visit_date=parse_iso_date(get_raw_field("visit_date")),
    )


def classify_lines(cleaned_df: DataFrame) -> DataFrame:
    """Add a validation `verdict` to cleaned lines, along with `visit_id` and `visit_date` (null if unparseable)."""
    keyed_df = with_visit_keys(cleaned_df)
    verdict = (
        when(_is_blank(), "blank")
        .when(_is_header(), "header")
        .when(~has_expected_field_count(), "wrong_width")
        .when(
            _parse_id(get_raw_field("client_id")).isNull() | col("visit_id").isNull(),
            "bad_id",
        )
        .when(col("visit_date").isNull(), "bad_date")
        .when(
            ~reduce(operator.and_, map(_arrays_are_valid, (LONG, TEXT, DOUBLE, TIME))),
            "bad_array",
        )
        .when(has_empty_purchase_list(), "no_purchase")
        .otherwise("purchase")
    )
    return with_pushdown_barrier(keyed_df, verdict=verdict)


def is_valid_line() -> Column:
    """Check whether a classified line is a valid visit, with or without a purchase."""
    return col("verdict").isin(*VALID_VERDICTS)


def is_purchase_line() -> Column:
    """Check whether a classified line is a visit with a purchase."""
    return col("verdict") == "purchase"


def is_bad() -> Column:
    """Check whether a classified line is a malformed visit record."""
    return col("verdict").isin(*INVALID_VERDICTS)


def parse_visits(valid_lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into visits, followed by the lineage columns `export_date`, `file_id` and `line_id`."""
    raw_df = valid_lines_df.select(
        *[get_raw_field(name).alias(name) for name in VISIT_SCHEMA.names],
        "export_date",
        "file_id",
        "line_id"
    )
    scalar_casts = {
        f.name: col(f.name).try_cast(f.dataType)
        for f in VISIT_SCHEMA
        if f.dataType in (LONG, DATE)
    }
    return parse_array_columns(raw_df.withColumns(scalar_casts), VISIT_SCHEMA)


def _arrays_are_valid(element: DataType) -> Column:
    fields = [
        get_raw_field(name)
        for name, dtype in get_array_element_types(VISIT_SCHEMA).items()
        if dtype == element
    ]
    return forall(array(*fields), lambda text: is_array_text(text, element))


def _is_blank() -> Column:
    return col("fields") == array(lit(""))


def _is_header() -> Column:
    return get("fields", 0).startswith(HEADER_PREFIX)


def _parse_id(text: Column) -> Column:
    return when(matches_fully(text, r"\d++"), text.try_cast(LONG))
