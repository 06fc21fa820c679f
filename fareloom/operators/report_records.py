"""Split mailing report files into records and validate them.

Spark's CSV reader cannot do this: it assumes one line ending style per file, and it neither reports a
record's field count nor allows rejecting one file for an invalid header while loading the others.
"""

import operator
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    first,
    get,
    isnotnull,
    lead,
    length,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
)

from fareloom.functions.dates import parse_report_date, parse_report_time
from fareloom.functions.numbers import is_decimal
from fareloom.functions.text import null_to_empty, strip_literal
from fareloom.operators.frames import with_pushdown_barrier, drop_columns
from fareloom.operators.joins import broadcast_if_small
from fareloom.schemas import COUNTERS, REPORT_SCHEMA, REPORT_HEADER
from fareloom.workspace import checkpoint

BYTE_ORDER_MARK = "\ufeff"

# The columns after the mailing id contain sender-specific metrics and labels.
SENDER_COLUMNS = tuple(
    REPORT_SCHEMA.names[REPORT_SCHEMA.names.index("mailing_id") + 1 :]
)
VARIANT_COLUMN = "report_mailing_variant_num"

# An escaped (doubled) quote matches as the end of one quoted segment and the start of the next.
_QUOTED_PATTERN = '"[^"]*+"?+'
_SEGMENT_PATTERN = rf'(?:[^"\r\n]++|{_QUOTED_PATTERN})'
_RECORD_PATTERN = rf"(?:\A{BYTE_ORDER_MARK})?+({_SEGMENT_PATTERN}++)"
_HEADER_METADATA_COLUMNS = ("header_width", "header_ok")


def split_records(files_df: DataFrame, separator: str = ";") -> DataFrame:
    """Split each `file_text` into one row per record, with `record_no`, `record_text` and `fields`.

    Record 0 is the header; an empty file yields a header with null text. Every row includes its file's
    `file_id`, `header_width` and `header_ok`. Records are repartitioned before they are split into fields, so
    that one large file does not create a straggler task.
    """
    arrays_df = files_df.select(
        "file_id",
        regexp_extract_all("file_text", lit(_RECORD_PATTERN)).alias("records"),
    )
    records_df = _with_header_metadata(arrays_df, get("records", 0), separator).select(
        "file_id",
        *_HEADER_METADATA_COLUMNS,
        posexplode_outer("records").alias("record_no", "record_text"),
    )
    repartitioned_df = records_df.fillna({"record_no": 0}).repartition(
        "file_id", "record_no"
    )
    return with_pushdown_barrier(
        repartitioned_df, fields=split_fields(col("record_text"), separator)
    )


def split_blocks(blocks_df: DataFrame, separator: str = ";") -> DataFrame:
    """Return the same output as `split_records` for files split into blocks at separators. No task holds a whole file.

    A block has `file_id`, `file_bytes`, a sortable `position`, and a `text` of `n_bytes`. The text excludes the
    separator at each block boundary, a trailing separator at the end of the file, and any byte-order mark.

    A record belongs to the block in which it starts. Two passes over small per-block summaries, in file order,
    determine whether a block starts inside quotes, and then its first record number and the rest of its last record.
    """
    join_keys = ["file_id", "position"]
    file_window = Window.partitionBy("file_id").orderBy("position")
    quote_count = octet_length("text") - octet_length(strip_literal("text", '"'))
    blocks_df = checkpoint(blocks_df.withColumn("quotes", quote_count))
    bytes_left = col("file_bytes") - F.sum(
        col("n_bytes") + len(separator.encode())
    ).over(file_window)
    has_trailing_sep = lead("position").over(file_window).isNull() & bytes_left.isin(
        0, len(BYTE_ORDER_MARK.encode())
    )
    block_states_df = blocks_df.select(
        *join_keys,
        (row_number().over(file_window) == 1).alias("is_first"),
        ((F.sum("quotes").over(file_window) - col("quotes")) % 2 == 1).alias(
            "in_quotes"
        ),
        when(has_trailing_sep, separator).otherwise("").alias("ending"),
    )

    # A block's `head` is the prefix that continues a record started in an earlier block.
    head_pattern = (
        when(col("is_first"), "")
        .when(col("in_quotes"), rf'[^"]*+"?+{_SEGMENT_PATTERN}*+')
        .otherwise(f"{_SEGMENT_PATTERN}*+")
    )
    split_df = (
        blocks_df.join(broadcast_if_small(checkpoint(block_states_df)), join_keys)
        .withColumn("text", concat("text", "ending"))
        .withColumn(
            "head", call_function("regexp_extract", col("text"), head_pattern, lit(0))
        )
        .withColumn("own", substr("text", length("head") + 1))
    )
    record_count = regexp_count(concat("own", lit(separator)), lit(_RECORD_PATTERN))
    summaries_df = split_df.select(
        *join_keys,
        "head",
        when(col("is_first") | (col("own") != ""), record_count).alias("n_records"),
        when(col("is_first"), regexp_extract("own", _RECORD_PATTERN, 1)).alias(
            "opening"
        ),
    )
    joined_df = split_df.join(
        broadcast_if_small(
            checkpoint(_resolve_block_boundaries(summaries_df, separator))
        ),
        join_keys,
    )

    records = regexp_extract_all(concat("own", "tail"), lit(_RECORD_PATTERN))
    numbered_df = (
        joined_df.select(
            "file_id",
            *_HEADER_METADATA_COLUMNS,
            "first_no",
            posexplode_outer(records).alias("place", "record_text"),
        )
        .filter("record_text IS NOT NULL OR first_no = 0")
        .selectExpr(
            "file_id",
            *_HEADER_METADATA_COLUMNS,
            "int(first_no + zeroifnull(place)) AS record_no",
            "record_text",
        )
    )
    return with_pushdown_barrier(
        numbered_df, fields=split_fields(col("record_text"), separator)
    )


def split_fields(record: Column, separator: str = ";") -> Column:
    """Split a record into unquoted fields, removing embedded line feeds."""
    text = strip_literal(record, "\n")
    sep_pattern = re.escape(separator)
    raw_fields = regexp_extract_all(
        concat(text, lit(separator)),
        lit(rf'\G((?:[^"{sep_pattern}]++|{_QUOTED_PATTERN})*+){sep_pattern}'),
    )
    return when(text.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, sep_pattern)
    )


def validate_records(records_df: DataFrame) -> DataFrame:
    """Extract record fields into the columns that `validate_rows` returns, and add any validation error as `fault`.

    A valid header is marked with the `fault` value 'header': it is neither loaded nor quarantined for repair.
    """
    report_df = records_df.selectExpr(
        "*",
        *[f"get(fields, {i}) AS {name}" for i, name in enumerate(REPORT_SCHEMA.names)],
    )
    validation_error = (
        when(~col("header_ok"), "bad_header")
        .when(col("record_no") == 0, "header")
        .when(size("fields") != len(REPORT_SCHEMA), "wrong_width")
        .otherwise(_get_validation_error())
    )
    return with_pushdown_barrier(
        _drop_sender_columns(report_df), fault=validation_error
    )


def validate_rows(report_df: DataFrame) -> DataFrame:
    """Clean a report already split into columns, and add each row's validation error as `fault` (null if valid)."""
    df = _drop_sender_columns(report_df)
    cleaned_df = df.withColumns(
        {name: strip_literal(null_to_empty(name), "\n") for name in df.columns}
    )
    return with_pushdown_barrier(cleaned_df, fault=_get_validation_error())


def has_invalid_date() -> Column:
    """Check whether the report date is empty or not a valid date."""
    return parse_report_date("report_date").isNull()


def has_invalid_start_time() -> Column:
    """Check whether the start time is non-empty but not a valid timestamp."""
    return (null_to_empty("report_start_date") != "") & parse_report_time(
        "report_start_date"
    ).isNull()


def has_invalid_counter() -> Column:
    """Check whether any counter is non-empty but not a valid decimal number."""
    return reduce(
        operator.or_,
        [(null_to_empty(name) != "") & ~is_decimal(name) for name in COUNTERS.values()],
    )


def _resolve_block_boundaries(summaries_df: DataFrame, separator: str) -> DataFrame:
    """Compute `first_no`, the last record's `tail` and file header metadata for each block in which a record starts."""
    file_window = Window.partitionBy("file_id").orderBy("position")
    record_offset = F.sum("n_records").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    record_window = Window.partitionBy("file_id", "first_no").orderBy("position")
    continuations = collect_list(concat(lit(separator), "head"))
    unbounded_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundaries_df = (
        summaries_df.withColumn("first_no", zeroifnull(record_offset))
        .withColumn("rest", array_join(continuations.over(unbounded_window), ""))
        .withColumn("tail", lead("rest", default="").over(file_window))
        .withColumn(
            "first_record",
            first(concat("opening", expr("if(n_records = 1, tail, '')"))).over(
                file_window
            ),
        )
        .filter(isnotnull("n_records"))
    )
    with_header_df = _with_header_metadata(
        boundaries_df, nullif("first_record", lit("")), separator
    )
    return with_header_df.select(
        "file_id", "position", "first_no", "tail", *_HEADER_METADATA_COLUMNS
    )


def _with_header_metadata(df: DataFrame, header: Column, separator: str) -> DataFrame:
    return df.withColumn("header", split_fields(header, separator)).withColumns(
        {
            "header_width": zeroifnull(array_size("header")),
            "header_ok": col("header").eqNullSafe(
                split(lit(" ".join(REPORT_HEADER)), " ")
            ),
        }
    )


def _get_validation_error() -> Column:
    return (
        when(has_invalid_date(), "bad_date")
        .when(has_invalid_start_time(), "bad_start")
        .when(has_invalid_counter(), "bad_counter")
    )


def _drop_sender_columns(df: DataFrame) -> DataFrame:
    return drop_columns(df, [name for name in SENDER_COLUMNS if name != VARIANT_COLUMN])


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
