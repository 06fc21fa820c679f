"""Text spans as arrays of structs with zero-based UTF-8 byte offsets `start` (inclusive) and `end` (exclusive)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    octet_length,
    size,
    transform,
    when,
    zip_with,
)


def extract_span(text: Column, start: Column, end: Column) -> Column:
    """Return the bytes of `text` in the range [start, end)."""
    return text.cast("binary").substr(start + 1, end - start)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping spans from `text`. Null text stays null."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(text)))

    def join_segments(data: Column) -> Column:
        return array_join(
            zip_with(
                starts,
                ends,
                lambda start, end: extract_span(data, start, end).cast("string"),
            ),
            "",
        )

    # Wrap the bytes in a single-element array so the text is cast once rather than once per span.
    return when(
        size(spans) > 0, transform(array(text.cast("binary")), join_segments)[0]
    ).otherwise(text)
