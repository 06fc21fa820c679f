"""Readers for raw export files downloaded from the web analytics and mailing services."""

import re
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    url_decode,
    xxhash64,
)

from fareloom.operators.report_records import split_blocks
from fareloom.schemas import DATE, INT, LONG, TEXT, make_schema

# One or more file or directory paths.
Paths = str | Sequence[str]

# Sort key that preserves line order within an export, with `part-9` before `part-10`.
LINE_POSITION = make_schema(
    name_length=INT, file_name=TEXT, split_start=LONG, sequence=LONG
)
EXPORT_DATE_PATTERN = r"/export_date=([\d-]+)/[^/]*$"
REPORT_BLOCK_BYTES = 2**20


def scan_export_parts(
    spark: SparkSession,
    paths: Paths,
    export_date: date | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read TSV export files as one row per line.

    Pass either a directory partitioned as `export_date=<day>/<file>`, optionally filtered by `export_date`, or the
    files or flat directory of a single export with its `export_date`. `days` prunes the files of all other dates.

    Returns the columns `export_date`, `file_id` (the file name), `line_id` (a `LINE_POSITION`) and `line_text`. LF is
    the only line terminator. Large files are split across tasks.
    """
    lines = _read_lines(spark, paths, export_date)
    if "export_date" not in lines.columns:
        lines = lines.withColumn("export_date", lit(export_date))
    elif export_date:
        lines = lines.filter(col("export_date") == export_date)
    if days is not None:
        lines = lines.filter(col("export_date").cast(DATE).isin(sorted(days)))
    name = file_name()
    # A task reads each split sequentially, so the monotonically increasing ID preserves line order within it.
    position = struct(
        length(name), name, "_metadata.file_block_start", monotonically_increasing_id()
    )
    return lines.select(
        col("export_date").cast(DATE),
        name.alias("file_id"),
        position.cast(LINE_POSITION).alias("line_id"),
        col("value").alias("line_text"),
    )


def list_export_parts(
    spark: SparkSession, paths: Paths, export_date: date | None = None
) -> list[tuple[date, str]]:
    """List the `export_date` and `file_id` of each file that `scan_export_parts` reads, including empty files."""
    lines = _read_lines(spark, paths, export_date)
    parts = []
    is_partitioned = "export_date" in lines.columns
    for file in lines.inputFiles():
        file_date = (
            date.fromisoformat(re.search(EXPORT_DATE_PATTERN, file)[1])
            if is_partitioned
            else export_date
        )
        if export_date in (None, file_date):
            parts.append((file_date, unquote(file.rpartition("/")[2])))
    if len(set(parts)) < len(parts):
        raise ValueError("The files of one export must have different names")
    return sorted(parts)


def compute_export_fingerprint(
    spark: SparkSession, paths: Paths, exported_by: date
) -> int:
    """Hash the file metadata of export partitions through `exported_by` to detect added, removed or rewritten files."""
    files = spark.read.format("binaryFile").load(_to_path_list(paths))
    files_in_range = files.filter(
        regexp_extract("path", EXPORT_DATE_PATTERN, 1).try_cast(DATE) <= exported_by
    )
    return (
        files_in_range.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        or 0
    )


def file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def scan_report_csv(
    spark: SparkSession, paths: Paths, separator: str = ";"
) -> DataFrame:
    """Read all UTF-8 report files under `paths` into the `split_records` output format. `file_id` is the file path.

    Files are split across tasks at field separators instead of line endings. This handles CR, LF, CRLF and mixed
    line endings, and preserves line breaks inside quoted fields.
    """
    tokens = spark.read.text(
        _to_path_list(paths), lineSep=separator, recursiveFileLookup=True
    )
    tokens = tokens.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "_metadata.file_size",
        "value",
    )
    return split_blocks(
        _concat_into_blocks(tokens, separator, REPORT_BLOCK_BYTES), separator
    )


def _read_lines(
    spark: SparkSession, paths: Paths, export_date: date | None
) -> DataFrame:
    lines = spark.read.text(_to_path_list(paths), lineSep="\n")
    if not export_date and "export_date" not in lines.columns and lines.inputFiles():
        raise ValueError(
            f"Give the export_date of {paths}, or lay its files out as export_date=<day>/<file>"
        )
    return lines


def _to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _concat_into_blocks(
    tokens: DataFrame, separator: str, block_bytes: int
) -> DataFrame:
    """Concatenate the tokens of each input split into blocks of about `block_bytes` as they are read."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_block() -> pa.RecordBatch:
            path, offset, size = current_split
            row = {
                "file_id": path,
                "file_bytes": size,
                "position": [offset, block_index],
                "text": sep.join(buffer),
            }
            return pa.RecordBatch.from_pylist([row])

        sep, current_split, buffer, block_index = separator.encode(), None, [], 0
        for batch in filter(len, batches):
            *metadata, values = batch.columns
            changes = [
                pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
                for column in metadata
            ]
            for start, end in pairwise(
                [0, *np.flatnonzero(np.any(changes, axis=0)) + 1, len(batch)]
            ):
                next_split = [column[start].as_py() for column in metadata]
                if buffer and (
                    next_split != current_split or sum(map(len, buffer)) >= block_bytes
                ):
                    yield build_block()
                    buffer, block_index = [], block_index + 1
                split_tokens = pa.ListArray.from_arrays(
                    [start, end], values.cast(pa.binary())
                )
                current_split, buffer = next_split, [
                    *buffer,
                    pc.binary_join(split_tokens, sep)[0].as_py(),
                ]
        if buffer:
            yield build_block()

    df = tokens.mapInArrow(
        concat_batches,
        "file_id string, file_bytes bigint, position array<bigint>, text binary",
    )
    return df.withColumns(
        {"n_bytes": length("text"), "text": make_valid_utf8(col("text").cast(TEXT))}
    )
