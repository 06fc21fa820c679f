"""Fuzz the export line and report record parsers against plain Python references, using synthetic text."""

import csv
import io
import random
from datetime import date, datetime

from pyspark.sql.types import ArrayType

from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    is_valid_line,
    parse_visits,
)
from fareloom.operators.report_records import split_records
from fareloom.schemas import (
    DATE,
    DOUBLE,
    EXPORT_LINE_SCHEMA,
    LONG,
    TEXT,
    TIME,
    VISIT_SCHEMA,
)
from fareloom.session import overridden
from fareloom.sources import exports
from fareloom.sources.datasets import TABLE_SCHEMAS
from tests.samples import buyer, format_export_line, make_df, write_report


def require(condition):
    if not condition:
        raise ValueError


def parse_number(text, data_type):
    parts = text.removeprefix("-").split(".")
    require(
        all(part.isascii() and part.isdigit() for part in parts)
        and len(parts) <= 1 + (data_type == DOUBLE)
    )
    require(data_type == DOUBLE or -(2**63) <= int(text) < 2**63)
    return float(text) if data_type == DOUBLE else int(text)


def parse_string_array(text):
    characters, elements = iter(text + ","), []
    for opening_quote in characters:
        require(opening_quote == "'")
        elements.append(
            "".join(
                next(characters, "") if c == "\\" else c
                for c in iter(characters.__next__, "'")
            )
        )
        require(next(characters, None) == ",")
    return elements


def parse_strict_iso(temporal_type, text):
    require(str(temporal_type.fromisoformat(text)) == text)
    return temporal_type.fromisoformat(text)


def parse_field(text, data_type):
    if not isinstance(data_type, ArrayType):
        require(data_type != LONG or not text.startswith("-"))
        return (
            text
            if data_type == TEXT
            else (
                parse_strict_iso(date, text)
                if data_type == DATE
                else parse_number(text, data_type)
            )
        )
    require(text.startswith("[") and text.endswith("]"))
    if text == "[]":
        return []
    if data_type.elementType in (LONG, DOUBLE):
        return [
            parse_number(element, data_type.elementType)
            for element in text[1:-1].split(",")
        ]
    return [
        (
            parse_strict_iso(datetime, element)
            if data_type.elementType == TIME
            else element
        )
        for element in parse_string_array(text[1:-1])
    ]


def read_line(line):
    cleaned = line.strip(" \t\r").replace(r"\s*", "").replace("\r", "")
    try:
        raw_fields = dict(zip(VISIT_SCHEMA.names, cleaned.split("\t"), strict=True))
        raw_fields["products_name"] = raw_fields["products_name"].replace('"', "")
        raw_fields["purchase_date_time"] = raw_fields["purchase_date_time"].replace(
            "\\", ""
        )
        return tuple(
            parse_field(raw_fields[field.name], field.dataType)
            for field in VISIT_SCHEMA
        )
    except ValueError:
        return None


def test_export_parser_matches_reference_on_corrupted_lines(spark):
    rng = random.Random(11)
    array_fields = {
        "goals_id": [101, 2**62],
        "products_price": [-20.5, 3],
        "products_name": ["O'Q", 'a, "b"', "c\\", ""],
    }
    valid_line = format_export_line(buyer(2**62, **array_fields))
    noise = [*"'\"\\,[] \t\r-.:09enu", r"\s*", "", "", "", "🎈", chr(0), chr(0x85)]
    lines = []
    for _ in range(6000):
        text = valid_line
        for _ in range(rng.randrange(1, 3)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(noise)
                + text[position + rng.randrange(2) :]
            )
        lines.append(text)

    lines_df = make_df(
        spark,
        EXPORT_LINE_SCHEMA,
        [(line_id, date(2024, 10, 12), 1, text) for line_id, text in enumerate(lines)],
    )
    actual = parse_visits(
        classify_lines(clean_lines(lines_df)).filter(is_valid_line())
    ).collect()
    expected = {
        line_id: visit for line_id, visit in enumerate(map(read_line, lines)) if visit
    }
    assert {row.line_id: row[: len(VISIT_SCHEMA)] for row in actual} == expected
    assert 1000 < len(expected) < 5000


def test_report_parser_round_trips_csv_writer_output(spark, tmp_path, monkeypatch):
    rng = random.Random(12)

    def make_random_field():
        return "".join(rng.choices(';"\r\n\\ a,я🎈', k=rng.randrange(5)))

    files, expected = [], []
    for file_id in range(200):
        text = io.StringIO(newline="")
        for record_no in range(rng.randrange(1, 8)):
            fields, record_buffer = [
                make_random_field() for _ in range(rng.randrange(1, 5))
            ], io.StringIO(newline="")
            csv.writer(record_buffer, delimiter=";").writerow(fields)
            text.write(
                record_buffer.getvalue().removesuffix("\r\n")
                + rng.choice(["\r\n", "\r", "\n", "\n\r\n"])
            )
            expected.append(
                (file_id, record_no, [value.replace("\n", "") for value in fields])
            )
        files.append((file_id, text.getvalue()))
    records_df = split_records(make_df(spark, TABLE_SCHEMAS["report_files"], files))
    assert (
        sorted(records_df.select("file_id", "record_no", "fields").collect())
        == expected
    )

    # Read the same content from files, some without a trailing newline, using splits and blocks of a few bytes.
    for file_id, text in files:
        write_report(
            tmp_path,
            "\ufeff" * (file_id % 3 == 0) + text.rstrip("\r\n" * (file_id % 2)),
            str(file_id),
        )
    monkeypatch.setattr(exports, "REPORT_BLOCK_BYTES", 8)
    size_limits = {
        "files.maxPartitionBytes": 40,
        "files.maxPartitionNum": 4,
        "execution.arrow.maxRecordsPerBatch": 3,
    }
    with overridden(
        spark, {f"spark.sql.{name}": size for name, size in size_limits.items()}
    ):
        records_df = exports.scan_report_csv(spark, str(tmp_path))
    assert (
        sorted(
            records_df.selectExpr(
                "int(split_part(file_id, '/', -1))", "record_no", "fields"
            ).collect()
        )
        == expected
    )
