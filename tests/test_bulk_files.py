"""Round-trip tests for bulk-load files, using synthetic strings of the characters most likely to break the format."""

import random
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError

from fareloom.schemas import LONG, VISIT_SCHEMA, make_schema
from fareloom.sources.bulk_files import read_tsv, write_tsv
from tests.comparing import assert_same_rows
from tests.samples import visit, visits

SPECIAL_CHARS = [
    "\t",
    "\n",
    "\\",
    "'",
    '"',
    ",",
    "[",
    "]",
    " ",
    "#",
    "n",
    "t",
    "u",
    "\0",
    "\x1a",
    "\x85",
    "\ufeff",
    "я",
    "🎈",
]


def test_special_characters_round_trip(spark, tmp_path):
    rng = random.Random(5)

    def generate_text():
        return "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(6)))

    rows = [
        visit(
            n,
            utm_source=generate_text(),
            products_name=[generate_text() for _ in range(n % 3)],
        )
        for n in range(3000)
    ]
    df = visits(spark, rows)
    write_tsv(df, str(tmp_path / "out"))
    assert_same_rows(
        read_tsv(spark, str(tmp_path / "out"), VISIT_SCHEMA).collect(), df.collect()
    )


def test_write_tsv_writes_header_and_one_line_per_row(spark, tmp_path):
    purchase_times = [datetime(2024, 10, 7, 10, 0, 0, 999_999)]
    row = visit(
        2**63 - 1,
        utm_source=None,
        utm_medium="a\r\nb",
        purchases=["O'\rQEN"],
        purchase_date_time=purchase_times,
    )
    write_tsv(visits(spark, [row]).coalesce(1), str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("part-*")
    header, line = (
        text.split("\t") for text in part_file.read_bytes().decode().splitlines()
    )
    fields = dict(zip(header, line, strict=True))
    assert header == VISIT_SCHEMA.names
    assert (fields["visit_id"], fields["utm_source"], fields["utm_medium"]) == (
        "9223372036854775807",
        "",
        r"a\nb",
    )
    assert (fields["purchase_id"], fields["purchase_date_time"]) == (
        r"['O\'QEN']",
        "['2024-10-07 10:00:00']",
    )


def test_read_tsv_rejects_mismatched_header(spark, tmp_path):
    write_tsv(spark.range(1), str(tmp_path / "out"))
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_tsv(spark, str(tmp_path / "out"), make_schema(other=LONG)).collect()
