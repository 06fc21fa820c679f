"""Builders for small test inputs. All names, booking codes and amounts in the tests are synthetic."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fareloom.operators.mailings import MailingLookups
from fareloom.schemas import REPORT_SCHEMA, REPORT_HEADER, VISIT_SCHEMA
from fareloom.sources.datasets import TABLE_SCHEMAS
from fareloom.sources.tables import ParquetTable

EXPORT_HEADER = "\t".join(["ym:s:clientID", *VISIT_SCHEMA.names[1:]])


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from a list of dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType | str, rows: list) -> pa.Table:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several columns as tuples, sorted by repr."""
    collected = [
        tuple(row) if len(columns) > 1 else row[0]
        for row in df.select(*columns).collect()
    ]
    return sorted(collected, key=repr)


def track_files_read(monkeypatch) -> set[str]:
    """Return a set that records the input files of every subsequent ParquetTable scan."""
    files_read = set()
    original_scan = ParquetTable._scan

    def scan_and_record(table, paths):
        df = original_scan(table, paths)
        files_read.update(df.inputFiles())
        return df

    monkeypatch.setattr(ParquetTable, "_scan", scan_and_record)
    return files_read


def get_input_files(*tables: ParquetTable) -> set[str]:
    return {file for table in tables for file in table.read().inputFiles()}


def visit(
    visit_id: int, day: date = date(2024, 10, 1), purchases=(), products=(), **fields
) -> dict:
    """Build a visit row. Each product is (purchase id, category) or, for a ticket, (purchase id, 'FROM-TO')."""
    defaults = {
        f.name: [] if isinstance(f.dataType, ArrayType) else "" for f in VISIT_SCHEMA
    }
    return defaults | {
        "client_id": 1,
        "visit_id": visit_id,
        "visit_date": day,
        "products_purchase_id": [purchase for purchase, _ in products],
        "products_category1": [
            "ticket" if product.isupper() else product for _, product in products
        ],
        "products_id": [product for _, product in products],
        "purchase_id": list(purchases),
        "purchase_revenue": [100.0] * len(purchases),
        "purchase_date_time": [datetime(day.year, day.month, day.day, 12)]
        * len(purchases),
        **fields,
    }


def buyer(
    visit_id: int, day: date = date(2024, 10, 1), purchase: str | None = None, **fields
) -> dict:
    """Build a visit row with a single ticket purchase."""
    purchase = purchase or f"{visit_id}&P{visit_id}&DOE"
    return visit(visit_id, day, [purchase], [(purchase, "AAA-BBB")], **fields)


def visits(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, VISIT_SCHEMA, rows)


def format_export_line(row: dict, **raw_fields: str) -> str:
    """Serialize a visit as an export line, overriding the given fields with raw text."""
    return "\t".join(
        raw_fields.get(name, _format_field(row[name])) for name in VISIT_SCHEMA.names
    )


def write_export(
    output_dir: Path, day: date, lines: list[dict | str], filename: str = "part-1.tsv"
) -> str:
    path = output_dir / f"export_date={day}" / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    formatted_lines = [
        line if isinstance(line, str) else format_export_line(line) for line in lines
    ]
    path.write_bytes("\n".join([EXPORT_HEADER, *formatted_lines]).encode())
    return str(output_dir)


def make_report_row(**fields: str | None) -> dict:
    defaults = {
        "report_date": "05.03.2024",
        "report_message_name": "Spring sale",
        "report_start_date": "5.3.2024 9:05",
        "channel": "Email",
        "mailing_id": "m1",
        "report_mailing_variant_num": "1",
        "sent": "100",
        "delivered": "90",
        "opened": "40",
        "clicked": "5",
        "unsubscribed": "1",
    }
    return dict.fromkeys(REPORT_SCHEMA.names) | defaults | fields


def format_report(
    rows: list[dict | str], line_sep: str = "\r\n", header=REPORT_HEADER
) -> str:
    records = [
        row if isinstance(row, str) else ";".join(map(_quoted, row.values()))
        for row in rows
    ]
    return line_sep.join([";".join(header), *records])


def write_report(output_dir: Path, text: str, filename: str = "report.csv") -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    (output_dir / filename).write_bytes(text.encode())
    return str(output_dir)


def make_mailing_lookups(spark: SparkSession) -> MailingLookups:
    campaign_tags = [
        ("Spring sale", "spring"),
        ("Check-in", "checkin"),
        ("🎈 Пример", "demo"),
    ]
    return MailingLookups(
        make_df(spark, TABLE_SCHEMAS["campaign_map"], campaign_tags),
        make_df(
            spark,
            TABLE_SCHEMAS["transactional_mailings"],
            [("Check-in",), ("Receipt",)],
        ),
    )


def _quoted(field: str | None) -> str:
    field = field or ""
    return '"' + field.replace('"', '""') + '"' if {*field} & {*';"\r\n'} else field


def _format_field(value: object) -> str:
    if isinstance(value, list):
        return "[" + ",".join(map(_format_array_element, value)) + "]"
    return "" if value is None else str(value)


def _format_array_element(element: object) -> str:
    if isinstance(element, datetime):
        return rf"\'{element}\'"
    if isinstance(element, str):
        return "'" + element.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(element)
