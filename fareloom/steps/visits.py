"""Intermediate steps of the pipeline from raw export lines to the visits table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, size

from fareloom.functions.dates import SATURDAY, shift_date, week_start
from fareloom.operators.export_lines import (
    FIELD_NOISE_CHARS,
    classify_lines,
    clean_lines,
    drop_header_rows,
    get_raw_field,
    has_expected_field_count,
    is_purchase_line,
    is_valid_line,
    has_empty_purchase_list,
    parse_visits,
)
from fareloom.operators.frames import (
    conform_schema,
    rename_positional,
    select_fields,
    union_by_position,
)
from fareloom.operators.visits import (
    compute_daily_visit_totals,
    filter_has_purchase,
    get_high_water_mark,
)
from fareloom.periods import EXPORTS_AS_OF, Period
from fareloom.plans.layouts import create_table
from fareloom.plans.visit_loads import is_purchase_in_period
from fareloom.schemas import VISIT_SCHEMA
from fareloom.sources.datasets import scan_export_lines, scan_table
from fareloom.sources.tables import Layout

_SOURCE_FIELDS = (
    "visit_id",
    "visit_date",
    "traffic_source",
    "adv_engine",
    "utm_medium",
    "utm_source",
    "utm_campaign",
)
_VISIT_ID_LAYOUT = Layout(
    VISIT_SCHEMA, order_by=("visit_id",), ordered_across_files=True
)


def data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export lines with their field counts, excluding headers and blank lines."""
    lines = drop_header_rows(_load_cleaned_lines(spark, data_dir))
    return lines.select(
        "line_id", "export_date", "file_id", size("fields").alias("width")
    )


def named_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data lines that have the expected field count, as string columns named by position."""
    fields_df = _load_complete_lines(spark, data_dir).selectExpr(
        "line_id", *[f"fields[{i}]" for i in range(len(VISIT_SCHEMA))]
    )
    return rename_positional(fields_df, ["line_id", *VISIT_SCHEMA.names])


def source_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic source fields of each data line."""
    return select_fields(named_fields(spark, data_dir), _SOURCE_FIELDS)


def denoised_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names without double quotes and purchase times without backslashes, as unparsed strings."""
    return _load_complete_lines(spark, data_dir).select(
        "line_id", *[get_raw_field(name).alias(name) for name in FIELD_NOISE_CHARS]
    )


def parsed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every valid line, with or without a purchase, into a visit with sixteen typed array columns."""
    valid_lines = classify_lines(_load_cleaned_lines(spark, data_dir)).filter(
        is_valid_line()
    )
    return select_fields(
        parse_visits(valid_lines), ["line_id", "export_date", *VISIT_SCHEMA.names]
    )


def visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic source fields of each stored visit. Other columns are pruned from the scan."""
    return scan_table(spark, data_dir, "visits", _SOURCE_FIELDS)


def visits_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits conformed to the visit schema, with nulls replaced by defaults."""
    return conform_schema(scan_table(spark, data_dir, "visits"), VISIT_SCHEMA)


def buying_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with at least one purchase, which are the input to the order build."""
    return filter_has_purchase(scan_table(spark, data_dir, "visits"))


def load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark (latest purchase visit date) and the start date of the next load."""
    return get_high_water_mark(buying_visits(spark, data_dir))


def visits_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical rows per weekly load. Each Saturday's load covers the preceding seven days."""
    first_day = week_start("visit_date", SATURDAY)
    period_cols = {
        "as_of": shift_date(first_day, 7),
        "first_day": first_day,
        "last_day": shift_date(first_day, 6),
    }
    return (
        scan_table(spark, data_dir, "visits")
        .withColumns(period_cols)
        .groupBy(*period_cols)
        .agg(count("*").alias("row_count"))
    )


def pending_visits(
    spark: SparkSession, data_dir: str, as_of: date = EXPORTS_AS_OF
) -> DataFrame:
    """Dry-run the weekly load, returning the purchase visits it would append."""
    period = Period.pending(load_progress(spark, data_dir).first().last_date, as_of)
    return _load_exported_visits(spark, data_dir, is_purchase_in_period(period))


def pending_totals(
    spark: SparkSession, data_dir: str, as_of: date = EXPORTS_AS_OF
) -> DataFrame:
    """Return daily totals for the visits the weekly load would append."""
    return compute_daily_visit_totals(pending_visits(spark, data_dir, as_of))


def all_buying_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical purchase visits with those from all exports, keeping duplicates."""
    return union_by_position(
        [
            buying_visits(spark, data_dir),
            _load_exported_visits(spark, data_dir, is_purchase_line()),
        ]
    )


def appended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical and then exported purchase visits to a new table, and read it back."""
    table = create_table(spark, "visits", Layout(VISIT_SCHEMA, order_by=("visit_id",)))
    table.append(buying_visits(spark, data_dir))
    table.append(_load_exported_visits(spark, data_dir, is_purchase_line()))
    return table.read()


def clustered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return purchase visits clustered by `visit_id`, so a point lookup reads a single file."""
    table = create_table(spark, "visits", _VISIT_ID_LAYOUT)
    table.replace(buying_visits(spark, data_dir))
    return table.read()


def _load_cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(scan_export_lines(spark, data_dir))


def _load_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_header_rows(_load_cleaned_lines(spark, data_dir)).filter(
        has_expected_field_count()
    )


def _load_exported_visits(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    purchase_lines = classify_lines(
        _load_cleaned_lines(spark, data_dir).filter(~has_empty_purchase_list())
    ).filter(predicate)
    return select_fields(parse_visits(purchase_lines), VISIT_SCHEMA.names)
