"""Steps that transform a raw mailing report into the mailing table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareloom.functions.dates import format_start_date, parse_report_date
from fareloom.functions.numbers import round_counts
from fareloom.operators.frames import drop_columns, filter_date_range, sort_by_date
from fareloom.operators.mailings import (
    compute_daily_mailing_totals,
    lookup_campaign,
    mailing_stats,
    parse_report,
    tag_transactional,
)
from fareloom.operators.report_records import (
    SENDER_COLUMNS,
    validate_records,
    split_records,
)
from fareloom.periods import EXPORTS_AS_OF, HISTORY_AS_OF
from fareloom.plans.layouts import MAILING_TABLE, create_table
from fareloom.plans.mailing_loads import mailing_period, mailings_of_report
from fareloom.schemas import COUNTERS, MAILING_SCHEMA
from fareloom.sources.bulk_files import read_tsv, write_tsv
from fareloom.sources.datasets import scan_lookups, scan_report, scan_table
from fareloom.workspace import new_scratch_path


def trimmed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the 22 sender-specific metric and label columns from the report."""
    return drop_columns(scan_table(spark, data_dir, "mailing_report"), SENDER_COLUMNS)


def report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's raw and parsed date. Invalid dates parse to null."""
    parsed_date = parse_report_date("report_date").alias("date")
    return scan_report(spark, data_dir).select("mailing_id", "report_date", parsed_date)


def report_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's start date, both raw and formatted for the mailing table."""
    start_date = format_start_date("report_start_date").alias("start_date")
    return scan_report(spark, data_dir).select(
        "mailing_id", "report_start_date", start_date
    )


def rounded_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the report counters and return their raw and rounded integer values."""
    counters = scan_report(spark, data_dir).unpivot(
        "mailing_id", list(COUNTERS.values()), "counter", "written"
    )
    return counters.withColumn("rounded", round_counts(col("written")))


def rows_in_period(
    spark: SparkSession, data_dir: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Return report rows dated from the start of the history through the day before `as_of`."""
    return filter_date_range(
        _load_report_rows(spark, data_dir), "report_date", mailing_period(as_of)
    )


def rows_with_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTM campaign to each report row, looked up by mailing name."""
    return lookup_campaign(
        _load_report_rows(spark, data_dir), scan_table(spark, data_dir, "campaign_map")
    )


def rows_with_service_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows with UTM source and medium set for transactional mailings."""
    return tag_transactional(
        _load_report_rows(spark, data_dir),
        scan_table(spark, data_dir, "transactional_mailings"),
    )


def rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the report rows by date, with nulls last."""
    return sort_by_date(_load_report_rows(spark, data_dir), "report_date")


def latest_mailings(
    spark: SparkSession, data_dir: str, as_of: date = EXPORTS_AS_OF
) -> DataFrame:
    """Dry-run the nightly job: build the mailing table from the report files without writing it."""
    records = validate_records(
        split_records(scan_table(spark, data_dir, "report_files"))
    )
    return mailing_stats(records, scan_lookups(spark, data_dir), mailing_period(as_of))


def replaced_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the older report into a mailing table, overwrite it with the latest report and return daily totals."""
    table = create_table(spark, "mailings", MAILING_TABLE)
    table.replace(
        mailings_of_report(
            scan_report(spark, data_dir), scan_lookups(spark, data_dir), HISTORY_AS_OF
        )
    )
    table.replace(latest_mailings(spark, data_dir))
    return compute_daily_mailing_totals(table.read())


def exported_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the latest mailing table through bulk-load TSV files."""
    output_dir = new_scratch_path(spark, "mailings-tsv")
    write_tsv(latest_mailings(spark, data_dir), output_dir)
    return read_tsv(spark, output_dir, MAILING_SCHEMA)


def _load_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_report(scan_report(spark, data_dir)).select(
        "mailing_name", "report_date", "mailing_id", "send"
    )
