"""Audits for invalid mailing reports, and for mailings and visits that map to no campaign tag."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    length,
    levenshtein,
    lit,
    lower,
    nullif,
    sequence,
    size,
    struct,
    trim,
    when,
)

from fareloom.functions.dates import parse_report_date, parse_report_time
from fareloom.functions.numbers import is_decimal, sums
from fareloom.functions.text import fill_null_strings, null_to_empty, plain_form
from fareloom.operators.mailings import get_campaign_tags, parse_report
from fareloom.operators.report_records import (
    VARIANT_COLUMN,
    validate_records,
    has_invalid_counter,
    has_invalid_date,
    has_invalid_start_time,
    split_records,
)
from fareloom.operators.visits import has_purchase, deduplicate_visits
from fareloom.schemas import COUNTERS, DATE
from fareloom.sources.datasets import scan_report, scan_table


def summarize_file_issues(files: DataFrame) -> DataFrame:
    """Return the header validity, invalid record counts and date range of each report file."""
    is_record = col("record_no") > 0
    has_bad_value = col("fault").isin("bad_date", "bad_start", "bad_counter")
    valid_record_date = when(col("fault").isNull(), parse_report_date("report_date"))
    return (
        validate_records(split_records(files))
        .groupBy("file_id", "header_ok", "header_width")
        .agg(
            count_if(is_record).alias("record_count"),
            count_if(is_record & (size("fields") != col("header_width"))).alias(
                "wrong_width"
            ),
            when(col("header_ok"), count_if(has_bad_value)).alias("bad_values"),
            F.min(valid_record_date).alias("first_date"),
            F.max(valid_record_date).alias("last_date"),
        )
    )


def count_row_issues(report: DataFrame) -> DataFrame:
    """Count report rows per mailing and `issue`. A row can have multiple issues."""
    start_date = parse_report_time("report_start_date").cast(DATE)
    issues = {
        "bad_date": has_invalid_date(),
        "bad_start": has_invalid_start_time(),
        "before_start": parse_report_date("report_date") < start_date,
        "bad_counter": has_invalid_counter(),
        "fractional_counter": _any_counter_matches(r"\.0*[1-9]"),
        "negative_counter": _any_counter_matches("^-.*[1-9]"),
        "over_delivered": _counter_as_decimal("delivered")
        > _counter_as_decimal("sent"),
        "no_name": null_to_empty("report_message_name") == "",
    }
    per_key = report.groupBy(
        *fill_null_strings("mailing_id", "report_date", VARIANT_COLUMN)
    ).agg(
        *[count_if(condition).alias(issue) for issue, condition in issues.items()],
        nullif(count("*"), lit(1)).alias("repeated_key"),
    )
    issue_names = [*issues, "repeated_key"]
    per_mailing = per_key.groupBy("mailing_id").agg(*sums(*issue_names))
    return per_mailing.unpivot("mailing_id", issue_names, "issue", "row_count").filter(
        "row_count > 0"
    )


def find_unmapped_names(report: DataFrame, campaign_map: DataFrame) -> DataFrame:
    """Find unmapped mailing names and suggest a map entry that differs only in case, whitespace or Unicode form."""
    unmapped = (
        parse_report(report)
        .groupBy(*fill_null_strings("mailing_name"))
        .agg(count("*").alias("row_count"), *sums("send"))
        .join(campaign_map, "mailing_name", "left_anti")
    )
    suggestion = struct(
        col("mailing_name").alias("suggested_name"),
        col("utm_campaign").alias("suggested_tag"),
    )
    normalized_name = plain_form("mailing_name")
    lookup = (
        campaign_map.withColumn("plain", normalized_name)
        .groupBy("plain")
        .agg(F.min(suggestion).alias("entry"))
    )
    return (
        unmapped.withColumn("plain", normalized_name)
        .join(lookup, "plain", "left")
        .select(*unmapped.columns, "entry.*")
    )


def find_misspelled_tags(
    visits: DataFrame, campaign_map: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Find unmapped campaign tags on visits that are within `max_distance` edits of a mapped tag."""
    tags = get_campaign_tags(campaign_map)
    unmatched_visits = visits.filter(col("utm_campaign") != "").join(
        tags, "utm_campaign", "left_anti"
    )
    normalized_tag = lower(trim("utm_campaign"))
    unmatched_tags = (
        deduplicate_visits(
            unmatched_visits, "utm_campaign", has_purchase().alias("bought")
        )
        .groupBy("utm_campaign")
        .agg(count("*").alias("visit_count"), count_if("bought").alias("buying_visits"))
        .withColumns({"spelling": normalized_tag, "length": length(normalized_tag)})
    )
    # Each edit changes the length by at most one, so use length as a blocking key to limit comparisons.
    lengths = sequence(
        length(normalized_tag) - max_distance, length(normalized_tag) + max_distance
    )
    candidates = tags.select(
        col("utm_campaign").alias("nearest_tag"),
        normalized_tag.alias("meant"),
        explode(lengths).alias("length"),
    )
    return (
        unmatched_tags.join(candidates, "length")
        .withColumn("distance", levenshtein("spelling", "meant", max_distance))
        .filter("distance >= 0")
        .groupBy("utm_campaign", "visit_count", "buying_visits")
        .agg(F.min(struct("distance", "nearest_tag")).alias("best"))
        .select(
            "utm_campaign",
            "best.nearest_tag",
            "best.distance",
            "visit_count",
            "buying_visits",
        )
    )


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the downloaded report files before they overwrite the mailing table."""
    return summarize_file_issues(scan_table(spark, data_dir, "report_files"))


def mailing_report_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed or inconsistent report rows for each mailing."""
    return count_row_issues(scan_report(spark, data_dir))


def unmapped_mailings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mailings with no campaign tag, along with their volume and a suggested campaign map entry."""
    return find_unmapped_names(
        scan_report(spark, data_dir), scan_table(spark, data_dir, "campaign_map")
    )


def campaign_tag_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits left unattributed by a typo or homoglyph in their campaign tag."""
    return find_misspelled_tags(
        scan_table(spark, data_dir, "visits"),
        scan_table(spark, data_dir, "campaign_map"),
    )


def _any_counter_matches(pattern: str) -> Column:
    return reduce(
        operator.or_,
        [col(name).rlike(pattern) & is_decimal(name) for name in COUNTERS.values()],
    )


def _counter_as_decimal(name: str) -> Column:
    return when(is_decimal(name), col(name).try_cast("decimal(38,25)"))
