"""Parse mailing report rows and enrich them with the UTM tags used in their links.

The lookups are joined without a hint: Spark broadcasts them automatically once it determines that they are small.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from fareloom.functions.dates import (
    format_start_date,
    parse_report_date,
    parse_report_time,
)
from fareloom.functions.numbers import round_counts, sums
from fareloom.functions.text import fill_null_strings, null_to_empty, strip_literal
from fareloom.operators.frames import conform_schema, filter_date_range
from fareloom.operators.report_records import VARIANT_COLUMN
from fareloom.periods import Period
from fareloom.schemas import COUNTERS, MAILING_SCHEMA, TEXT

# UTM tags for transactional booking emails.
TRANSACTIONAL_TAGS = {"utm_source": "email", "utm_medium": "booking"}


class MailingLookups(NamedTuple):
    """`campaign_map` maps each unique `mailing_name` to a `utm_campaign`; `transactional` lists mailing names."""

    campaign_map: DataFrame
    transactional: DataFrame


def lookup_campaign(df: DataFrame, campaign_map_df: DataFrame) -> DataFrame:
    """Add `utm_campaign` by exact match on `mailing_name`, or '' if unmatched."""
    tagged_df = df.join(
        campaign_map_df.select("mailing_name", "utm_campaign"), "mailing_name", "left"
    )
    return tagged_df.fillna({"utm_campaign": ""})


def tag_transactional(df: DataFrame, transactional_df: DataFrame) -> DataFrame:
    """Add `utm_source` and `utm_medium`, set to the booking tags for transactional emails and '' otherwise."""
    tag_cols = [lit(tag).alias(name) for name, tag in TRANSACTIONAL_TAGS.items()]
    tagged_df = df.join(
        transactional_df.select("mailing_name", *tag_cols), "mailing_name", "left"
    )
    return tagged_df.fillna("", list(TRANSACTIONAL_TAGS))


def get_campaign_tags(campaign_map_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty `utm_campaign` values in the campaign map."""
    return (
        campaign_map_df.select("utm_campaign")
        .filter(col("utm_campaign") != "")
        .distinct()
    )


def parse_valid_records(validated_df: DataFrame, period: Period) -> DataFrame:
    """Parse the records that passed validation and keep those dated within the period."""
    parsed_df = validated_df.filter(col("fault").isNull()).select(
        parse_report_date("report_date").alias("date"),
        col("report_message_name").alias("mailing_name"),
        *_parse_counters(),
        format_start_date("report_start_date").alias("start_date"),
        "channel",
        "campaign",
        "category",
        "mailing_id",
        col(VARIANT_COLUMN).alias("variant_num"),
    )
    return filter_date_range(parsed_df, "date", period)


def remove_carriage_returns(df: DataFrame) -> DataFrame:
    """Remove carriage returns from all string columns."""
    return df.withColumns(
        {f.name: strip_literal(f.name, "\r") for f in df.schema if f.dataType == TEXT}
    )


def mailing_stats(
    validated_df: DataFrame, lookups: MailingLookups, period: Period
) -> DataFrame:
    """Build the mailing table rows from validated report records."""
    tagged_df = lookup_campaign(
        parse_valid_records(validated_df, period), lookups.campaign_map
    )
    return conform_schema(
        remove_carriage_returns(tag_transactional(tagged_df, lookups.transactional)),
        MAILING_SCHEMA,
    )


def compute_daily_mailing_totals(mailings_df: DataFrame) -> DataFrame:
    """Compute daily control totals for verifying the mailing table after a refresh."""
    return mailings_df.groupBy("date").agg(
        count("*").alias("row_count"),
        count_if(col("utm_campaign") != "").alias("tagged_rows"),
        count_if(col("utm_medium") == TRANSACTIONAL_TAGS["utm_medium"]).alias(
            "transactional_rows"
        ),
        *sums("send", "opened"),
    )


def parse_report(report_df: DataFrame) -> DataFrame:
    """Parse a raw report into typed columns for analysis, keeping every row.

    Unparseable dates and start times become null, and unparseable counters become 0. String columns other than
    `mailing_name` are never null.
    """
    return report_df.select(
        parse_report_date("report_date").alias("report_date"),
        parse_report_time("report_start_date").alias("started_at"),
        col("report_message_name").alias("mailing_name"),
        *fill_null_strings("channel", "category", "mailing_id"),
        null_to_empty(VARIANT_COLUMN).alias("variant_num"),
        *_parse_counters(),
    )


def parse_keyed_report_rows(report_df: DataFrame) -> DataFrame:
    """Parse a raw report and keep the rows that have both a valid date and a mailing id."""
    return parse_report(report_df).filter(
        col("report_date").isNotNull() & (col("mailing_id") != "")
    )


def parse_report_with_campaigns(
    report_df: DataFrame, campaign_map_df: DataFrame
) -> DataFrame:
    """Parse a raw report, keep the rows with a valid date and add `utm_campaign`, or '' if unmatched."""
    return lookup_campaign(
        parse_report(report_df).filter(col("report_date").isNotNull()), campaign_map_df
    )


def aggregate_daily_campaign_counters(
    report_df: DataFrame, campaign_map_df: DataFrame
) -> DataFrame:
    """Sum the counters by `utm_campaign` and `report_date`."""
    tagged_df = parse_report_with_campaigns(report_df, campaign_map_df).filter(
        col("utm_campaign") != ""
    )
    return tagged_df.groupBy("utm_campaign", "report_date").agg(*sums(*COUNTERS))


def _parse_counters() -> list[Column]:
    return [
        round_counts(col(source_col)).alias(name)
        for name, source_col in COUNTERS.items()
    ]
