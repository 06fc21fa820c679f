"""Mailing performance metrics computed from the raw report. Report rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    hour,
    lit,
    nullif,
    sqrt,
    unix_date,
    weekday,
    zeroifnull,
)

from fareloom.functions.numbers import safe_divide, sums
from fareloom.operators.hot_keys import SALT, scan_groups, sum_after, with_salt
from fareloom.operators.mailings import parse_keyed_report_rows, parse_report
from fareloom.schemas import COUNTERS, DATE
from fareloom.sources.datasets import scan_report, scan_table
from fareloom.workspace import checkpoint

CONTROL_VARIANT = "1"
# Critical z-score for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96


def compute_lifetime_rates(report: DataFrame) -> DataFrame:
    """Compute lifetime totals and rates per mailing and channel, ranked by click rate within the channel."""
    rates = {
        "delivery_rate": safe_divide("delivered", "send"),
        "open_rate": safe_divide("opened", "delivered"),
        "click_rate": safe_divide("clicked", "delivered"),
        "unsubscribe_rate": safe_divide("unsubscribed", "delivered"),
        "click_to_open": safe_divide("clicked", "opened"),
    }
    mailings = checkpoint(
        parse_keyed_report_rows(report)
        .groupBy("mailing_id", "channel")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            *sums(*COUNTERS),
        )
        .withColumns(rates)
    )
    # Rank from a salted histogram to handle skew: one channel has most mailings, and many tie at a rate of 0.
    salted = with_salt(mailings, "mailing_id")
    bucket_keys = ["channel", "click_rate", SALT]
    histogram = (
        salted.filter(col("click_rate").isNotNull()).groupBy(*bucket_keys).count()
    )
    cumulative_counts = scan_groups(
        histogram, ["channel"], ["click_rate", SALT], ahead=sum_after(col("count"))
    )
    rank = 1 + F.min("ahead").over(Window.partitionBy("channel", "click_rate"))
    ranks = cumulative_counts.select(*bucket_keys, rank.alias("click_rank"))
    return salted.join(ranks, bucket_keys, "left").select(
        *mailings.columns, "click_rank"
    )


def compute_response_curve(report: DataFrame) -> DataFrame:
    """Aggregate opens and clicks by category and days since the mailing started, with cumulative shares."""
    totals_by_age = (
        parse_report(report)
        .withColumn("age_days", datediff("report_date", col("started_at").cast(DATE)))
        .filter("age_days >= 0")
        .groupBy("category", "age_days")
        .agg(_mailing_count(), *sums("opened", "clicked"))
    )
    category_window = Window.partitionBy("category")
    cumulative_shares = {
        f"{name}_share": safe_divide(
            F.sum(name).over(category_window.orderBy("age_days")),
            F.sum(name).over(category_window),
        )
        for name in ("opened", "clicked")
    }
    return totals_by_age.withColumns(cumulative_shares)


def compute_rates_by_start_time(
    report: DataFrame, transactional: DataFrame
) -> DataFrame:
    """Compute open and click rates by channel, start weekday and hour, excluding transactional mailings."""
    time_slots = (
        parse_report(report)
        .filter(col("started_at").isNotNull())
        .join(transactional, "mailing_name", "left_anti")
        .groupBy(
            "channel",
            (weekday(col("started_at").cast(DATE)) + 1).alias("start_weekday"),
            hour("started_at").alias("start_hour"),
        )
        .agg(_mailing_count(), *sums("delivered", "opened", "clicked"))
    )
    channel_window = Window.partitionBy("channel")
    open_rate = safe_divide("opened", "delivered")
    channel_open_rate = safe_divide(
        F.sum("opened").over(channel_window), F.sum("delivered").over(channel_window)
    )
    rates = {
        "open_rate": open_rate,
        "click_rate": safe_divide("clicked", "delivered"),
        "open_lift": safe_divide(open_rate, channel_open_rate),
    }
    return time_slots.withColumns(rates).drop("opened", "clicked")


def run_variant_z_tests(report: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each variant's click rate against its mailing's control."""
    variants = checkpoint(
        parse_report(report)
        .filter("mailing_id != '' AND variant_num != ''")
        .groupBy("mailing_id", "variant_num")
        .agg(*sums("delivered", "clicked"))
        .filter("delivered > 0 AND clicked BETWEEN 0 AND delivered")
    )
    is_control = col("variant_num") == CONTROL_VARIANT
    controls = variants.filter(is_control).selectExpr(
        "mailing_id", "delivered AS control_delivered", "clicked AS control_clicked"
    )
    delivered = col("delivered")
    control_delivered = col("control_delivered")
    click_rate = col("clicked") / delivered
    control_rate = col("control_clicked") / control_delivered
    pooled_rate = (col("clicked") + col("control_clicked")) / (
        delivered + control_delivered
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / delivered + 1 / control_delivered)
    )
    z_score = safe_divide(click_rate - control_rate, standard_error)
    variants_with_control = variants.filter(~is_control).join(controls, "mailing_id")
    return variants_with_control.select(
        "mailing_id",
        "variant_num",
        delivered,
        control_delivered,
        click_rate.alias("click_rate"),
        control_rate.alias("control_rate"),
        z_score.alias("z_score"),
        (zeroifnull(F.abs(z_score)) > CRITICAL_Z).alias("significant"),
    )


def detect_unsubscribe_spikes(
    report: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 7,
    min_unsubscribes: int = 5,
    spike_factor: int = 3,
) -> DataFrame:
    """Find days when a mailing's unsubscribe rate exceeds `spike_factor` times its trailing baseline.

    To filter out noise, the baseline must have at least `min_baseline_days` reported days, and the day
    itself at least `min_unsubscribes` unsubscribes.
    """
    daily_totals = (
        parse_keyed_report_rows(report)
        .groupBy("mailing_id", "report_date")
        .agg(*sums("delivered", "unsubscribed"))
    )
    baseline_window = (
        Window.partitionBy("mailing_id")
        .orderBy(unix_date("report_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_with_baseline = daily_totals.withColumns(
        {
            "baseline_days": count("*").over(baseline_window),
            "baseline_delivered": F.sum("delivered").over(baseline_window),
            "baseline_lost": F.sum("unsubscribed").over(baseline_window),
        }
    )
    # Compare rates by cross-multiplying integer counts to avoid rounding errors.
    scaled_daily_rate = col("unsubscribed").cast("decimal(19,0)") * col(
        "baseline_delivered"
    )
    scaled_baseline_rate = col("baseline_lost").cast("decimal(19,0)") * col("delivered")
    return (
        daily_with_baseline.filter("delivered > 0 AND baseline_delivered > 0")
        .filter(
            (col("baseline_days") >= min_baseline_days)
            & (col("unsubscribed") >= min_unsubscribes)
        )
        .filter(scaled_daily_rate > scaled_baseline_rate * spike_factor)
        .select(
            *daily_totals.columns,
            "baseline_days",
            safe_divide("unsubscribed", "delivered").alias("unsubscribe_rate"),
            safe_divide("baseline_lost", "baseline_delivered").alias("baseline_rate"),
        )
    )


def mailing_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery, open, click and unsubscribe rates for every mailing."""
    return compute_lifetime_rates(scan_report(spark, data_dir))


def mailing_response_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how opens and clicks accumulate after a mailing starts, to show how long reports keep changing."""
    return compute_response_curve(scan_report(spark, data_dir))


def mailing_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement by weekday and hour to identify the best times to start a mailing."""
    return compute_rates_by_start_time(
        scan_report(spark, data_dir),
        scan_table(spark, data_dir, "transactional_mailings"),
    )


def mailing_variant_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the results of every A/B test."""
    return run_variant_z_tests(scan_report(spark, data_dir))


def mailing_unsubscribe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when an active mailing's unsubscribe rate spikes above its trailing four-week baseline."""
    return detect_unsubscribe_spikes(scan_report(spark, data_dir))


def _mailing_count() -> Column:
    return count_distinct(nullif("mailing_id", lit(""))).alias("mailing_count")
