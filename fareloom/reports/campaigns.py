"""Campaign reports that join mailings to site visits and orders on the UTM campaign tag.

Each side is aggregated before the join, so multiple mailings with the same tag never duplicate its orders.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from fareloom.functions.numbers import safe_divide, sums
from fareloom.operators.frames import filter_date_range
from fareloom.operators.mailings import (
    TRANSACTIONAL_TAGS,
    aggregate_daily_campaign_counters,
    get_campaign_tags,
    mailing_stats,
)
from fareloom.operators.orders import build_orders
from fareloom.operators.report_records import validate_records, split_records
from fareloom.operators.visits import has_purchase, deduplicate_visits
from fareloom.periods import VISIT_HISTORY, Period
from fareloom.schemas import COUNTERS, TICKET
from fareloom.sources.datasets import scan_lookups, scan_report, scan_table
from fareloom.workspace import checkpoint

EMAIL_SOURCE = "email"


def compute_campaign_performance(
    mailings: DataFrame, orders: DataFrame, campaign_map: DataFrame, period: Period
) -> DataFrame:
    """Aggregate mailing counters, orders and revenue over the period for each tag in the campaign map."""
    is_transactional = col("utm_medium") == TRANSACTIONAL_TAGS["utm_medium"]
    mailing_totals = (
        filter_date_range(mailings, "date", period)
        .groupBy("utm_campaign")
        .agg(bool_or(is_transactional).alias("transactional"), *sums(*COUNTERS))
    )
    order_totals = (
        filter_date_range(orders, "purchaseDate", period)
        .groupBy(col("UTMCampaign").alias("utm_campaign"))
        .agg(
            count("*").alias("order_count"),
            F.sum(TICKET).alias("tickets"),
            F.sum("Revenue").alias("revenue"),
        )
    )
    results = (
        get_campaign_tags(campaign_map)
        .join(mailing_totals, "utm_campaign", "left")
        .join(order_totals, "utm_campaign", "left")
    )
    conversion_metrics = {
        "orders_per_click": safe_divide("order_count", "clicked"),
        "revenue_per_delivered": safe_divide("revenue", "delivered"),
    }
    return results.fillna(0).fillna(False).withColumns(conversion_metrics)


def compute_daily_response(
    report: DataFrame, visits: DataFrame, campaign_map: DataFrame
) -> DataFrame:
    """Compute daily sends, clicks, visits and converting visits per campaign, with running totals."""
    join_keys = ["utm_campaign", "activity_date"]
    daily_counters = aggregate_daily_campaign_counters(
        report, campaign_map
    ).withColumnRenamed("report_date", "activity_date")
    campaign_visits = visits.join(
        get_campaign_tags(campaign_map), "utm_campaign", "left_semi"
    )
    daily_visits = (
        deduplicate_visits(
            campaign_visits,
            "utm_campaign",
            "visit_date",
            has_purchase().alias("bought"),
        )
        .groupBy("utm_campaign", col("visit_date").alias("activity_date"))
        .agg(count("*").alias("visit_count"), count_if("bought").alias("buying_visits"))
    )
    cumulative_window = Window.partitionBy("utm_campaign").orderBy("activity_date")
    running_totals = {
        "clicked_to_date": F.sum("clicked").over(cumulative_window),
        "visits_to_date": F.sum("visit_count").over(cumulative_window),
    }
    return (
        daily_counters.select(*join_keys, "send", "clicked")
        .join(daily_visits, join_keys, "full")
        .fillna(0)
        .withColumns(running_totals)
    )


def match_orders_to_latest_send(
    orders: DataFrame, report: DataFrame, campaign_map: DataFrame
) -> DataFrame:
    """As-of join each campaign order to the campaign's latest send on or before the purchase date.

    The latest send is looked up once per campaign and day rather than once per order.
    """
    join_keys = ["utm_campaign", "purchase_date"]
    order_details = orders.selectExpr(
        "purchase_id",
        "UTMCampaign AS utm_campaign",
        "purchaseDate AS purchase_date",
        "Revenue AS revenue",
    )
    campaign_orders = checkpoint(
        order_details.join(get_campaign_tags(campaign_map), "utm_campaign", "left_semi")
    )
    send_days = aggregate_daily_campaign_counters(report, campaign_map).filter(
        "send > 0"
    )
    sends = send_days.selectExpr(
        "utm_campaign",
        "report_date AS purchase_date",
        "struct(report_date AS send_date, send) AS sending",
    )
    cumulative_window = Window.partitionBy("utm_campaign").orderBy("purchase_date")
    latest_sends = (
        sends.unionByName(
            campaign_orders.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .withColumn("latest", F.max("sending").over(cumulative_window))
        .filter(col("sending").isNull())
    )
    return campaign_orders.join(latest_sends, join_keys).select(
        *order_details.columns,
        "latest.*",
        datediff("purchase_date", "latest.send_date").alias("days_since_send")
    )


def compute_response_by_frequency(
    recipients: DataFrame,
    visits: DataFrame,
    lookback_days: int = 28,
    response_days: int = 7,
) -> DataFrame:
    """Compute email response rates by the client's email count in the lookback window (`prior_letters`).

    A response is an email-sourced visit within `response_days` days, including the send date.
    """
    emails = (
        recipients.dropna()
        .filter(~col("held_out"))
        .select("client_id", "send_date", "mailing_id")
        .distinct()
    )
    email_visits = visits.filter(col("utm_source") == EMAIL_SOURCE)
    events = emails.selectExpr(
        "client_id", "send_date AS day", "1 AS letters", "boolean(NULL) AS bought"
    ).union(email_visits.select("client_id", "visit_date", lit(0), has_purchase()))
    # Pre-aggregate to one row per client and day to limit skew. `bought` is null on days with no email visit.
    client_days = events.groupBy("client_id", "day").agg(
        *sums("letters"), F.max("bought").alias("bought")
    )
    client_window = Window.partitionBy("client_id").orderBy(unix_date("day"))
    rolling_metrics = {
        "prior_letters": zeroifnull(
            F.sum("letters").over(client_window.rangeBetween(-lookback_days, -1))
        ),
        "bought": F.max("bought").over(
            client_window.rangeBetween(0, response_days - 1)
        ),
    }

    def count_emails_if(condition: Column) -> Column:
        return F.sum(when(condition, col("letters")).otherwise(0))

    rates = {
        "visit_rate": safe_divide("visited_letters", "letter_count"),
        "buy_rate": safe_divide("bought_letters", "letter_count"),
    }
    return (
        client_days.withColumns(rolling_metrics)
        .filter("letters > 0")
        .groupBy("prior_letters")
        .agg(
            F.sum("letters").alias("letter_count"),
            count_distinct("client_id").alias("client_count"),
            count_emails_if(isnotnull("bought")).alias("visited_letters"),
            count_emails_if(col("bought")).alias("bought_letters"),
        )
        .withColumns(rates)
    )


def campaign_performance(
    spark: SparkSession, data_dir: str, period: Period = VISIT_HISTORY
) -> DataFrame:
    """Report mailing and sales totals per campaign from the raw report files and visits."""
    lookups = scan_lookups(spark, data_dir)
    records = validate_records(
        split_records(scan_table(spark, data_dir, "report_files"))
    )
    orders = build_orders(scan_table(spark, data_dir, "visits"))
    return compute_campaign_performance(
        mailing_stats(records, lookups, period), orders, lookups.campaign_map, period
    )


def campaign_daily_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily clicks reported by the email provider with site visits."""
    visits = scan_table(spark, data_dir, "visits")
    campaign_map = scan_table(spark, data_dir, "campaign_map")
    return compute_daily_response(scan_report(spark, data_dir), visits, campaign_map)


def order_last_mailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the conversion lag between each order and its campaign's latest send."""
    report = scan_report(spark, data_dir)
    campaign_map = scan_table(spark, data_dir, "campaign_map")
    return match_orders_to_latest_send(
        build_orders(scan_table(spark, data_dir, "visits")), report, campaign_map
    )


def mailing_pressure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report response rates by email count over the previous four weeks, to help set a frequency cap."""
    return compute_response_by_frequency(
        *[
            scan_table(spark, data_dir, name)
            for name in ("mailing_recipients", "visits")
        ]
    )
