"""Sales reports on the order table. The query entry points build that table from visits on demand."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    grouping_id,
    inline,
    lag,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from fareloom.functions.bookings import ONE_WAY, ROUND_TRIP
from fareloom.functions.dates import month_of, shift_date
from fareloom.functions.numbers import safe_divide, sums
from fareloom.operators.frames import filter_date_range
from fareloom.operators.hot_keys import SALT, scan_groups, value_after, with_salt
from fareloom.operators.orders import build_orders
from fareloom.periods import VISIT_HISTORY, Period
from fareloom.schemas import ALL, EXTRAS, TICKET
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

# SQL expressions summed over each booking's follow-up payments (all but the first).
_FOLLOWUP_TOTALS = {
    "followup_count": "1",
    "followup_revenue": "Revenue",
    "followup_extras": " + ".join(EXTRAS),
    "email_followups": "int(UTMSource = 'email')",
}


def rollup_revenue_by_traffic(orders: DataFrame) -> DataFrame:
    """Roll up orders, buyers and revenue by month, source, UTM source and campaign, with subtotals per `depth`."""
    dimensions = {
        "purchase_month": month_of("purchaseDate"),
        "traffic_source": col("TrafficSource"),
        "utm_source": col("UTMSource"),
        "utm_campaign": col("UTMCampaign"),
    }
    totals = (
        orders.withColumns(dimensions)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("order_count"),
            count_distinct("clientID").alias("client_count"),
            F.sum(TICKET).alias("tickets"),
            F.sum("Revenue").alias("revenue"),
        )
    )
    avg_order_value = safe_divide("revenue", "order_count").alias("average_order")
    metrics = ["order_count", "client_count", "tickets", "revenue", avg_order_value]
    return totals.fillna(ALL, list(dimensions)).select("depth", *dimensions, *metrics)


def compute_revenue_trend(orders: DataFrame, period: Period) -> DataFrame:
    """Compute sales per traffic source for every day of the period, with 7-day totals and weekly order growth."""
    keys = ["traffic_source", "purchase_date"]
    buyer_days = (
        filter_date_range(orders, "purchaseDate", period)
        .groupBy(
            col("TrafficSource").alias("traffic_source"), "purchaseDate", "clientID"
        )
        .agg(count("*").alias("orders"), F.sum("Revenue").alias("paid"))
    )
    # Distinct counts are not additive across days, so explode each buyer-day into its seven rolling windows.
    window_end_dates = sequence("purchaseDate", shift_date("purchaseDate", 6))
    is_same_day = col("purchaseDate") == col("purchase_date")
    daily_metrics = checkpoint(
        buyer_days.withColumn("purchase_date", explode(window_end_dates))
        .groupBy(*keys)
        .agg(
            F.sum(when(is_same_day, col("orders"))).alias("order_count"),
            F.sum(when(is_same_day, col("paid"))).alias("revenue"),
            F.sum("orders").alias("orders_7d"),
            F.sum("paid").alias("revenue_7d"),
            count_distinct("clientID").alias("clients_7d"),
        )
    )
    period_dates = explode(sequence(lit(period.first), lit(period.last)))
    date_spine = (
        daily_metrics.select("traffic_source")
        .distinct()
        .withColumn("purchase_date", period_dates)
    )
    previous_week_orders = lag("orders_7d", 7).over(
        Window.partitionBy("traffic_source").orderBy("purchase_date")
    )
    trend = date_spine.join(daily_metrics, keys, "left").fillna(0)
    return trend.withColumn(
        "order_growth", safe_divide("orders_7d", previous_week_orders) - 1
    )


def get_top_routes(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top routes by order count, with their round-trip share and share of monthly orders."""
    routes = checkpoint(
        orders.filter("departure != '' AND arrival != ''")
        .groupBy(
            month_of("purchaseDate").alias("purchase_month"), "departure", "arrival"
        )
        .agg(
            count("*").alias("order_count"),
            F.sum(TICKET).alias("tickets"),
            F.sum("Revenue").alias("revenue"),
            count_if(col("type") == ROUND_TRIP).alias("round_trips"),
        )
    )
    monthly_totals = routes.groupBy("purchase_month").agg(
        F.sum("order_count").alias("month_orders")
    )
    rank_window = Window.partitionBy("purchase_month").orderBy(
        desc("order_count"), "departure", "arrival"
    )
    top_routes = routes.withColumn("route_rank", row_number().over(rank_window)).filter(
        col("route_rank") <= limit
    )
    return top_routes.join(monthly_totals, "purchase_month").select(
        "purchase_month",
        "route_rank",
        "departure",
        "arrival",
        "order_count",
        "tickets",
        "revenue",
        safe_divide("round_trips", "order_count").alias("round_trip_share"),
        safe_divide("order_count", "month_orders").alias("month_share"),
    )


def compute_attach_rates(orders: DataFrame) -> DataFrame:
    """Compute each extra's attach rate on ticket orders, by fare and trip type."""
    extra_aggregates = [
        F.expr(
            f"struct('{name}' AS extra, count_if({name} > 0) AS orders_with_extra, sum({name}) AS item_count)"
        )
        for name in EXTRAS
    ]
    fare_totals = (
        orders.filter(col(TICKET) > 0)
        .groupBy("tariff", col("type").alias("trip_type"))
        .agg(
            count("*").alias("order_count"),
            *sums(TICKET),
            array(*extra_aggregates).alias("extras"),
        )
    )
    return fare_totals.select("*", inline("extras")).select(
        "tariff",
        "trip_type",
        "extra",
        "order_count",
        "orders_with_extra",
        "item_count",
        safe_divide("orders_with_extra", "order_count").alias("attach_rate"),
        safe_divide("item_count", TICKET).alias("items_per_ticket"),
    )


def aggregate_followup_payments(orders: DataFrame) -> DataFrame:
    """Return one row per booking (PNR and surname) with its first payment and follow-up totals.

    A placeholder PNR can have any number of payments, so a two-stage salted aggregation handles the skew.
    Each partial aggregate tracks its earliest payment separately, and the same reduction then merges them.
    """
    metric_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in _FOLLOWUP_TOTALS.items()
    )
    payments = with_salt(orders, "purchase_id").selectExpr(
        "PNR AS pnr",
        "LastName AS last_name",
        SALT,
        f"struct(purchaseDate, purchaseTime, purchase_id, Revenue, {metric_fields}) AS first",
        "date(NULL) AS second_date",
        *[f"0 AS {name}" for name in _FOLLOWUP_TOTALS],
    )
    bookings = _merge_booking_aggregates(
        _merge_booking_aggregates(payments, "pnr", "last_name", SALT),
        "pnr",
        "last_name",
    )
    return bookings.selectExpr(
        "pnr",
        "last_name",
        "first.purchaseDate AS first_date",
        "first.Revenue AS first_revenue",
        *_FOLLOWUP_TOTALS,
        "datediff(second_date, first.purchaseDate) AS days_to_followup",
    )


def match_one_way_pairs(orders: DataFrame, within_days: int = 30) -> DataFrame:
    """Match each one-way order to the traveller's next one-way order on the reverse route within `within_days`.

    Each order produces two rows: a candidate keyed by its route and a lookup keyed by the reverse route.
    Each lookup then takes the next candidate in time order, which avoids a self-join.
    """
    stacked_routes = F.expr(
        "stack(2, departure, arrival, false, arrival, departure, true) AS (origin, destination, is_request)"
    )
    stacked_orders = orders.filter(
        (col("type") == ONE_WAY) & (col("departure") != "") & (col("arrival") != "")
    ).select(
        "purchase_id",
        "clientID",
        "LastName",
        "purchaseDate",
        "purchaseTime",
        "Revenue",
        stacked_routes,
    )
    return_candidate = when(
        ~col("is_request"), struct("purchase_id", "purchaseDate", "Revenue")
    )
    # Candidates sort before lookups (`is_request`) in the same second, so only strictly later orders match.
    matched = scan_groups(
        stacked_orders,
        keys=["clientID", "LastName", "origin", "destination"],
        order=["purchaseDate", "purchaseTime", "is_request", "purchase_id"],
        back=value_after(return_candidate),
    )
    days_between = datediff("back.purchaseDate", "purchaseDate")
    return matched.filter(col("is_request") & (days_between <= within_days)).select(
        "purchase_id",
        col("back.purchase_id").alias("return_purchase_id"),
        col("clientID").alias("client_id"),
        col("destination").alias("departure"),
        col("origin").alias("arrival"),
        days_between.alias("days_between"),
        (col("Revenue") + col("back.Revenue")).alias("revenue"),
    )


def traffic_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by traffic source, from the grand total down to individual campaigns."""
    return rollup_revenue_by_traffic(_load_orders(spark, data_dir))


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = VISIT_HISTORY
) -> DataFrame:
    """Report daily and week-over-week sales trends per traffic source."""
    return compute_revenue_trend(_load_orders(spark, data_dir), period)


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each month's top ten routes by order count."""
    return get_top_routes(_load_orders(spark, data_dir))


def extras_attach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attach rates of extras by fare."""
    return compute_attach_rates(_load_orders(spark, data_dir))


def booking_followup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each booking's revenue after its first payment."""
    return aggregate_followup_payments(_load_orders(spark, data_dir))


def split_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report round trips bought as two one-way orders, which the trip type does not capture across visits."""
    return match_one_way_pairs(_load_orders(spark, data_dir))


def _merge_booking_aggregates(partial_aggregates: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates, keeping the earliest `first` payment and adding the rest to follow-up totals."""
    is_followup = row_number().over(Window.partitionBy(*keys).orderBy("first")) > 1
    return (
        partial_aggregates.withColumn("later", when(is_followup, col("first")))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.min(least("later.purchaseDate", "second_date")).alias("second_date"),
            *[
                F.sum(col(name) + zeroifnull(f"later.{name}")).alias(name)
                for name in _FOLLOWUP_TOTALS
            ],
        )
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_orders(scan_table(spark, data_dir, "visits"))
