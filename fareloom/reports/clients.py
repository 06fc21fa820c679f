"""Client reports: identity resolution, RFM scoring, cohort retention and mailing audiences."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    expr,
    lit,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from fareloom.functions.dates import month_of
from fareloom.functions.numbers import safe_divide, sums
from fareloom.functions.text import fill_null_strings
from fareloom.operators.components import connected_components
from fareloom.operators.hot_keys import (
    SALT,
    scan_groups,
    sum_after,
    sum_before,
    with_group_minimum,
    with_salt,
)
from fareloom.operators.purchases import explode_purchases, deduplicate_purchases
from fareloom.operators.visits import (
    PAYMENT_PAGE_GOAL,
    has_purchase,
    get_high_water_mark,
    deduplicate_visits,
)
from fareloom.periods import HISTORY_AS_OF
from fareloom.schemas import DATE
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

# Placeholder hash values for unknown users.
UNKNOWN_HASHES = ("", "0")

_MONEY_TYPE = "decimal(38,2)"


def resolve_traveller_identities(visits: DataFrame) -> DataFrame:
    """Map each client to a traveller ID: the minimum client ID connected by shared user hashes or bookings."""
    user_hash = col("counter_user_id_hash")
    hashes = visits.filter(~user_hash.isin(*UNKNOWN_HASHES)).select(
        "client_id", user_hash, lit("")
    )
    bookings = (
        explode_purchases(visits)
        .filter("pnr != '' AND last_name != ''")
        .select("client_id", "pnr", "last_name")
    )
    # Hash rows have an empty surname, so they cannot collide with booking keys.
    identifiers = checkpoint(
        hashes.union(bookings).toDF("client_id", "code", "surname").distinct()
    )
    # Linking to an identifier's minimum client ID connects all of its clients with one edge each.
    edges = with_group_minimum(
        identifiers, ["code", "surname"], "client_id", "least"
    ).select("client_id", "least")
    roots = connected_components(edges).toDF("client_id", "root")

    clients = visits.groupBy("client_id").agg(
        count_distinct("visit_id").alias("visits")
    )
    members = clients.join(roots, "client_id", "left").withColumn(
        "traveller_id", coalesce("root", "client_id")
    )
    members = checkpoint(with_salt(members, "client_id"))
    traveller_window = Window.partitionBy("traveller_id")
    traveller_totals = members.groupBy("traveller_id", SALT).agg(
        F.sum(F.count("*")).over(traveller_window).alias("client_count"),
        F.sum(F.sum("visits")).over(traveller_window).alias("visit_count"),
    )
    members_with_totals = members.join(traveller_totals, ["traveller_id", SALT])
    return members_with_totals.select(
        "client_id", "traveller_id", "client_count", "visit_count"
    )


def compute_rfm_scores(
    visits: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the fraction of buyers who rank strictly lower.

    To avoid ranking individual buyers, a small set of score thresholds is derived from a histogram of
    each metric, and every buyer is compared against those thresholds.
    """
    purchases = deduplicate_purchases(
        explode_purchases(visits), "client_id", "visit_date", "revenue"
    )
    buyers = checkpoint(
        purchases.groupBy("client_id").agg(
            datediff(lit(as_of), F.max("visit_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.sum(col("revenue").cast(_MONEY_TYPE)).alias("spend"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    metric_values = buyers.select(
        *[metric.cast(_MONEY_TYPE).alias(name) for name, metric in metrics.items()]
    )
    histogram = (
        metric_values.unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    count = col("count")
    ranked = scan_groups(
        histogram,
        ["measure"],
        ["merit"],
        worse=sum_before(count),
        better=sum_after(count),
    )
    score_expr = expr(f"1 + {num_buckets} * worse div (worse + count + better)").alias(
        "grade"
    )
    # Safe to collect: at most one row per metric and score.
    thresholds = ranked.groupBy("measure", score_expr).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in sorted(thresholds):
        scores[name] = when(metrics[name] >= threshold, score).otherwise(scores[name])
    return buyers.withColumns(scores).withColumn("spend", col("spend").cast("double"))


def compute_cohort_retention(visits: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    purchases = deduplicate_purchases(
        explode_purchases(visits), "client_id", "visit_date", "revenue"
    )
    # Pre-aggregate to one row per client and month to limit skew from high-volume buyers.
    client_months = purchases.groupBy(
        "client_id", trunc("visit_date", "month").alias("month")
    ).agg(*sums("revenue"))
    activity = checkpoint(
        client_months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_clients"), *sums("revenue"))
    )
    months = sequence("cohort", _get_last_visit_date(visits), expr("INTERVAL 1 MONTH"))
    month_spine = activity.filter("month = cohort").select(
        "cohort",
        col("active_clients").alias("cohort_size"),
        posexplode(months).alias("month_offset", "month"),
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("month_offset")
    )
    return (
        month_spine.join(activity, ["cohort", "month"], "left")
        .fillna(0)
        .select(
            month_of("cohort").alias("cohort_month"),
            "month_offset",
            "cohort_size",
            "active_clients",
            "revenue",
            safe_divide("active_clients", "cohort_size").alias("retention"),
            safe_divide(cumulative_revenue, "cohort_size").alias("value_per_client"),
        )
    )


def find_abandoned_checkouts(visits: DataFrame, grace_days: int = 3) -> DataFrame:
    """Find clients who reached the payment page but made no purchase that day or in the next `grace_days` days.

    Visits whose grace period extends past the latest visit date are excluded.
    """
    reached_payment_page = array_contains("goals_id", PAYMENT_PAGE_GOAL)
    funnel_visits = deduplicate_visits(
        visits.filter(reached_payment_page | has_purchase()),
        "client_id",
        "visit_date",
        *fill_null_strings("traffic_source"),
        has_purchase().alias("bought"),
    )
    # Pre-aggregate to one row per client and day. On a day without a purchase, all visits are checkouts.
    client_days = funnel_visits.groupBy("client_id", "visit_date").agg(
        F.count("*").alias("visits"),
        bool_or("bought").alias("bought"),
        F.max(struct("visit_id", "traffic_source")).alias("visit"),
    )
    lookahead_window = Window.partitionBy("client_id").orderBy(desc("visit_date"))
    days_to_purchase = datediff(
        F.min(when(col("bought"), col("visit_date"))).over(lookahead_window),
        "visit_date",
    )
    abandoned = (
        client_days.withColumn("wait", days_to_purchase)
        .filter(col("wait").isNull() | (col("wait") > grace_days))
        .filter(datediff(_get_last_visit_date(visits), "visit_date") >= grace_days)
    )
    clients = abandoned.groupBy("client_id").agg(
        F.sum("visits").alias("abandoned_visits"),
        F.max(struct("visit_date", "visit", "wait")).alias("last"),
    )
    return clients.select(
        "client_id",
        "abandoned_visits",
        col("last.visit.visit_id").alias("last_visit_id"),
        col("last.visit_date").alias("last_date"),
        "last.visit.traffic_source",
        col("last.wait").isNotNull().alias("bought_later"),
    )


def traveller_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve browser-level client IDs to travellers."""
    return resolve_traveller_identities(scan_table(spark, data_dir, "visits"))


def client_rfm(
    spark: SparkSession, data_dir: str, as_of: date = HISTORY_AS_OF
) -> DataFrame:
    """Report RFM scores from 1 to 5 for every buyer, for targeting mailings."""
    return compute_rfm_scores(scan_table(spark, data_dir, "visits"), as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention and cumulative revenue per buyer, by month of first purchase."""
    return compute_cohort_retention(scan_table(spark, data_dir, "visits"))


def abandoned_checkout_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the audience for abandoned-checkout reminder emails."""
    return find_abandoned_checkouts(scan_table(spark, data_dir, "visits"))


def _get_last_visit_date(visits: DataFrame) -> Column:
    return lit(get_high_water_mark(visits).first().last_date).cast(DATE)
