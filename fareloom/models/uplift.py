"""Estimate each campaign's incremental orders relative to a control group.

Attribution by UTM tag also credits a campaign with orders that would have happened anyway. Instead, this module
compares all orders of treated clients with those of similar clients over the same period. Clients are stratified by
activity in the preceding weeks, which also avoids comparing travel agencies with ordinary clients.

- `held_out`: if part of the audience was randomly held out, that holdout is the control group. This is a randomized
  experiment and measures the full effect of the emails. A held-out client that was mailed anyway remains a control.
- `matched`: otherwise, clients with a tagged visit are compared with clients with an untagged visit on the same day.
  This measures whether campaign visitors buy more than others, but not incremental visits. It is also observational
  and subject to confounding: transactional emails, for example, are triggered by a booking.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from fareloom.functions.numbers import safe_divide, sums
from fareloom.operators.frames import (
    create_empty_df,
    get_latest_per_key,
    union_by_position,
)
from fareloom.operators.mailings import parse_report_with_campaigns, get_campaign_tags
from fareloom.operators.purchases import explode_purchases, deduplicate_purchases
from fareloom.operators.visits import deduplicate_visits
from fareloom.sources.datasets import TABLE_SCHEMAS, scan_report, scan_table
from fareloom.workspace import checkpoint

_CLIENT_DAY_KEYS = ["client_id", "day"]
_STRATUM_KEYS = ["day", "activity"]
# At about 2 ** 5 prior visits or more, a client's attribution windows overlap enough to count orders many times.
_BULK_ACTIVITY = 5


def estimate_uplift(
    report: DataFrame,
    visits: DataFrame,
    campaign_map: DataFrame,
    recipients: DataFrame | None = None,
    lookback_days: int = 56,
    attribution_days: int = 14,
) -> DataFrame:
    """Return each campaign tag's `method`, observed and expected orders, and `extra_orders` with its standard error.

    A client is treated on the day of its first email, or on each day with a tagged visit. Orders are counted for
    `attribution_days` days from that date. Estimates cover only `measured_clients`, whose strata have controls.
    """
    if recipients is None:
        recipients = create_empty_df(
            visits.sparkSession, TABLE_SCHEMAS["mailing_recipients"]
        )
    tags = get_campaign_tags(campaign_map)
    tagged_rows = parse_report_with_campaigns(report, campaign_map).filter(
        col("utm_campaign") != ""
    )
    mailings = checkpoint(
        tagged_rows.groupBy("mailing_id", "utm_campaign").agg(
            F.count("*").alias("n"), *sums("delivered")
        )
    )
    audiences = checkpoint(_build_audiences(recipients, mailings))
    visit_counts = checkpoint(_count_campaign_visits(visits, tags))
    outcomes = checkpoint(
        _compute_outcomes(
            visits, visit_counts, audiences, lookback_days, attribution_days
        )
    )

    holdout_estimates = _estimate_by_holdout(audiences.join(outcomes, _CLIENT_DAY_KEYS))
    estimates = holdout_estimates.union(
        _estimate_by_matching(visit_counts.join(outcomes, _CLIENT_DAY_KEYS))
    )
    preferred_estimates = get_latest_per_key(
        estimates.withColumn("rank", col("method") == "held_out"),
        ["utm_campaign"],
        ["rank"],
    )
    delivered = mailings.groupBy("utm_campaign").agg(*sums("delivered"))
    results = tags.join(delivered, "utm_campaign", "left").join(
        preferred_estimates.drop("rank"), "utm_campaign", "left"
    )
    extrapolated_uplift = safe_divide("extra_orders", "measured_clients") * col(
        "reached_clients"
    )
    zero_filled = results.fillna(
        0, ["delivered", "reached_clients", "measured_clients"]
    )
    return zero_filled.withColumn(
        "extra_per_1000_delivered", 1000 * safe_divide(extrapolated_uplift, "delivered")
    )


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the incremental orders generated by each campaign."""
    tables = [
        scan_table(spark, data_dir, name)
        for name in ("visits", "campaign_map", "mailing_recipients")
    ]
    return estimate_uplift(scan_report(spark, data_dir), *tables)


def _build_audiences(recipients: DataFrame, mailings: DataFrame) -> DataFrame:
    """Return one row per campaign and client, with the first send date (`day`) and the `held_out` flag."""
    most_frequent_tags = get_latest_per_key(
        mailings, ["mailing_id"], ["n", "utm_campaign"]
    )
    grouped_recipients = (
        recipients.dropna()
        .join(most_frequent_tags, "mailing_id")
        .groupBy("utm_campaign", "client_id")
    )
    return grouped_recipients.agg(
        F.min("send_date").alias("day"), bool_or("held_out").alias("held_out")
    )


def _count_campaign_visits(visits: DataFrame, tags: DataFrame) -> DataFrame:
    """Count visits per client, day and `utm_campaign`, which is null unless it matches a mailing's tag."""
    unique_visits = deduplicate_visits(
        visits, "client_id", "visit_date", "utm_campaign"
    ).toDF("visit_id", *_CLIENT_DAY_KEYS, "tag")
    return (
        unique_visits.join(tags, col("tag") == col("utm_campaign"), "left")
        .groupBy(*_CLIENT_DAY_KEYS, "utm_campaign")
        .count()
    )


def _compute_outcomes(
    visits: DataFrame,
    visit_counts: DataFrame,
    audiences: DataFrame,
    lookback_days: int,
    attribution_days: int,
) -> DataFrame:
    """Compute prior `activity`, same-day `visits` and attribution-window `orders` for each client-day with an event."""
    orders = deduplicate_purchases(
        explode_purchases(visits), "client_id", col("visit_date").alias("day")
    )
    events = [
        visit_counts.selectExpr(*_CLIENT_DAY_KEYS, "count AS visits", "0 AS orders"),
        orders.selectExpr(*_CLIENT_DAY_KEYS, "0", "1"),
        audiences.selectExpr(*_CLIENT_DAY_KEYS, "0", "0"),
    ]
    # Pre-aggregate to one row per client and day so that high-volume clients do not skew the window partitions.
    daily_activity = (
        union_by_position(events)
        .groupBy(*_CLIENT_DAY_KEYS)
        .agg(*sums("visits", "orders"))
    )
    client_window = Window.partitionBy("client_id").orderBy(unix_date("day"))
    return daily_activity.select(
        *_CLIENT_DAY_KEYS,
        _log2_bucket(
            zeroifnull(
                F.sum("visits").over(client_window.rangeBetween(-lookback_days, -1))
            )
        ).alias("activity"),
        "visits",
        F.sum("orders")
        .over(client_window.rangeBetween(0, attribution_days - 1))
        .cast("double")
        .alias("orders"),
    )


def _estimate_by_holdout(audiences: DataFrame) -> DataFrame:
    effects = _compute_stratified_uplift(
        audiences.filter(~col("held_out")),
        audiences.filter("held_out"),
        ["utm_campaign", *_STRATUM_KEYS],
    )
    return effects.filter("measured_clients > 0").withColumn("method", lit("held_out"))


def _estimate_by_matching(visit_outcomes: DataFrame) -> DataFrame:
    # Same-day visit count is a confounder: more visits make both a tagged visit and an order more likely.
    client_days = visit_outcomes.withColumn("busyness", _log2_bucket(col("visits") - 1))
    is_tagged = isnotnull("utm_campaign")
    controls = client_days.filter(~is_tagged & (col("activity") < _BULK_ACTIVITY))
    effects = _compute_stratified_uplift(
        client_days.filter(is_tagged), controls, [*_STRATUM_KEYS, "busyness"]
    )
    return effects.withColumn("method", lit("matched"))


def _compute_stratified_uplift(
    treated: DataFrame, controls: DataFrame, stratum_keys: list[str]
) -> DataFrame:
    """Multiply each stratum's treated-minus-control difference in mean orders by its treated count; sum per campaign."""
    moments = expr(
        "struct(count(*) AS n, sum(orders) AS sum, sum(orders * orders) AS squares)"
    )
    strata = treated.groupBy(*dict.fromkeys(["utm_campaign", *stratum_keys])).agg(
        moments.alias("own")
    )
    strata = strata.join(
        controls.groupBy(*stratum_keys).agg(moments.alias("other")),
        stratum_keys,
        "left",
    )
    treated_stats = col("own")
    control_stats = col("other")
    n, total, sum_squares = (
        treated_stats[name] + control_stats[name] for name in ("n", "sum", "squares")
    )
    pooled_variance = (sum_squares - total * total / n) / (n - 1)
    expected_orders = treated_stats["n"] * control_stats["sum"] / control_stats["n"]
    return strata.groupBy("utm_campaign").agg(
        F.sum(treated_stats["n"]).alias("reached_clients"),
        F.sum(when(control_stats.isNotNull(), treated_stats["n"]).otherwise(0)).alias(
            "measured_clients"
        ),
        F.sum(when(control_stats.isNotNull(), treated_stats["sum"]))
        .cast("bigint")
        .alias("observed_orders"),
        F.sum(expected_orders).alias("expected_orders"),
        F.sum(treated_stats["sum"] - expected_orders).alias("extra_orders"),
        sqrt(
            F.sum(pooled_variance * treated_stats["n"] * n / control_stats["n"])
        ).alias("standard_error"),
    )


def _log2_bucket(count: Column) -> Column:
    return floor(log2(count + 1))
