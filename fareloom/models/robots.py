"""Score clients whose visits and purchases look automated or fraudulent.

Without labels, clients are scored by outlier detection. Each signal is a per-visit or per-day rate that is elevated
for scrapers, bulk bookers or card testers. Its center and scale are estimated from the median and 90th percentile,
which are robust to outlier masking as long as bots make up less than 10% of clients.

Where staff have reviewed some clients, a random forest is trained on those labels. It also uses visit timing features,
so it can detect low-volume bots that visit in bursts or on a schedule.
"""

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    avg,
    col,
    concat_ws,
    cos,
    greatest,
    hour,
    hypot,
    lit,
    log1p,
    minute,
    percentile_approx,
    sin,
    size,
    stddev,
    timestamp_diff,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from fareloom.functions.bookings import split_purchase_key
from fareloom.functions.numbers import sums
from fareloom.operators.hot_keys import scan_groups, value_before
from fareloom.operators.visits import (
    BOOKING_GOALS,
    PAYMENT_PAGE_GOAL,
    has_purchase,
    deduplicate_visits,
)
from fareloom.sources.datasets import scan_table
from fareloom.workspace import checkpoint

# Per-visit counts used to derive the signals. A void purchase has no booking code (PNR) or no positive revenue.
_COUNT_METRICS = (
    "goals",
    "purchases",
    "unsearched_purchases",
    "surnames",
    "void_purchases",
)
SIGNALS = ("peak_daily_visits", *[f"{name}_per_visit" for name in _COUNT_METRICS])

_P90_Z_SCORE = 1.28
_MIN_SCALE = 0.35
_NIGHT_END_HOUR = 6


def compute_client_signals(visits: DataFrame) -> DataFrame:
    """Compute `visit_count` and the `SIGNALS` columns for each client."""
    has_search = array_contains("goals_id", BOOKING_GOALS[0])
    is_void = zip_with(
        "purchase_id",
        "purchase_revenue",
        lambda key, revenue: key.isNotNull()
        & ((split_purchase_key(key).pnr == "") | (zeroifnull(revenue) <= 0)),
    )
    counts = {
        "goals": size("goals_id"),
        "purchases": size("purchase_id"),
        "unsearched_purchases": when(has_search, 0).otherwise(size("purchase_id")),
        "surnames": size(
            array_distinct(
                transform("purchase_id", lambda key: split_purchase_key(key).last_name)
            )
        ),
        "void_purchases": size(array_remove(is_void, False)),
    }
    return (
        deduplicate_visits(
            visits,
            "client_id",
            "visit_date",
            *[count.alias(name) for name, count in counts.items()],
        )
        .groupBy("client_id", "visit_date")
        .agg(F.count("*").alias("visit_count"), *sums(*_COUNT_METRICS))
        .groupBy("client_id")
        .agg(
            *sums("visit_count"),
            F.max("visit_count").alias("peak_daily_visits"),
            *[
                (F.sum(name) / F.sum("visit_count")).alias(f"{name}_per_visit")
                for name in _COUNT_METRICS
            ],
        )
    )


def score_clients(visits: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each client's signals, anomaly `score` and `is_suspect` flag.

    The score is the maximum robust z-score across the log-transformed signals. `reasons` lists the signals whose
    z-score reaches `threshold`; a client is flagged if there is at least one.
    """
    clients = checkpoint(compute_client_signals(visits))
    quantiles = clients.agg(
        *[percentile_approx(log1p(signal), [0.5, 0.9]) for signal in SIGNALS]
    ).first()
    z_scores = {}
    for signal, signal_quantiles in zip(SIGNALS, quantiles):
        median, p90 = signal_quantiles or (0, 0)
        z_scores[signal] = (log1p(signal) - median) / max(
            (p90 - median) / _P90_Z_SCORE, _MIN_SCALE
        )
    reasons = [
        when(z_score >= threshold, signal) for signal, z_score in z_scores.items()
    ]
    scored = clients.withColumns(
        {"score": greatest(*z_scores.values()), "reasons": concat_ws(", ", *reasons)}
    )
    return scored.withColumn("is_suspect", col("reasons") != "")


def compute_behavior_features(visits: DataFrame, visit_starts: DataFrame) -> DataFrame:
    """Compute funnel depth and visit timing features for each client. Missing values are filled with -1."""
    visit_features = deduplicate_visits(
        visits,
        "client_id",
        (size("goals_id") == 0).alias("idle"),
        (array_contains("goals_id", PAYMENT_PAGE_GOAL) & ~has_purchase()).alias(
            "unpaid"
        ),
        size(array_intersect("goals_id", lit(list(BOOKING_GOALS)))).alias("depth"),
    ).join(visit_starts, "visit_id", "left")
    previous_start = value_before(col("started_at"))
    lagged_visits = scan_groups(
        visit_features,
        ["client_id"],
        ["started_at", "visit_id"],
        previous=previous_start,
    )
    log_gap = log1p(timestamp_diff("SECOND", "previous", "started_at"))
    time_of_day_angle = (
        2 * math.pi * (hour("started_at") + minute("started_at") / 60) / 24
    )
    features = {
        **{name: avg(col(name).cast("int")) for name in ("idle", "unpaid", "depth")},
        "at_night": avg((hour("started_at") < _NIGHT_END_HOUR).cast("int")),
        "same_time_of_day": hypot(
            avg(cos(time_of_day_angle)), avg(sin(time_of_day_angle))
        ),
        "usual_gap": avg(log_gap),
        "longest_gap": F.max(log_gap),
        "gap_spread": stddev(log_gap),
    }
    return (
        lagged_visits.groupBy("client_id")
        .agg(*[feature.alias(name) for name, feature in features.items()])
        .fillna(-1)
    )


def score_by_reviews(
    visits: DataFrame, visit_starts: DataFrame, reviews: DataFrame, seed: int = 0
) -> DataFrame:
    """Predict each client's bot probability (`score`) with a random forest trained on the labels in `reviews`.

    If only one class is present, every client gets that label as its score. With no labels, the score is 0.
    """
    clients = checkpoint(
        compute_client_signals(visits).join(
            compute_behavior_features(visits, visit_starts), "client_id"
        )
    )
    feature_cols = [name for name in clients.columns if name != "client_id"]
    clients = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        clients
    )
    labels = reviews.select(
        "client_id", col("is_robot").cast("double").alias("label")
    ).dropna()
    examples = checkpoint(clients.join(labels, "client_id").select("features", "label"))
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        scored = clients.withColumn("score", lit(max_label or 0.0))
    else:
        model = RandomForestClassifier(
            numTrees=60, maxDepth=8, minInstancesPerNode=2, seed=seed
        ).fit(examples)
        scored = model.transform(clients).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select(
        "client_id", "visit_count", "score", (col("score") >= 0.5).alias("is_suspect")
    )


def robot_client_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every client so that reports can exclude suspected bots."""
    return score_clients(scan_table(spark, data_dir, "visits"))


def reviewed_robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the bot probability of each client in the unfiltered visits, using staff reviews as labels."""
    tables = [
        scan_table(spark, data_dir, name)
        for name in ("unfiltered_visits", "visit_starts", "client_reviews")
    ]
    return score_by_reviews(*tables)
