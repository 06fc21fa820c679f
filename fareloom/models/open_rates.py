"""Predict a mailing's open rate from features available before it is sent."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    greatest,
    hour,
    least,
    lit,
    weekday,
    when,
)

from fareloom.functions.numbers import safe_divide
from fareloom.functions.text import null_to_empty
from fareloom.models.fitting import fit_and_score
from fareloom.operators.mailings import parse_keyed_report_rows
from fareloom.schemas import DATE, TEXT
from fareloom.sources.datasets import scan_report
from fareloom.workspace import checkpoint

PREDICTION_START_DATE = date(2024, 7, 1)


def predict_open_rates(report: DataFrame, predicted_from: date) -> DataFrame:
    """Return the actual and predicted open rate of each mailing first reported on or after `predicted_from`.

    The model is trained on report rows before that date, using only the mailing's channel, category, name
    and start time as features.
    """
    is_before_cutoff = col("report_date") < predicted_from
    past_opened, past_delivered = (
        F.sum(when(is_before_cutoff, col(name))) for name in ("opened", "delivered")
    )
    mailing_name = null_to_empty("mailing_name")
    features = {
        "mailing_name": mailing_name,
        "has_emoji": mailing_name.rlike(r"[\p{So}\x{1F000}-\x{1FAFF}]"),
        "start_hour": hour("started_at").cast(TEXT),
        "start_weekday": weekday(col("started_at").cast(DATE)).cast(TEXT),
    }
    mailings = checkpoint(
        parse_keyed_report_rows(report)
        .groupBy("mailing_id")
        .agg(
            bool_or(is_before_cutoff).alias("is_old"),
            safe_divide(F.sum("opened"), F.sum("delivered")).alias("open_rate"),
            safe_divide(past_opened, past_delivered).alias("past_rate"),
            # Use only pre-cutoff rows for the attributes of training mailings, to avoid data leakage.
            *[
                when(
                    bool_or(is_before_cutoff), F.max(when(is_before_cutoff, col(name)))
                )
                .otherwise(F.max(name))
                .alias(name)
                for name in ("channel", "category", "mailing_name", "started_at")
            ],
        )
        .withColumns(features)
    )
    outcome = least(greatest("past_rate", lit(0)), lit(1))
    training_df = mailings.filter(col("past_rate").isNotNull()).withColumn(
        "outcome", outcome
    )
    scoring_df = mailings.filter(~col("is_old") & col("open_rate").isNotNull())
    # A rate over thousands of messages is far less noisy than a binary label, so weak regularization is enough.
    scored = fit_and_score(
        scoring_df, training_df, ["channel", "category", *features], penalty=0.2
    )
    return scored.select(
        "mailing_id", "open_rate", col("score").alias("predicted_rate")
    )


def mailing_open_model(
    spark: SparkSession, data_dir: str, predicted_from: date = PREDICTION_START_DATE
) -> DataFrame:
    """Return the predicted and actual open rate of each new mailing."""
    return predict_open_rates(scan_report(spark, data_dir), predicted_from)
