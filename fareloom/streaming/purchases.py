"""Streaming jobs that derive a conversion feed, hourly revenue and purchase sessions from visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    to_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.dates import month_of, week_start
from fareloom.functions.numbers import sums
from fareloom.functions.text import fill_null_strings
from fareloom.operators.purchases import explode_purchases, get_timestamped_purchases
from fareloom.operators.visits import filter_has_purchase
from fareloom.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from fareloom.sources.tables import Batch, Layout, ParquetTable
from fareloom.streaming.running import (
    append_stream_writer,
    foreach_batch_writer,
    deduplicate_stream,
    upsert_stream_writer,
)
from fareloom.workspace import cached

SESSION_GAP = timedelta(minutes=30)

PURCHASE_FEED = Layout(
    make_schema(
        purchase_id=TEXT,
        payment_id=TEXT,
        pnr=TEXT,
        visit_id=LONG,
        client_id=LONG,
        revenue=DOUBLE,
    ),
    order_by=("visit_id",),
)
HOURLY_REVENUE = Layout(
    make_schema(
        hour_start=TIME,
        traffic_source=TEXT,
        purchase_count=LONG,
        revenue=DOUBLE,
        max_revenue=DOUBLE,
        month=TEXT,
    ),
    order_by=("hour_start", "traffic_source"),
    partition_by="month",
)
# `weeks` holds the Mondays of a session's first and last week, separated by an underscore.
PURCHASE_SESSIONS = Layout(
    make_schema(
        client_id=LONG,
        session_start=TIME,
        session_end=TIME,
        purchase_count=LONG,
        revenue=DOUBLE,
        weeks=TEXT,
    ),
    order_by=("session_start",),
    partition_by="weeks",
)


def feed_purchases(
    visits: DataFrame, target: ParquetTable, progress_folder: str
) -> DataStreamWriter:
    """Append each non-empty purchase ID exactly once, when it is first seen."""
    purchases = (
        explode_purchases(visits)
        .filter(col("purchase_id") != "")
        .select(*PURCHASE_FEED.schema.names)
    )
    return append_stream_writer(
        deduplicate_stream(purchases, "purchase_id"), target, progress_folder
    )


def maintain_hourly_revenue(
    visits: DataFrame, target: ParquetTable, progress_folder: str
) -> DataStreamWriter:
    """Upsert purchase counts and revenue per hourly window and traffic source. Late purchases update their window."""
    totals = (
        _extract_purchase_events(visits)
        .groupBy(window("purchased_at", "1 hour"), "traffic_source")
        .agg(
            count("*").alias("purchase_count"),
            *sums("revenue"),
            F.max("revenue").alias("max_revenue"),
        )
        .withColumns(
            {"hour_start": col("window.start"), "month": month_of("window.start")}
        )
    )
    return upsert_stream_writer(
        totals, ["month", "hour_start", "traffic_source"], target, progress_folder
    )


def maintain_sessions(
    visits: DataFrame,
    target: ParquetTable,
    progress_folder: str,
    gap: timedelta = SESSION_GAP,
) -> DataStreamWriter:
    """Sessionize each client's purchases, starting a new session after inactivity longer than `gap`.

    Spark's session windows either require a watermark or emit all sessions in every batch. Instead, each micro-batch
    is merged with the stored sessions within `gap` of its purchases, so a late purchase may merge existing sessions.
    Only partitions for the affected weeks are read, and only files containing affected sessions are rewritten.
    """

    def upsert_batch(events: DataFrame, batch: Batch) -> None:
        intervals = _aggregate_session_intervals(events, gap)
        earliest = col("session_start") - lit(gap)
        latest = col("session_end") + lit(gap)
        days = explode(sequence(to_date(earliest), to_date(latest)))
        lookup_ranges = intervals.select("client_id", earliest, latest, days).toDF(
            "client", "earliest", "latest", "day"
        )
        weeks = [
            str(week)
            for (week,) in lookup_ranges.select(week_start("day")).distinct().collect()
        ]
        overlap_condition = expr(
            "client_id = client AND session_end >= earliest AND session_start <= latest"
        )
        candidate_sessions = target.read(
            name for name in target.partitions() if _covers_any_week(name, weeks)
        )
        with cached(
            candidate_sessions.join(lookup_ranges, overlap_condition, "left_semi")
        ) as affected_sessions:
            sessions = _merge_session_intervals(
                intervals.unionByName(affected_sessions.drop("weeks")), gap
            )
            partition_key = concat_ws(
                "_", week_start("session_start"), week_start("session_end")
            )
            updates = sessions.withColumn("weeks", partition_key)
            target.merge(
                updates,
                replacing=affected_sessions.select(
                    "weeks", "client_id", "session_start"
                ),
                batch=batch,
            )

    return foreach_batch_writer(
        _extract_purchase_events(visits), progress_folder, upsert_batch
    )


def _extract_purchase_events(visits: DataFrame) -> DataFrame:
    """Extract timestamped purchases, then deduplicate them. This order avoids shuffling the visit arrays."""
    events = get_timestamped_purchases(filter_has_purchase(visits)).select(
        "visit_id",
        "purchase_no",
        "client_id",
        *fill_null_strings("traffic_source"),
        "purchased_at",
        "revenue",
    )
    return deduplicate_stream(events, "visit_id", "purchase_no")


def _covers_any_week(partition: str, weeks: list[str]) -> bool:
    first_week, last_week = partition.split("_")
    return any(first_week <= week <= last_week for week in weeks)


def _aggregate_session_intervals(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each client's purchases into tumbling windows of length `gap`.

    Purchases in one window always share a session. The result has at most one row per client and window, even with skew.
    """
    tumbling_window = window("purchased_at", f"{gap.total_seconds()} seconds")
    return (
        events.groupBy("client_id", tumbling_window.alias("slot"))
        .agg(
            F.min("purchased_at").alias("session_start"),
            F.max("purchased_at").alias("session_end"),
            count("*").alias("purchase_count"),
            *sums("revenue"),
        )
        .drop("slot")
    )


def _merge_session_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each client's intervals that overlap or are at most `gap` apart."""
    client_window = Window.partitionBy("client_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", col("session_start") > max_previous_end + lit(gap)
        )
        .withColumn("session_no", count_if("opens").over(client_window))
        .groupBy("client_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("purchase_count", "revenue"),
        )
    )
