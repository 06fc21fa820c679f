"""Streaming jobs that maintain campaign tables from raw report rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from fareloom.functions.dates import month_of, shift_date
from fareloom.functions.numbers import is_decimal, max_per_column, sums
from fareloom.operators.mailings import parse_report_with_campaigns
from fareloom.operators.visits import filter_has_purchase, visit_revenue
from fareloom.schemas import COUNTERS, DATE, DOUBLE, INT, LONG, TEXT, make_schema
from fareloom.sources.tables import Batch, Layout, ParquetTable
from fareloom.streaming.running import (
    append_stream_writer,
    foreach_batch_writer,
    deduplicate_stream,
    get_or_create_state_setting,
    default_state_partitions,
)
from fareloom.workspace import checkpoint

_TOTAL_KEY = ["utm_campaign", "report_month"]
_RECORD_KEY = [*_TOTAL_KEY, "report_date", "mailing_id", "variant_num"]
_COUNTER_TYPES = dict.fromkeys(COUNTERS, LONG)

CAMPAIGN_RECORDS = Layout(
    make_schema(
        utm_campaign=TEXT,
        report_date=DATE,
        mailing_id=TEXT,
        variant_num=TEXT,
        report_month=TEXT,
        **_COUNTER_TYPES,
    ),
    order_by=("report_date", "mailing_id"),
    partition_by="report_month",
)
CAMPAIGN_TOTALS = Layout(
    make_schema(
        utm_campaign=TEXT, report_month=TEXT, record_count=LONG, **_COUNTER_TYPES
    ),
    order_by=("utm_campaign",),
    partition_by="report_month",
)
SEND_MATCHES = Layout(
    make_schema(
        visit_id=LONG,
        send_date=DATE,
        utm_campaign=TEXT,
        client_id=LONG,
        days_after=INT,
        revenue=DOUBLE,
    ),
    order_by=("send_date", "visit_id"),
)


def maintain_campaign_totals(
    report: DataFrame,
    campaign_map: DataFrame,
    target: ParquetTable,
    progress_folder: str,
) -> DataStreamWriter:
    """Incrementally update monthly counters per campaign, accounting for rows that restate earlier ones.

    A record covers one mailing variant on one day. Its counter maxima are stored in an auxiliary table partitioned by
    month. Each micro-batch looks up its records there and adds the deltas to the totals. No other state is needed.
    """
    records_table = ParquetTable(
        target.spark, f"{target.path}/records", CAMPAIGN_RECORDS
    )

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        incoming_records = checkpoint(
            batch_df.groupBy(*_RECORD_KEY).agg(*max_per_column(*COUNTERS))
        )
        existing_records = records_table.matching(
            incoming_records.select(*_RECORD_KEY)
        ).select(*_RECORD_KEY, struct(*COUNTERS).alias("old"))
        max_counters = {name: greatest(name, f"old.{name}") for name in COUNTERS}
        merged_records = incoming_records.join(
            existing_records, _RECORD_KEY, "left"
        ).withColumns(max_counters)
        changed_records = checkpoint(
            merged_records.filter(~col("old").eqNullSafe(struct(*COUNTERS)))
        )
        delta_cols = [
            (col(name) - zeroifnull(f"old.{name}")).alias(name) for name in COUNTERS
        ]
        deltas = changed_records.select(
            *_TOTAL_KEY, isnull("old").cast(LONG).alias("record_count"), *delta_cols
        )
        affected_keys = changed_records.select(*_TOTAL_KEY)
        totals = (
            deltas.unionByName(target.matching(affected_keys))
            .groupBy(*_TOTAL_KEY)
            .agg(*sums("record_count", *COUNTERS))
        )
        # Merge the totals first so that a replayed batch can still compute its deltas from the old records.
        target.merge(totals, replacing=affected_keys, batch=batch)
        records_table.merge(
            changed_records,
            replacing=changed_records.filter(isnotnull("old")).select(*_RECORD_KEY),
            batch=batch,
        )

    parsed_report = parse_report_with_campaigns(report, campaign_map).withColumn(
        "report_month", month_of("report_date")
    )
    return foreach_batch_writer(
        parsed_report.select(*_RECORD_KEY, *COUNTERS), progress_folder, upsert_batch
    )


def match_sends_to_purchases(
    report: DataFrame,
    visits: DataFrame,
    campaign_map: DataFrame,
    target: ParquetTable,
    progress_folder: str,
    days: int = 7,
    salts: int | None = None,
) -> DataStreamWriter:
    """Append each purchase visit once per send of its campaign in the `days`-day window ending on the visit date.

    Either side of the stream-stream join may arrive first. Each send is replicated per day in its window and per salt.
    This turns the range join into an equi-join and spreads each campaign's daily visits over `salts` tasks (default:
    the number of state partitions). `days` and `salts` are persisted with the checkpoint on first start.
    """
    spark = target.spark
    days = get_or_create_state_setting(spark, progress_folder, "days", days)
    salts = get_or_create_state_setting(
        spark, progress_folder, "salts", salts or default_state_partitions(spark)
    )
    has_sends = is_decimal("sent") & col("sent").rlike("^0*[1-9]")
    send_records = parse_report_with_campaigns(
        report.filter(has_sends), campaign_map
    ).filter(col("utm_campaign") != "")
    sends = (
        deduplicate_stream(send_records, "utm_campaign", "report_date")
        .select("utm_campaign", col("report_date").alias("send_date"))
        .withColumn("days_after", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("salt", explode(sequence(lit(0), lit(salts - 1))))
        .withColumn("visit_date", shift_date("send_date", col("days_after")))
    )
    campaign_visits = filter_has_purchase(visits).join(
        campaign_map, "utm_campaign", "left_semi"
    )
    purchases = campaign_visits.select(
        "visit_id",
        "utm_campaign",
        "visit_date",
        "client_id",
        visit_revenue().alias("revenue"),
    )
    salted_purchases = deduplicate_stream(purchases, "visit_id").withColumn(
        "salt", pmod(F.hash("visit_id"), lit(salts))
    )
    return append_stream_writer(
        salted_purchases.join(sends, ["utm_campaign", "visit_date", "salt"]),
        target,
        progress_folder,
    )
