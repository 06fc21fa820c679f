"""Compact the visit history and export visits as bulk-load files for downstream systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fareloom.operators.visits import filter_has_purchase, deduplicate_visits
from fareloom.plans.layouts import COMPACT_VISIT_TABLE, create_table
from fareloom.schemas import VISIT_SCHEMA
from fareloom.sources.bulk_files import read_tsv, write_tsv
from fareloom.sources.datasets import ensure_min_parallelism, scan_table
from fareloom.sources.tables import ParquetTable
from fareloom.workspace import new_scratch_path


def compact_visits(visits: DataFrame, target: ParquetTable) -> DataFrame:
    """Rewrite visits without the duplicates from retried loads and return daily before/after statistics."""
    target.replace(deduplicate_visits(visits))
    stats_before = visits.groupBy("visit_date").agg(count("*").alias("rows_before"))
    compacted_visits = target.read()
    stats_after = compacted_visits.groupBy("visit_date").agg(
        count("*").alias("rows_after"),
        F.min("visit_id").alias("min_visit_id"),
        F.max("visit_id").alias("max_visit_id"),
    )
    return stats_before.join(stats_after, "visit_date")


def visits_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated history, partitioned by date and sorted by visit ID, and return daily row counts."""
    return compact_visits(
        scan_table(spark, data_dir, "visits"),
        create_table(spark, "visits", COMPACT_VISIT_TABLE),
    )


def visits_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits with purchases as TSV bulk-load files and read them back."""
    output_dir = new_scratch_path(spark, "visits-tsv")
    write_tsv(
        ensure_min_parallelism(
            filter_has_purchase(scan_table(spark, data_dir, "visits"))
        ),
        output_dir,
    )
    return read_tsv(spark, output_dir, VISIT_SCHEMA)
