"""Load each export file atomically, dead-lettering the entire batch of any failed file for repair."""

from datetime import date

from pyspark.sql import DataFrame

from fareloom.functions.numbers import sums
from fareloom.operators.export_lines import (
    classify_lines,
    clean_lines,
    drop_header_rows,
    is_bad,
    has_empty_purchase_list,
    parse_visits,
)
from fareloom.operators.frames import create_literal_df, union_by_position
from fareloom.operators.joins import broadcast_if_small
from fareloom.plans.dead_letters import (
    EXPORT_FILE,
    FILE_KEY,
    read_dead_letters,
    write_dead_letter,
)
from fareloom.sources.exports import Paths, list_export_parts, scan_export_parts
from fareloom.sources.tables import ParquetTable
from fareloom.workspace import cached, checkpoint


def load_whole_files(
    exports: Paths,
    target: ParquetTable,
    dead_letter_dir: str,
    export_date: date | None = None,
) -> DataFrame:
    """Load visits with purchases from each file with no invalid lines, and report on all files, including empty ones.

    A file's batch excludes blank lines, headers and visits without a purchase. A batch with any invalid line is
    written to `dead_letter_dir`. Each file replaces the rows previously loaded or dead-lettered under the same name
    and export date, so the job can be rerun after a repair. A failed file's previously loaded rows are unchanged.

    The report contains `status` ('loaded' or 'failed'), `bad_rows`, `loaded_rows` and `saved_rows`, computed
    from the data actually written.
    """
    spark = target.spark
    files = create_literal_df(
        spark, EXPORT_FILE, list_export_parts(spark, exports, export_date)
    )
    lines = scan_export_parts(spark, exports, export_date)
    batches = classify_lines(
        drop_header_rows(clean_lines(lines)).filter(~has_empty_purchase_list())
    )
    with cached(batches):
        failed_files = broadcast_if_small(
            checkpoint(batches.filter(is_bad()).select(*FILE_KEY).distinct())
        )
        write_dead_letter(
            batches.join(failed_files, FILE_KEY, "left_semi"),
            dead_letter_dir,
            replacing=files,
        )
        valid_batches = batches.join(failed_files, FILE_KEY, "left_anti")
        target.merge(
            parse_visits(valid_batches),
            replacing=files.join(failed_files, FILE_KEY, "left_anti"),
        )
    return _build_file_load_report(
        files, target.matching(files), read_dead_letters(spark, dead_letter_dir)
    )


def _build_file_load_report(
    files: DataFrame, loaded_visits: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Build one report row per file in this run. The three inputs are unioned and aggregated to avoid joins."""
    row_flags = union_by_position(
        [
            files.selectExpr(
                *FILE_KEY,
                "1 AS listed",
                "0 AS bad_rows",
                "0 AS loaded_rows",
                "0 AS saved_rows"
            ),
            loaded_visits.selectExpr(*FILE_KEY, "0", "0", "1", "0"),
            dead_letters.withColumn("is_bad", is_bad()).selectExpr(
                *FILE_KEY, "0", "int(is_bad)", "0", "1"
            ),
        ]
    )
    count_columns = ["bad_rows", "loaded_rows", "saved_rows"]
    totals = (
        row_flags.groupBy(*FILE_KEY)
        .agg(*sums("listed", *count_columns))
        .filter("listed > 0")
    )
    return totals.selectExpr(
        *FILE_KEY, "if(bad_rows > 0, 'failed', 'loaded') AS status", *count_columns
    )
