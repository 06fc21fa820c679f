"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite clears the directory before writing, and a failed append leaves partial output
behind. Here every write goes to a new directory and becomes visible only once a version manifest lists it:

    <table>/data/write=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/versions/<number>.json

Files are never deleted, so concurrent readers are unaffected. `unused_paths` lists the files eligible for cleanup.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Collection, Iterable
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from fareloom.operators.frames import cluster_by, create_empty_df, select_fields
from fareloom.operators.joins import filter_by_keys
from fareloom.session import overridden
from fareloom.sources.filesystem import Folder
from fareloom.workspace import cached


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    `partition_by` must be a low-cardinality, non-null column with path-safe values. Each file is sorted by `order_by`.
    `ordered_across_files` also gives a write's files non-overlapping ranges, at the cost of an extra sampling pass.
    """

    schema: StructType
    order_by: tuple[str, ...]
    partition_by: str | None = None
    ordered_across_files: bool = False


class Batch(NamedTuple):
    """A source and batch number, used as an idempotency key. A table commits each batch at most once."""

    source: str
    number: int


@dataclass(frozen=True)
class _Version:
    """A version manifest. `paths` are directories or individual files, relative to the data directory."""

    number: int
    columns: list[str]
    paths: list[str]
    batches: dict[str, int]
    built_from: str | None = None


class ParquetTable:
    """A snapshot of a table taken when it was opened, plus any commits made through this instance.

    A table that does not exist reads as empty. A commit fails with `FileExistsError` if another writer has
    committed in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.path = str(path).rstrip("/")
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Folder(spark, f"{self.path}/versions")
        self._current = self._latest_version()

    @property
    def version(self) -> int:
        """The current version number, incremented on each commit."""
        return self._current.number

    @property
    def built_from(self) -> str | None:
        """The input lineage recorded by the latest commit, if any."""
        return self._current.built_from

    def fingerprint(self) -> str:
        """Return a hash that changes whenever the table's set of data files changes."""
        return hashlib.sha256(json.dumps(self._current.paths).encode()).hexdigest()

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions in ascending order, without reading any data."""
        return sorted({*map(_parse_partition_value, self._current.paths)})

    def last_batch(self, source: str) -> int | None:
        """Return the number of the last batch committed from `source`, if any."""
        return self._current.batches.get(source)

    def has_taken(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return (
            batch is not None
            and self._current.batches.get(batch.source, -1) >= batch.number
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Later commits do not affect the returned DataFrame."""
        return self._scan(
            self._current.paths if partitions is None else self._paths_in(partitions)
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table with `keys` on all columns of `keys`, which is evaluated several times.

        If `keys` includes the partition column, other partitions are pruned before file listing.
        """
        paths = self._paths_that_may_hold(keys)
        return filter_by_keys(self._scan(paths), keys) if paths else self._scan([])

    def append(
        self, df: DataFrame, batch: Batch | None = None, built_from: str | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored."""
        new_paths = [] if self.has_taken(batch) else self._write(df)
        if new_paths or built_from:
            self._publish(new_paths, [], batch, built_from)
        return self._scan(new_paths)

    def replace(self, df: DataFrame, built_from: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(self._write(df), self._current.paths, built_from=built_from)

    def replace_partitions(self, df: DataFrame, also: Iterable[object] = ()) -> None:
        """Overwrite the partitions present in `df`, plus those in `also` even if `df` has no rows for them."""
        new_paths = self._write(df)
        self._publish(
            new_paths, self._paths_in([*map(_parse_partition_value, new_paths), *also])
        )

    def merge(
        self,
        df: DataFrame,
        replacing: DataFrame,
        batch: Batch | None = None,
        built_from: str | None = None,
    ) -> DataFrame:
        """Delete the rows `matching` the keys in `replacing`, insert `df`, and return the deleted rows.

        Only files that contain a matching row are rewritten.
        """
        if self.has_taken(batch):
            return self._scan([])
        affected_files = self._files_holding(replacing)
        affected_df = self._scan(affected_files)
        unmatched_df = affected_df.join(replacing, replacing.columns, "left_anti")
        new_paths = self._write(
            select_fields(df, self.layout.schema.names).unionByName(unmatched_df)
        )
        # When some of a directory's files are rewritten, the manifest lists its remaining files individually.
        expanded_dirs = {*map(posixpath.dirname, affected_files)} & {
            *self._current.paths
        }
        expanded_files = [
            file for directory in expanded_dirs for file in self._entries(directory)
        ]
        self._publish(
            [*new_paths, *expanded_files],
            [*expanded_dirs, *affected_files],
            batch,
            built_from,
        )
        return affected_df.join(replacing, replacing.columns, "left_semi")

    def unused_paths(self) -> list[str]:
        """List old manifests and files from superseded or failed writes, safe to delete while the table is idle."""
        live_paths = set(self._current.paths)
        directories = {
            directory
            for write_dir in self._data.names()
            for directory in self._folders_of(write_dir)
        }
        files = {
            file
            for directory in directories - live_paths
            for file in self._entries(directory)
        }
        old_manifests = [
            f"{self._versions.path}/{name}" for name in self._versions.names()[:-1]
        ]
        return [
            f"{self._data.path}/{file}" for file in sorted(files - live_paths)
        ] + old_manifests

    def write_files(self, df: DataFrame, path: str) -> None:
        """Write `df` to a new directory using the table's layout. Large partitions are split across tasks."""
        partition_cols = [self.layout.partition_by] if self.layout.partition_by else []
        sort_cols = [*partition_cols, *self.layout.order_by]
        if self.layout.ordered_across_files:
            df = cluster_by(df, *sort_cols)
        else:
            df = df.hint("rebalance", *partition_cols).sortWithinPartitions(*sort_cols)
        # Each partition needs a file regardless of its size, so parallelize even small writes across all cores.
        settings = (
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
            if partition_cols
            else {}
        )
        with overridden(df.sparkSession, settings):
            df.write.partitionBy(*partition_cols).parquet(path)

    def _write(self, df: DataFrame) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        schema = self.layout.schema
        df = select_fields(df, schema.names).to(schema)
        # Sorting across files samples the input first, so cache it to avoid computing it twice.
        with cached(df) if self.layout.ordered_across_files else nullcontext():
            self.write_files(df, f"{self._data.path}/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._entries(write_dir) if self.layout.partition_by else [write_dir]

    def _entries(self, directory: str) -> list[str]:
        return [f"{directory}/{name}" for name in self._data.names(directory)]

    def _scan(self, paths: Collection[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.layout.schema)
        reader = self.spark.read.schema(self.layout.schema).option(
            "basePath", self._data.path
        )
        # Cap listing parallelism: by default, Spark starts one task per directory.
        parallelism = self.spark.sparkContext.defaultParallelism
        with overridden(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.parquet(*[f"{self._data.path}/{path}" for path in paths])
        return select_fields(df, self.layout.schema.names)

    def _paths_in(self, partitions: Iterable[object]) -> list[str]:
        partition_values = {*map(str, partitions)}
        return [
            path
            for path in self._current.paths
            if _parse_partition_value(path) in partition_values
        ]

    def _paths_that_may_hold(self, keys: DataFrame) -> list[str]:
        if self._current.paths and self.layout.partition_by in keys.columns:
            return self._paths_in(
                value
                for (value,) in keys.select(self.layout.partition_by)
                .distinct()
                .collect()
            )
        return self._current.paths

    def _files_holding(self, keys: DataFrame) -> list[str]:
        if not (paths := self._paths_that_may_hold(keys)):
            return []
        depth = 3 if self.layout.partition_by else 2
        df = self._scan(paths).withColumn(
            "_file", substring_index("_metadata.file_path", "/", -depth)
        )
        return [
            file
            for (file,) in filter_by_keys(df, keys).select("_file").distinct().collect()
        ]

    def _latest_version(self) -> _Version:
        columns = self.layout.schema.names
        if manifest_names := self._versions.names():
            latest = _Version(
                **json.loads(self._versions.read_text(manifest_names[-1]))
            )
            if missing := [name for name in columns if name not in latest.columns]:
                raise ValueError(f"{self.path} was stored without {', '.join(missing)}")
            return latest
        if any(
            name.endswith(".parquet") or "=" in name
            for name in Folder(self.spark, self.path).names()
        ):
            raise ValueError(
                f"{self.path} holds plain Parquet files; read them and store them at a new path"
            )
        return _Version(0, columns, [], {})

    def _publish(
        self,
        added: list[str],
        removed: list[str],
        batch: Batch | None = None,
        built_from: str | None = None,
    ) -> None:
        paths = sorted({*self._current.paths, *added} - {*removed})
        batches = self._current.batches | (
            {batch.source: batch.number} if batch else {}
        )
        next_version = _Version(
            self.version + 1, self.layout.schema.names, paths, batches, built_from
        )
        self._versions.publish_text(
            f"{next_version.number:012d}.json", json.dumps(asdict(next_version))
        )
        self._current = next_version


def _parse_partition_value(path: str) -> str:
    return path.split("/")[1].partition("=")[2]
