"""Read and write SQL tables over JDBC. Arrays are stored as JSON strings for portability across databases."""

from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, to_json
from pyspark.sql.types import ArrayType, StructType

from fareloom.periods import Period
from fareloom.workspace import cached

SETTINGS_PREFIX = "spark.fareloom.jdbc."

# Date column and bounds for a partitioned read. The bounds should cover most rows; rows outside them are still read.
DatePartitionSpec = tuple[str, Period]

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Database:
    """Connection settings. `options` are Spark's JDBC options, such as `user` and `password`."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession, url: str | None = None) -> "Database":
        """The database at `url`, by default `spark.fareloom.jdbc.url`. Other `spark.fareloom.jdbc.*` are options."""
        settings = spark.conf.getAll.items()
        options = {
            k.removeprefix(SETTINGS_PREFIX): v
            for k, v in settings
            if k.startswith(SETTINGS_PREFIX)
        }
        default_url = options.pop("url", None)
        if not (url or default_url):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        return cls(url or default_url, options)

    def publish(
        self,
        df: DataFrame,
        table: str,
        split_by: DatePartitionSpec | None = None,
        max_attempts: int = 3,
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored table. Database errors are propagated.

        A task that fails just after committing inserts duplicates on retry, so the row count is validated
        and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        with cached(df):
            for _ in range(max_attempts):
                self.replace(df, table)
                if self._scalar(spark, "COUNT(*)", table) == df.count():
                    return self.read(spark, table, split_by, df.schema)
        raise RuntimeError(f"{table} does not hold the rows that were sent to it")

    def replace(self, df: DataFrame, table: str) -> None:
        """Drop the table if it exists, create it with the schema of `df` and insert the rows."""
        self._write(df, table, "overwrite")

    def create_if_missing(self, template_df: DataFrame, table: str) -> None:
        """Create an empty table with the schema of `template_df` if the table does not exist."""
        self._write(template_df.limit(0), table, "ignore")

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows atomically, matching columns by name.

        Tasks commit independently, so rows are loaded into `<table>_staging` and then copied in a single statement.
        """
        spark = df.sparkSession
        staging_table = f"{table}_staging"
        self.create_if_missing(df, table)
        self.publish(df, staging_table)
        columns = ", ".join(self._quoted(spark, name) for name in df.columns)
        self.execute(
            spark,
            f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}",
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        split_by: DatePartitionSpec | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read a full table, in parallel if `split_by` is given. `schema` supplies the types of array columns."""
        reader = spark.read.format("jdbc").options(**self._options(table))
        if split_by:
            column, period = split_by
            reader.options(
                partitionColumn=column,
                lowerBound=str(period.first),
                upperBound=str(period.last),
            )
        arrays = {
            name: from_json(name, dtype, _JSON_OPTIONS)
            for name, dtype in _get_array_columns(schema).items()
        }
        return reader.load().withColumns(arrays)

    def greatest(self, spark: SparkSession, table: str, column: str) -> object:
        """Return a column's maximum, computed in the database, or None if the table is empty."""
        return self._scalar(spark, f"MAX({self._quoted(spark, column)})", table)

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a statement that returns no rows, in its own transaction."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _scalar(self, spark: SparkSession, agg_expr: str, table: str) -> object:
        return self.read(
            spark, f"(SELECT {agg_expr} AS answer FROM {table}) question"
        ).first()[0]

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        serialized_df = df.withColumns(
            {
                name: to_json(name, _JSON_OPTIONS)
                for name in _get_array_columns(df.schema)
            }
        )
        serialized_df.write.format("jdbc").options(**self._options(table)).mode(
            mode
        ).save()

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(name)

    def _options(self, table: str) -> dict[str, str | int]:
        defaults = {
            "numPartitions": self.connections,
            "batchsize": self.batch_size,
            "fetchsize": self.batch_size,
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": table}


def _get_array_columns(schema: StructType | None) -> dict[str, ArrayType]:
    return {
        column.name: column.dataType
        for column in schema or ()
        if isinstance(column.dataType, ArrayType)
    }
