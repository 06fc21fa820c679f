r"""TSV files for database bulk loading: UTF-8, a header in each file, one line per row.

Fields are unquoted. Backslashes, single quotes, tabs and line feeds in strings are escaped as `\\`, `\'`, `\t` and
`\n`, and arrays are enclosed in brackets. Carriage returns are dropped, and null strings become empty strings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from fareloom.functions.array_text import (
    escape_text,
    format_array,
    parse_array_columns,
    unescape_text,
)
from fareloom.functions.text import null_to_empty
from fareloom.schemas import TEXT

# These options limit Spark's CSV format to handling tab delimiters and the header. Quoting cannot be
# disabled, so the quote character is a carriage return, which never appears in a written value.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "header": "true",
    "quote": "\r",
    "escape": "\r",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Write `df` as TSV files. The output directory must not already exist."""
    string_cols = [
        _to_text(col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    df.select(*string_cols).write.options(**_TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_tsv`. The read fails if a header does not match the schema."""
    raw_schema = StructType([StructField(name, TEXT) for name in schema.names])
    raw_df = (
        spark.read.schema(raw_schema)
        .options(**_TSV_OPTIONS, enforceSchema="false", mode="FAILFAST")
        .csv(path)
    )
    scalars = {
        f.name: _from_text(col(f.name), f.dataType)
        for f in schema
        if not isinstance(f.dataType, ArrayType)
    }
    return parse_array_columns(raw_df.withColumns(scalars), schema, formatted=True)


def _to_text(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return format_array(column, data_type.elementType)
    return escape_text(column) if data_type == TEXT else column.cast(TEXT)


def _from_text(column: Column, data_type: DataType) -> Column:
    return (
        null_to_empty(unescape_text(column))
        if data_type == TEXT
        else column.cast(data_type)
    )
