r"""Arrays written as text: `[]`, `[12,-20.5]`, `['O\'QEN','a, b']`, `['2024-10-07 10:00:00']`.

A pattern checks the text, and Spark's JSON reader then reads it. All repetitions in the patterns are
possessive, which keeps matching linear and off the stack however long an array is.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    forall,
    from_json,
    get,
    greatest,
    length,
    lit,
    overlay,
    regexp_replace,
    repeat,
    replace,
    rpad,
    size,
    substring_index,
    transform,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from fareloom.functions.dates import ISO_DAY
from fareloom.functions.text import matches_fully, strip_literal
from fareloom.schemas import DOUBLE, LONG, TEXT, TIME

# Regex for a single element of each type. Inside quotes, a backslash makes the next character literal.
_ELEMENT_PATTERNS = {
    TEXT: r"'(?:[^'\\]++|\\.)*+'",
    LONG: r"-?\d++",
    DOUBLE: r"-?\d++(?:\.\d++)?+",
    TIME: rf"'{ISO_DAY} \d\d:\d\d:\d\d'",
}

# Escape sequences for characters that would terminate a field, a line or a quoted element.
_ESCAPES = {"\\": r"\\", "'": r"\'", "\t": r"\t", "\n": r"\n"}

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "allowNumericLeadingZeros": "true",
}


def is_array_text(text: Column, element_type: DataType) -> Column:
    """Check whether the text is a well-formed array of valid `element_type` values."""
    element_pattern = _ELEMENT_PATTERNS[element_type]
    well_formed = matches_fully(
        text, rf"\[(?:{element_pattern}(?:,{element_pattern})*+)?+\]"
    )
    return (text == "[]") | (
        well_formed
        if element_type == TEXT
        else well_formed & _all_in_range(text, element_type)
    )


def parse_array(text: Column, element_type: DataType) -> Column:
    """Parse text that passed `is_array_text` into a typed array."""
    values = from_json(
        _strip_redundant_backslashes(text),
        _json_array_type(element_type),
        _JSON_OPTIONS,
    )
    return values.try_cast(f"array<{element_type.simpleString()}>")


def parse_array_columns(
    df: DataFrame, schema: StructType, formatted: bool = False
) -> DataFrame:
    r"""Parse every string column that `schema` declares as an array.

    Set `formatted` for text produced by `format_array`, so `\t` and `\n` are decoded as tab and newline.
    """
    element_types = get_array_element_types(schema)
    if not element_types:
        return df
    # JSON parser setup costs more than parsing an array, so parse all of a row's arrays as one document.
    members = ", ".join(f"""'"{name}":' || `{name}`""" for name in element_types)
    document = expr(f"'{{' || concat_ws(',', {members}) || '}}'")
    json_schema = StructType(
        [
            StructField(name, _json_array_type(dtype))
            for name, dtype in element_types.items()
        ]
    )
    parsed = from_json(
        document if formatted else _strip_redundant_backslashes(document),
        json_schema,
        _JSON_OPTIONS,
    )
    arrays = {
        name: expr(f"try_cast(_read.`{name}` AS array<{dtype.simpleString()}>)")
        for name, dtype in element_types.items()
    }
    return df.withColumn("_read", parsed).withColumns(arrays).drop("_read")


def get_array_element_types(schema: StructType) -> dict[str, DataType]:
    """Return the element type of each array column."""
    return {
        field.name: field.dataType.elementType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }


def format_array(array: Column, element_type: DataType) -> Column:
    """Serialize an array to a single line, truncating timestamps to seconds and dropping carriage returns."""
    strings = array.cast(ArrayType(TEXT))
    if element_type == TEXT:
        # Once stripped from the elements, a carriage return is a safe delimiter for escaping them all at once.
        joined = array_join(
            transform(strings, lambda text: strip_literal(text, "\r")), "\r"
        )
        inner = _quoted(replace(_apply_escapes(joined), lit("\r"), lit("','")))
    elif element_type == TIME:
        inner = _quoted(regexp_replace(array_join(strings, "','"), r"\.\d+", ""))
    else:
        inner = array_join(
            (
                transform(strings, _expand_scientific_notation)
                if element_type == DOUBLE
                else strings
            ),
            ",",
        )
    return when(size(array) == 0, "[]").otherwise(concat(lit("["), inner, lit("]")))


def escape_text(text: Column) -> Column:
    """Escape text for use in a TSV line. Carriage returns are dropped."""
    return _apply_escapes(strip_literal(text, "\r"))


def unescape_text(text: Column) -> Column:
    """Decode the escape sequences written by `escape_text`."""
    as_array = from_json(
        concat(lit("['"), text, lit("']")), "array<string>", _JSON_OPTIONS
    )
    return when(text.contains("\\"), get(as_array, 0)).otherwise(text)


def _all_in_range(text: Column, element_type: DataType) -> Column:
    """Check whether every element is in range for its type. Out-of-range values parse as null or infinity."""
    is_valid = (
        (lambda value: F.abs(value) < math.inf)
        if element_type == DOUBLE
        else (lambda value: value.isNotNull())
    )
    in_range = forall(parse_array(text, element_type), is_valid).eqNullSafe(True)
    # Numbers of up to 18 digits cannot overflow, so skip parsing them.
    return in_range if element_type == TIME else ~text.rlike(r"\d{19}") | in_range


def _json_array_type(element_type: DataType) -> ArrayType:
    # Read timestamps as strings and cast later: an invalid timestamp makes the JSON parser fail the task.
    return ArrayType(TEXT if element_type == TIME else element_type)


def _strip_redundant_backslashes(text: Column) -> Column:
    """Drop backslashes that escape neither a quote nor a backslash, since JSON would read them as escape sequences."""
    return regexp_replace(text, r"(\\[\\'])|\\", "$1")


def _apply_escapes(text: Column) -> Column:
    for character, escape in _ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return text


def _quoted(text: Column) -> Column:
    return concat(lit("'"), text, lit("'"))


def _expand_scientific_notation(number: Column) -> Column:
    """Convert Spark's scientific notation (`1.25E7`) to plain decimal (`12500000.0`) without rounding."""
    exponent = substring_index(number, "E", -1).try_cast("int")
    digits = translate(substring_index(number, "E", 1), "-.", "")
    padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
    large = overlay(padded, lit("."), exponent + 2, lit(0))
    small = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
    sign = when(number.startswith("-"), "-").otherwise("")
    expanded = concat(sign, when(exponent < 0, small).otherwise(large))
    return when(number.contains("E"), expanded).otherwise(number)
