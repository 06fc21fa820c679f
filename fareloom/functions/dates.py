"""Date and timestamp expressions. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    lit,
    pmod,
    regexp_replace,
    substring,
    substring_index,
    to_date,
    weekday,
    when,
)

from fareloom.functions.text import matches_fully, null_to_empty
from fareloom.schemas import DATE, TEXT, TIME

_YEAR = r"(?!0000)\d{4}"
ISO_DAY = rf"{_YEAR}-\d\d-\d\d"
_REPORT_DAY = rf"(\d\d?)\.(\d\d?)\.({_YEAR})"
_REPORT_TIME = rf"{_REPORT_DAY} (\d\d?):(\d\d?)"

MONDAY = 0
SATURDAY = 5


def epoch() -> Column:
    """Return the Unix epoch, used as the sentinel for a missing timestamp."""
    return lit("1970-01-01 00:00:00").cast(TIME)


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null if invalid."""
    return when(matches_fully(text, ISO_DAY), text.try_cast(DATE))


def parse_report_date(text: Column | str) -> Column:
    """Parse a `d.M.yyyy` date, returning null if invalid."""
    iso = regexp_replace(text, _REPORT_DAY, "$3-$2-$1")
    return when(matches_fully(text, _REPORT_DAY), iso.try_cast(DATE))


def parse_report_time(text: Column | str) -> Column:
    """Parse a `d.M.yyyy H:m` timestamp, returning null if invalid."""
    iso = regexp_replace(text, _REPORT_TIME, "$3-$2-$1 $4:$5:00")
    return when(matches_fully(text, _REPORT_TIME), iso.try_cast(TIME))


def format_start_date(text: Column | str) -> Column:
    """Reformat a `d.M.yyyy H:m` timestamp as `yyyy-MM-dd HH:mm`, returning '' if missing or invalid."""
    return null_to_empty(
        substring(parse_report_time(text).cast(TEXT), 1, len("yyyy-MM-dd HH:mm"))
    )


def shift_date(day: Column | str, days: Column | int) -> Column:
    """Add `days` to a date. Negative values shift it earlier."""
    return date_add(day, days)


def purchase_date(moment: Column) -> Column:
    """Extract the date from a timestamp."""
    return moment.cast(DATE)


def purchase_time(moment: Column) -> Column:
    """Extract the `HH:mm:ss` part of a timestamp."""
    return substring(substring_index(moment.cast(TEXT), " ", -1), 1, len("HH:mm:ss"))


def month_of(day: Column | str) -> Column:
    """Format a date as `yyyy-MM`."""
    return substring(to_date(day).cast(TEXT), 1, len("yyyy-MM"))


def week_start(day: Column | str, first_weekday: int = MONDAY) -> Column:
    """Return the latest `first_weekday` on or before `day`."""
    return shift_date(day, -pmod(weekday(day) - first_weekday, lit(7)))
