"""Calendar keys and parsers for manually entered and spreadsheet dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_of
from tallyhouse.functions.text import is_full_match

SERIAL_EPOCH = date(1899, 12, 30)
MAX_DATE_SERIAL = 100_000
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SHORT_WEEKDAYS = tuple(name[:3] for name in WEEKDAYS)
CHINESE_WEEKDAYS = (
    "星期一",
    "星期二",
    "星期三",
    "星期四",
    "星期五",
    "星期六",
    "星期日",
)
SHORT_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_local_timestamp(timestamp: Column, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, regardless of the session time zone."""
    utc = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)


def in_date_range(
    day: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Check whether the date is in an inclusive range. A ``None`` bound leaves that side open."""
    bounds = []
    if start_date is not None:
        bounds.append(day >= start_date)
    if end_date is not None:
        bounds.append(day <= end_date)
    return all_of(bounds)


def start_of_week(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(day, "week")


def null_if_outside_week(day: Column, week_start: Column) -> Column:
    """Return the date if it falls in the seven days starting at ``week_start``, otherwise null.

    The offset lookup evaluates ``day``, often an expensive parse, once instead of three times.
    """
    offsets = F.sequence(F.lit(0), F.lit(6))
    return F.date_add(week_start, F.get(offsets, F.datediff(day, week_start)))


def month_key(day: Column | str) -> Column:
    """Format the date as a month key, e.g. ``2024-12``."""
    return F.date_format(day, "yyyy-MM")


def week_number(day: Column | str) -> Column:
    """Return the ISO week number as an unpadded string, as used in file names."""
    return F.weekofyear(day).cast("string")


def week_key(day: Column | str) -> Column:
    """Format the date as an ISO week, e.g. ``2025-W01``, using the year of the week's Thursday."""
    year = F.year(F.date_add(start_of_week(day), 3)).cast("string")
    return F.concat(year, F.lit("-W"), F.lpad(week_number(day), 2, "0"))


def serial_date(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, or null if outside the plausible range."""
    day = F.date_add(F.lit(SERIAL_EPOCH), serial.try_cast("int"))
    return F.when(serial.between(1, MAX_DATE_SERIAL), day)


def serial_weekday(serial: Column) -> Column:
    """Return the weekday (Monday = 0) of a spreadsheet serial number of any magnitude."""
    return ((F.floor(F.pmod(serial, F.lit(7))) + SERIAL_EPOCH.weekday()) % 7).cast(
        "int"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(is_full_match(text, r"\d{4}-\d{2}-\d{2}"), text.try_cast("date"))


def month_number(name: Column) -> Column:
    """Convert a three-letter English month (case-insensitive) to its number, or 0 if unknown."""
    return F.find_in_set(F.lower(name), F.lit(",".join(SHORT_MONTHS)))


def parse_day_month_year(text: Column) -> Column:
    """Parse a date like ``8-Jan-2025`` (case-insensitive), returning null if invalid."""
    day, month, year = (
        F.split_part(text, F.lit("-"), F.lit(part)) for part in (1, 2, 3)
    )
    parsed = F.concat_ws("-", year, month_number(month), day).try_cast("date")
    return F.when(is_full_match(text, r"\d{1,2}-[A-Za-z]{3}-\d{4}"), parsed)


def parse_day_month(text: Column, week_start: Column) -> Column:
    """Parse a date like ``8-Jan``, inferring the year from the week, which may span two years."""
    month = month_number(F.substring_index(text, "-", -1))
    year = F.year(F.when(month == 1, F.date_add(week_start, 6)).otherwise(week_start))
    parsed = F.concat_ws("-", year, month, F.substring_index(text, "-", 1)).try_cast(
        "date"
    )
    return F.when(is_full_match(text, r"\d{1,2}-[A-Za-z]{3}"), parsed)


def weekday_number(name: Column) -> Column:
    """Convert a weekday name to its number (Monday = 0), or null if unknown.

    Accepts full or three-letter English names and Chinese names.
    """
    names = ",".join(WEEKDAYS + SHORT_WEEKDAYS + CHINESE_WEEKDAYS).lower()
    position = F.find_in_set(F.lower(name), F.lit(names))
    return F.when(position > 0, (position - 1) % 7)
