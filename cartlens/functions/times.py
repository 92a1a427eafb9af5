"""Date and timestamp helpers with second precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartlens.functions.columns import ColumnOrName, as_column

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

# A cast alone would also accept bare dates, fractional seconds, time zones, padding and year zero.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse a string that exactly matches `TIME_FORMAT` as a `timestamp_ntz`.

    Invalid strings become null, or fail the query if `strict` is set. Nulls are always preserved.
    """
    text = as_column(text)
    parsed = F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit(f"Unreadable time, expected {TIME_FORMAT}: "), text)
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional days from `start` to `end`, negative if `end` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint") / SECONDS_PER_DAY


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed days rounded down, so two hours spanning midnight count as 0 days."""
    return F.floor(days_between(start, end))


def days_before(timestamp: ColumnOrName, days: int) -> Column:
    """Subtract the given number of 24-hour days from a timestamp."""
    return as_column(timestamp) - F.make_dt_interval(F.lit(days))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def calendar_month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar months, so 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_range(start_month: ColumnOrName, end_month: ColumnOrName) -> Column:
    """Return an array of month start dates from `start_month` to `end_month`, inclusive.

    A `sequence` of dates can drop a month if a DST transition falls at midnight on the first.
    """
    offsets = F.sequence(F.lit(0), calendar_month_diff(start_month, end_month))
    return F.transform(offsets, lambda offset: F.add_months(start_month, offset))


def format_date_label(timestamp: ColumnOrName, pattern: str = "MMMM yyyy") -> Column:
    """The time's date as text, by default like 'November 2022'."""
    return F.date_format(as_column(timestamp).cast("date"), pattern)
