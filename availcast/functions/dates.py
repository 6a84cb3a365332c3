"""Date helpers: Monday-based weeks, and UTC days and hours independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from availcast.functions.arithmetic import as_column

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))


def add_weeks(day: Column | str, weeks: Column | int) -> Column:
    """Shift a date by whole weeks."""
    return F.date_add(day, weeks * 7)


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks from ``start`` to ``end``, both Mondays."""
    return (F.datediff(end, start) / 7).cast("int")


def week_number(week_start: Column | str) -> Column:
    """Return the sequential week index of a Monday, counted from the Unix epoch."""
    return F.floor(F.unix_date(week_start) / 7).cast("int")


def week_of(day: Column | str, offset: int = 0) -> Column:
    """Return the Monday on or before a date, shifted by ``offset`` weeks."""
    return F.date_add(day, 7 * offset - F.weekday(day))


def monday_on_or_after(day: Column | str) -> Column:
    """Return the first Monday on or after a date."""
    return week_of(F.date_add(day, 6))


def mondays(start: Column | str, end: Column | str) -> Column:
    """Return the inclusive weekly sequence between two Mondays, or null if ``start > end``."""
    start, end = as_column(start), as_column(end)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS")))


def is_weekend(day: Column | str) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return F.weekday(day) >= 5
