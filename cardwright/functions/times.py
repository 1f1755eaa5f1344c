"""Date and time expressions. All timestamps are timezone-naive and independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_union,
    call_function,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    trunc,
    unix_date,
    when,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
DAY_MICROS = timedelta(days=1) // MICROSECOND

# An inclusive (start, end) date range. An end of None makes the range open-ended.
DayRange = tuple[date, date | None]
# A date range or a list of epoch days. Integers are used because Python cannot represent every Spark date.
Days = DayRange | list[int]


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Passing a datetime to ``lit`` would shift it by the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def calendar_day(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def interval(duration: timedelta) -> Column:
    seconds, micros = divmod(duration // MICROSECOND, 1_000_000)
    return expr(f"INTERVAL '{seconds}.{micros:06d}' SECOND")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def truncate_to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def collect_days_with_margin(
    timestamp: Column | str, margin: timedelta = timedelta(0)
) -> Column:
    """Aggregate timestamps into the distinct ``Days`` within ``margin`` of them. The margin can be up to 12 hours."""
    timestamp = _to_column(timestamp).cast("timestamp_ntz")
    bounds = (timestamp - interval(margin), timestamp + interval(margin))
    return array_union(
        *(collect_set(unix_date(truncate_to_day(bound))) for bound in bounds)
    )


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(truncate_to_day(timestamp), "month")


def start_of_day(day: Column | str) -> Column:
    """Return midnight (00:00) at the start of the given day."""
    return _to_column(day).cast("timestamp_ntz")


def end_of_day(day: Column | str) -> Column:
    """Return the last microsecond of the given day."""
    return start_of_day(day) + interval(timedelta(days=1) - MICROSECOND)


def ceil_to_day_boundary(timestamp: Column | str) -> Column:
    """Round a timestamp up to the end of its day, leaving exact midnight unchanged.

    Cutoffs and due dates fall on these two boundaries, so rounding does not affect comparisons with them.
    This lets balance calculations pre-aggregate to at most two totals per account and day.
    """
    timestamp = _to_column(timestamp)
    return when(
        timestamp == start_of_day(truncate_to_day(timestamp)), timestamp
    ).otherwise(end_of_day(truncate_to_day(timestamp)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), interval(MICROSECOND)
    )


def epoch_micros(timestamp: Column | str) -> Column:
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_ntz_literal(EPOCH) + micros * interval(MICROSECOND)


def date_from_epoch_micros(micros: int) -> date:
    """Convert epoch microseconds to a date, clamped to Python's supported date range."""
    ordinal = EPOCH.toordinal() + micros // DAY_MICROS
    return date.fromordinal(min(max(ordinal, 1), date.max.toordinal()))


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket containing a timestamp."""
    micros = epoch_micros(timestamp)
    width = lit(duration // MICROSECOND)
    return call_function("div", micros - pmod(micros, width), width)
