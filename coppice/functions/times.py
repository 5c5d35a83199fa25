"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    make_ym_interval,
    split,
    to_date,
    trunc,
)

from coppice.functions.search import find_floor_index

SECONDS_PER_DAY = 24 * 60 * 60


def moment(value: date | None) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def in_years_before(timestamp_col: str, end: date, years: int) -> Column:
    """Check whether ``timestamp_col`` is in the ``years`` calendar years up to ``end`` (exclusive)."""
    start = moment(end) - make_ym_interval(lit(years))
    return (col(timestamp_col) >= start) & (col(timestamp_col) < moment(end))


def period_start(timestamp_col: str, period: str) -> Column:
    """Truncate ``timestamp_col`` to the first day of its ``month`` or ``quarter``."""
    return trunc(to_date(timestamp_col), period)


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between ``start_date`` and ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    candidates = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [day for day in candidates if start_date <= day <= end_date]


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end)).cast("bigint")


def find_floor_timestamp(
    sorted_timestamps: Sequence[datetime], timestamp: Column
) -> Column:
    """Binary-search ascending ``sorted_timestamps`` for the latest at or before ``timestamp``."""
    if not sorted_timestamps:
        return moment(None)
    timestamps_csv = ",".join(value.isoformat() for value in sorted_timestamps)
    values = split(lit(timestamps_csv), ",").cast("array<timestamp_ntz>")
    return get(values, find_floor_index(values, timestamp, len(sorted_timestamps)))
