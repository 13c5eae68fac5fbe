"""Small column utilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from the start of the count of whole seconds to 1970: no trip is from before 768 BC.
_DAYS_BEFORE = 1_000_000


def epoch_ntz() -> Column:
    """Zero of the wall-clock time line; differences from it give epoch seconds
    without any session time zone taking part."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_col(value: Column | str) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def _since_epoch(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 with their fraction.

    Subtracting wall-clock times keeps the session time zone out; functions
    such as ``timestamp_diff`` would read them as times of that zone.
    """
    return (as_col(ts) - epoch_ntz()).cast("interval second").cast("decimal(20,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp.

    The fraction of a second is dropped first (floor), so two times in the same
    second give the same value.  Intervals are cut towards zero, so times are
    counted from long before 1970, where cutting and floor agree; this keeps
    decimals out of a step that every trip takes twice.
    """
    since = as_col(ts) - epoch_ntz() + F.make_dt_interval(F.lit(_DAYS_BEFORE))
    return since.cast("interval second").cast("bigint") - _DAYS_BEFORE * 86_400


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp."""
    return (_since_epoch(ts) * 1_000_000).cast("bigint")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ for a number of epoch seconds."""
    return F.timestamp_add("SECOND", as_col(seconds), epoch_ntz())


def period_start(ts: Column | str, period_seconds: Column | int) -> Column:
    """Start of the [start, start + period) bucket holding ``ts``.

    Buckets are aligned to multiples of ``period_seconds`` from 1970-01-01
    00:00:00 on the wall clock.
    """
    period = period_seconds if isinstance(period_seconds, Column) else F.lit(period_seconds)
    # Floor division on whole epoch seconds keeps pre-1970 values in the right
    # bucket as well.
    secs = epoch_seconds(ts)
    start = F.floor(secs / period.cast("long")).cast("long") * period.cast("long")
    return from_epoch_seconds(start)
