"""Zone-free arithmetic on ``TIMESTAMP_NTZ`` columns.

Plant times are naive wall-clock values. Converting them to zoned timestamps
would shift them by the session time zone (and skip or repeat an hour at a
daylight-saving change), so every helper here works from the calendar fields
of the value itself. All of them are built-in expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440


def ts_literal(value: datetime | str) -> Column:
    """A wall-clock time as a ``TIMESTAMP_NTZ`` literal.

    It is cast from text: a datetime literal is a zoned timestamp to Spark and
    would shift whenever the session and the Python process differ in time zone.
    """
    return F.lit(str(value)).cast("timestamp_ntz")


def epoch() -> Column:
    """1970-01-01 00:00 as a ``TIMESTAMP_NTZ`` literal."""
    return ts_literal("1970-01-01 00:00:00")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to the wall-clock value ``ts``."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )


def epoch_minute(ts: Column | str) -> Column:
    """Whole minutes from the epoch to ``ts``, rounded down (integer arithmetic only)."""
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(MINUTES_PER_DAY)
            + F.hour(ts).cast("long") * F.lit(60) + F.minute(ts).cast("long"))


def minute_to_ts(minutes: Column | str) -> Column:
    """Inverse of :func:`epoch_minute` for whole minutes."""
    m = _col(minutes)
    days = F.floor(m / F.lit(MINUTES_PER_DAY)).cast("int")
    rest = F.pmod(m, F.lit(MINUTES_PER_DAY)).cast("int")
    return epoch() + F.make_dt_interval(days, F.lit(0), rest, F.lit(0))


def floor_minutes(ts: Column | str, width: int) -> Column:
    """Start of the ``width``-minute bucket holding ``ts``, counted from midnight.

    Only valid for widths that divide a day, where buckets counted from the
    epoch and from any midnight coincide.
    """
    if MINUTES_PER_DAY % width:
        raise ValueError(f"{width} minutes does not divide a day")
    m = epoch_minute(ts)
    return minute_to_ts(m - F.pmod(m, F.lit(width)))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed ``end - start`` in minutes, fractional, as a double."""
    return (epoch_micros(end) - epoch_micros(start)) / F.lit(float(MICROS_PER_MINUTE))


def plus_minutes(ts: Column | str, minutes: int) -> Column:
    """``ts`` shifted by a whole number of minutes."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(int(minutes)), F.lit(0))


def range_bin(ts: Column | str, bin_minutes: int) -> Column:
    """Index of the ``bin_minutes`` bin holding ``ts``; used to bucket range joins."""
    return F.floor(epoch_minute(ts) / F.lit(bin_minutes)).cast("long")
