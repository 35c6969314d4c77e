"""Column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgain.config import PlantSettings


def running_threshold(equipment: Column, settings: PlantSettings) -> Column:
    """Threshold a reading must exceed, by equipment number; null when none applies."""
    expr = None
    for rng in settings.thresholds:
        cond = equipment <= F.lit(rng.high)
        if rng.low is not None:
            cond = cond & (equipment >= F.lit(rng.low))
        expr = F.when(cond, F.lit(rng.threshold)) if expr is None else expr.when(cond, F.lit(rng.threshold))
    return expr


def gated(value: Column, equipment: Column, settings: PlantSettings) -> Column:
    """``value`` when it is strictly above its equipment's threshold, else null.

    Spark orders NaN above every number, so a NaN value passes the gate and
    stays NaN; callers that need clean numbers drop it afterwards.
    """
    return F.when(value > running_threshold(equipment, settings), value)


def is_number(c: Column) -> Column:
    """True for a value that is neither null nor NaN."""
    return c.isNotNull() & ~F.isnan(c)


def not_within_limits(flag: Column) -> Column:
    """True when the ``entre_limites`` flag is false or null."""
    return ~flag.eqNullSafe(F.lit(True))


def report_round(c: Column, digits: int = 4) -> Column:
    """Round a reported figure to ``digits`` decimals.

    Means of two-decimal readings often land on exact decimal ties that binary
    doubles hold a hair below or above; a 1e-9 nudge makes them round the same
    way whatever the summation order, and adding 0.0 turns -0.0 into 0.0.
    """
    return F.round(c + F.lit(1e-9), digits) + F.lit(0.0)


def report_round_sql(column: str, digits: int = 4) -> str:
    """:func:`report_round` as a SQL expression string over a column name."""
    return f"(round(`{column}` + 1e-9, {digits}) + 0.0)"
