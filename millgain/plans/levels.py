"""Lasting changes in the throughput level of each mill, such as after a reline.

The gains per hour cannot show these. A day's level is the median of its valid
readings, and a change-point search cuts a mill's days into periods of one
level each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.operators import readings as rd
from millgain.plans.jobs import StoredPlant

#: Days with a level that a period has at least.
LEAST_DAYS = 7


def cut_periods(levels: np.ndarray, least: int = LEAST_DAYS) -> np.ndarray:
    """The period, from 0 on, of each level, so that squared deviations plus a charge per period are least.

    The charge is ``2 * variance * ln(n)``. Of equal totals the one with the
    fewest periods is used. Every possible last period is tried for each day,
    on running sums, so the work grows with the square of the days.
    """
    n = len(levels)
    if n < 2 * least:
        return np.zeros(n, np.int32)
    shifted = levels - levels[0]
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (shifted, shifted * shifted))
    charge = 2 * np.var(shifted) * np.log(n)
    same = 1e-9 * np.var(shifted) * n
    total, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    total[0] = 0.0
    for end in range(least, n + 1):
        first = np.arange(0, end - least + 1)
        totals = total[first] + squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first) + charge
        equal = np.flatnonzero(totals <= totals.min() + same)
        best = equal[np.argmin(periods[equal])]
        total[end], periods[end], start[end] = totals[best], periods[best] + 1, best
    out, end = np.zeros(n, np.int32), n
    while end:
        out[start[end]: end] = periods[end] - 1
        end = start[end]
    return out


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def _periods(levels: pa.Array) -> pa.Array:
    return pa.array([cut_periods(np.array(of_unit.values)) for of_unit in levels], pa.list_(pa.int32()))


def daily_levels(readings: DataFrame, limits: DataFrame, units: DataFrame) -> DataFrame:
    """The median of each unit's valid readings per calendar day, repeats counted: unit_id, day, level."""
    config = limits.join(units.select("tag"), "tag", "left_semi")
    # Equal values are counted before the shuffle, so a day of a hot tag arrives as few rows.
    levels = (rd.valid_readings(readings, config).groupBy("tag", F.to_date("timestamp").alias("day"))
              .agg(F.percentile("value", 0.5, F.col("weight").cast("long")).alias("level")))
    return levels.join(units.select("unit_id", "tag"), "tag").select("unit_id", "day", "level")


def throughput_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, the periods of one throughput level, and the change from each to the next.

    Days without valid readings are skipped. A unit with fewer than 14 days has
    one period.
    """
    t = StoredPlant(spark, tables_dir)
    # One number per day and unit, so a unit's whole history is a short array.
    history = daily_levels(t.input_tags, t.limits_tags, t.units).groupBy("unit_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "level"))).alias("days"))
    days = history.select("unit_id", F.inline(F.arrays_zip("days", _periods("days.level").alias("period"))))
    periods = days.groupBy("unit_id", "period").agg(
        F.min("days.day").alias("first_day"), F.max("days.day").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
        F.avg("days.level").alias("level"))
    before = F.lag("level").over(Window.partitionBy("unit_id").orderBy("first_day"))
    return periods.select("unit_id", "first_day", "last_day", "n_days", "level", (F.col("level") - before).alias("change"))
