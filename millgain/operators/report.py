"""The wide shift report: one row per closed shift, 26 regime-by-unit cells.

A shift without a batch gets a placeholder row with every cell null. A shift
with a batch gets 0.0 in every cell with no scored unit, so "nothing to
score" (zeros) stays distinguishable from "nothing issued or implemented"
(nulls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.functions.expressions import report_round_sql


def wide_report(shifts: DataFrame, gains: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Spread unit gains into report cells, one row per shift of ``shifts``.

    ``shifts`` holds ``shift_start`` and ``batch_ts``; ``gains`` holds
    ``shift_start``, ``regime``, ``unit_label`` and ``gain``. Both are stacked
    and aggregated once per shift with conditional sums, which needs no join
    and a single map-side-combined shuffle. Output: TimeStamp, has_batch and
    the cells in report order.
    """
    cells = settings.report_cells
    marks = shifts.select("shift_start", F.lit(None).cast("string").alias("cell"),
                          F.lit(None).cast("double").alias("gain"),
                          F.col("batch_ts").isNotNull().alias("has_batch"))
    spread = gains.select("shift_start",
                          F.concat(F.lit("caso"), F.col("regime").cast("string"), F.col("unit_label")).alias("cell"),
                          F.col("gain"), F.lit(None).cast("boolean").alias("has_batch"))
    # One expression string per cell keeps plan construction to one call per cell.
    sums = [F.expr(f"CASE WHEN max(has_batch) THEN coalesce(sum(CASE WHEN cell = '{c}' THEN gain END), 0.0) END AS {c}")
            for c in cells]
    return (marks.unionByName(spread).groupBy("shift_start")
            .agg(F.max("has_batch").alias("has_batch"), *sums)
            .where(F.col("has_batch").isNotNull())
            .select(F.col("shift_start").alias("TimeStamp"), "has_batch", *cells))


def finish_report(wide: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Drop helper columns and round the cells for publication."""
    return wide.selectExpr("TimeStamp", *[f"{report_round_sql(c)} AS {c}" for c in settings.report_cells])


def gain_pivot(wide: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Report rows of shifts with a batch."""
    return finish_report(wide.where(F.col("has_batch")), settings)


def placeholder_union(wide: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Timestamp-only rows of shifts without a batch."""
    return finish_report(wide.where(~F.col("has_batch")), settings)


def report_unpivot(report: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Long rows TimeStamp, unit_label, regime, gain for every non-null cell."""
    long = report.unpivot(["TimeStamp"], settings.report_cells, "cell", "gain")
    return (long.where(F.col("gain").isNotNull())
            .select("TimeStamp", F.expr("substring(cell, 6)").alias("unit_label"),
                    F.expr("substring(cell, 5, 1)").cast("int").alias("regime"), "gain"))


def report_differences(stored: DataFrame, fresh: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS,
                       tolerance: float = 1e-6) -> DataFrame:
    """Cells where a stored row and the fresh row of the same shift disagree.

    A shift stored twice is compared twice. A cell differs when exactly one side is null, or when
    ``|stored - fresh| > tolerance * max(1, |fresh|)``.
    """
    cells = settings.report_cells
    s = stored.where(F.col("TimeStamp").isNotNull()).unpivot(["TimeStamp"], cells, "cell", "stored_value")
    f = fresh.unpivot(["TimeStamp"], cells, "cell", "fresh_value")
    j = s.join(f, ["TimeStamp", "cell"])
    sv, fv = F.col("stored_value"), F.col("fresh_value")
    differs = (sv.isNull() != fv.isNull()) | (
        sv.isNotNull() & fv.isNotNull()
        & (F.abs(sv - fv) > F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(fv))))
    return j.where(differs).select("TimeStamp", "cell", "stored_value", "fresh_value")
