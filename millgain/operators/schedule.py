"""From issued and implemented recommendations to the anchors that get scored.

Every 4-hour shift from the first to the last issued recommendation gets a
report row, except the last shift, which is withheld. A shift's *batch* is its
latest issue time that also appears in the operator log. Each unit with an
actionable row in that batch becomes an *anchor*: the issue time opens the
lookback window and the unit's first action opens the response window.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.functions.expressions import not_within_limits
from millgain.functions.timeseries import epoch_minute, floor_minutes, minute_to_ts, plus_minutes, ts_literal


def refresh_cutoff(now: datetime, hours: int = 48) -> datetime:
    """The default cutoff of a refresh run: ``hours`` before ``now``, cut to the minute."""
    return (now - timedelta(hours=hours)).replace(second=0, microsecond=0)


def floor_to_shift(ts: datetime, settings: PlantSettings = DEFAULT_SETTINGS) -> datetime:
    """Start of the shift holding ``ts``."""
    midnight = ts.replace(hour=0, minute=0, second=0, microsecond=0)
    minutes = int((ts - midnight).total_seconds() // 60)
    return midnight + timedelta(minutes=minutes - minutes % settings.shift_minutes)


def issued_since(issued: DataFrame, cutoff: datetime | str) -> DataFrame:
    """Issued rows with ``created_at`` at or after ``cutoff``; null times are dropped."""
    return issued.where(F.col("created_at") >= ts_literal(cutoff))


def distinct_batches(issued: DataFrame, implemented: DataFrame) -> DataFrame:
    """Distinct non-null batch times on each side, labelled ``issued`` or ``implemented``."""
    iss = issued.where(F.col("created_at").isNotNull()).select(F.lit("issued").alias("side"),
                                                                 F.col("created_at").alias("batch_ts"))
    imp = implemented.where(F.col("created_at").isNotNull()).select(F.lit("implemented").alias("side"),
                                                                      F.col("created_at").alias("batch_ts"))
    return iss.distinct().unionByName(imp.distinct())


def issued_vs_implemented(issued: DataFrame, implemented: DataFrame, since: datetime | str | None = None) -> DataFrame:
    """One row per distinct issue time, paired with itself when implemented, else with null."""
    iss = issued.where(F.col("created_at").isNotNull())
    if since is not None:
        iss = issued_since(iss, since)
    iss = iss.select(F.col("created_at").alias("issued_ts")).distinct()
    imp = (implemented.where(F.col("created_at").isNotNull())
           .select(F.col("created_at").alias("implemented_ts")).distinct())
    return iss.join(imp, iss["issued_ts"] == imp["implemented_ts"], "left")


def shift_last_batch(schedule: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per shift with an issue time: the latest implemented issue time, or null."""
    return (schedule.groupBy(floor_minutes("issued_ts", settings.shift_minutes).alias("shift_start"))
            .agg(F.max("implemented_ts").alias("batch_ts"),
                 F.count(F.lit(1)).alias("n_issue_times")))


def shift_grid(schedule: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS, include_last: bool = True) -> DataFrame:
    """Every shift start from the first to the last issued shift (the last one optional).

    The grid is generated from the schedule's two bounds; its size is the
    number of shifts in the period, independent of how much data they hold.
    """
    width = settings.shift_minutes
    m = epoch_minute("issued_ts")
    bounds = schedule.agg(F.min(m - F.pmod(m, F.lit(width))).alias("lo"),
                          F.max(m - F.pmod(m, F.lit(width))).alias("hi"))
    hi = F.col("hi") if include_last else F.col("hi") - F.lit(width)
    return (bounds.where(F.col("lo").isNotNull() & (F.col("lo") <= hi))
            .select(F.explode(F.sequence(F.col("lo"), hi, F.lit(width).cast("long"))).alias("_m"))
            .select(minute_to_ts("_m").alias("shift_start")))


def shift_gap_fill(schedule: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS, include_last: bool = True) -> DataFrame:
    """Every shift between the first and last issued one, with its batch or null."""
    grid = shift_grid(schedule, settings, include_last)
    last = shift_last_batch(schedule, settings)
    return (grid.join(last, "shift_start", "left")
            .select("shift_start", "batch_ts", F.coalesce("n_issue_times", F.lit(0)).alias("n_issue_times")))


def closed_shifts(schedule: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Shifts that have a successor: shift_start, next_shift_start, batch_ts, n_issue_times."""
    return (shift_gap_fill(schedule, settings, include_last=False)
            .select("shift_start", plus_minutes("shift_start", settings.shift_minutes).alias("next_shift_start"),
                    "batch_ts", "n_issue_times"))


def actionable_recommendations(implemented: DataFrame) -> DataFrame:
    """Implemented rows not already within limits (flag false or null), with the scored columns."""
    return (implemented.where(not_within_limits(F.col("entre_limites")))
            .select("id", F.col("created_at").alias("batch_ts"), "updated_at", "val_actual", "description", "n_molino"))


def shift_recommendations(shifts: DataFrame, implemented: DataFrame) -> DataFrame:
    """Actionable rows of each reported shift's chosen batch."""
    chosen = shifts.where(F.col("batch_ts").isNotNull()).select("shift_start", "batch_ts")
    return (chosen.join(actionable_recommendations(implemented), "batch_ts")
            .select("shift_start", "batch_ts", "id", "updated_at", "n_molino"))


def unit_lookup(recommendations: DataFrame, units: DataFrame) -> DataFrame:
    """Attach the unit's tag and label; rows naming no catalogued unit are dropped."""
    u = units.select(F.col("unit_id"), F.col("tag"), F.col("unit_label"))
    return (recommendations.join(u, recommendations["n_molino"] == u["unit_id"])
            .select("shift_start", "batch_ts", "id", "updated_at", "unit_id", "tag", "unit_label"))


def first_action(unit_rows: DataFrame) -> DataFrame:
    """Per shift and unit, the earliest non-null action time: the scoring anchors."""
    return (unit_rows.where(F.col("updated_at").isNotNull())
            .groupBy("shift_start", "unit_id", "batch_ts", "tag", "unit_label")
            .agg(F.min("updated_at").alias("action_ts"))
            .select("shift_start", "unit_id", "batch_ts", "action_ts", "tag", "unit_label"))
