"""The shift gain report as one lazy plan over all shifts and units at once.

::

    issued, recom_implemented -> schedule -> closed shifts -> anchors
    input_tags, limits_tags   -> valid instants --(binned range join)--> minute sums
    minute sums -> baseline (quarter-hour means) and response blocks -> gains
    closed shifts + gains -> wide report (nulls for no batch, zeros by default)

The number of Spark jobs does not depend on the number of shifts or units:
one small job measures the window table, and one runs the plan.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.operators import report as rpt
from millgain.operators import schedule as sch
from millgain.operators.windows import ANCHOR, Scoring
from millgain.sources.store import materialize
from millgain.sources.tables import PlantTables


class ShiftReport:
    """Every intermediate of the shift report, built lazily from the plant tables.

    ``since`` restricts the schedule to issue times at or after a cutoff, as a
    run from that cutoff sees it; readings and operator rows are not cut.
    ``only_shifts`` (a DataFrame with ``shift_start``) and ``from_shift`` (a
    shift start) limit the report to some of the shifts of the whole schedule,
    so that only their anchors' windows, and only the readings those windows
    span, are read. The rows returned are exactly those of the full report.
    """

    def __init__(self, tables: PlantTables, settings: PlantSettings = DEFAULT_SETTINGS,
                 since: datetime | str | None = None, only_shifts: DataFrame | None = None,
                 from_shift: datetime | None = None):
        self.tables = tables
        self.settings = settings
        self.since = since
        self.only_shifts = only_shifts
        self.from_shift = from_shift

    @cached_property
    def schedule(self) -> DataFrame:
        return sch.issued_vs_implemented(self.tables.issued, self.tables.recom_implemented, self.since)

    @cached_property
    def shifts(self) -> DataFrame:
        shifts = sch.closed_shifts(self.schedule, self.settings)
        if self.only_shifts is not None:
            shifts = shifts.join(self.only_shifts.select("shift_start").distinct(), "shift_start", "left_semi")
        if self.from_shift is not None:
            shifts = shifts.where(F.col("shift_start") >= sch.ts_literal(self.from_shift))
        # One row per shift: written once to the shared work folder, so that
        # the scoring plan reads it instead of re-deriving the schedule in every branch.
        return materialize(shifts, "shifts")

    @cached_property
    def recommendations(self) -> DataFrame:
        return sch.shift_recommendations(self.shifts, self.tables.recom_implemented)

    @cached_property
    def unit_rows(self) -> DataFrame:
        return sch.unit_lookup(self.recommendations, self.tables.units)

    @cached_property
    def anchors(self) -> DataFrame:
        return sch.first_action(self.unit_rows)

    @cached_property
    def scoring(self) -> Scoring:
        return Scoring(self.anchors, self.tables.input_tags, self.tables.limits_tags, self.settings)

    def unit_gains(self, block_minutes: int | None = None) -> DataFrame:
        return self.scoring.unit_gains(block_minutes)

    def wide(self, block_minutes: int | None = None) -> DataFrame:
        return rpt.wide_report(self.shifts, self.unit_gains(block_minutes), self.settings)

    def report(self, block_minutes: int | None = None) -> DataFrame:
        """The published report: TimeStamp and the 26 cells, one row per closed shift."""
        return rpt.finish_report(self.wide(block_minutes), self.settings)

    def scored_actions(self) -> DataFrame:
        """Every scored anchor with its batch, action, baseline, regime, block count and gain."""
        return (self.unit_gains()
                .join(self.anchors.select(*ANCHOR, "batch_ts", "action_ts"), ANCHOR)
                .join(self.scoring.baseline.select(*ANCHOR, "baseline", "baseline_limit"), ANCHOR)
                .select(*ANCHOR, "unit_label", "batch_ts", "action_ts", "baseline", "baseline_limit",
                        "regime", "n_blocks", "gain"))

    def unscored_actions(self) -> DataFrame:
        """Anchors without a score, and which window lacked valid readings."""
        sides = (self.scoring.groups().groupBy(*ANCHOR)
                 .agg(F.max(F.col("side") == "lookback").alias("has_lookback")))
        scored = self.unit_gains().select(*ANCHOR)
        reason = F.when(F.coalesce(F.col("has_lookback"), F.lit(False)), "no_response").otherwise("no_baseline")
        return (self.anchors.join(scored, ANCHOR, "left_anti")
                .join(sides, ANCHOR, "left")
                .select(*ANCHOR, "batch_ts", "action_ts", reason.alias("reason")))
