"""Lookback and response windows around each anchor, and the gain they give.

An anchor (shift, unit) has two windows over its unit's valid readings:

- lookback ``[batch_ts - 60 min, batch_ts]``: averaged per clock quarter-hour,
  and the quarter means averaged again (every non-empty quarter weighs the
  same) into a baseline throughput and baseline high limit;
- response ``[action_ts, action_ts + 60 min]``: averaged per block of B
  minutes counted from midnight of the day of its earliest valid reading.

Regime 1 means the baseline was at least 90% of the high limit. Each response
block contributes ``(block mean - baseline) * B / 60`` tonnes.

The windows are joined to the readings with an equi-join on (tag, time bin)
followed by the exact range test, never a join on tag alone. The window table
has four rows per anchor; Spark broadcasts it while it is small, and else
shuffles both sides on (tag, bin). Readings are first collapsed per configuration row and
instant (see :func:`millgain.operators.readings.valid_instants`), which leaves
the readings of a unit and hour in one partition. There the windowed rows are
combined into a few sums per anchor (see :func:`slot_sums`) before they are
shuffled, and every later step works on those.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.functions.timeseries import MINUTES_PER_DAY, epoch_minute, minute_to_ts, plus_minutes, range_bin, ts_literal

LOOKBACK = "lookback"
LOOKAHEAD = "lookahead"
ANCHOR = ["shift_start", "unit_id"]


def anchor_windows(anchors: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Both windows of every anchor: shift_start, unit_id, tag, unit_label, side, lo, hi (closed ranges)."""
    before = anchors.select(*ANCHOR, "tag", "unit_label", F.lit(LOOKBACK).alias("side"),
                            plus_minutes("batch_ts", -settings.lookback_minutes).alias("lo"),
                            F.col("batch_ts").alias("hi"))
    after = anchors.select(*ANCHOR, "tag", "unit_label", F.lit(LOOKAHEAD).alias("side"),
                           F.col("action_ts").alias("lo"),
                           plus_minutes("action_ts", settings.lookahead_minutes).alias("hi"))
    return before.unionByName(after)


def window_bins(windows: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per window and time bin it touches, the key of the binned range join."""
    b = settings.range_bin_minutes
    return windows.withColumn("bin", F.explode(F.sequence(range_bin("lo", b), range_bin("hi", b))))


@dataclass(frozen=True)
class WindowPlan:
    """The window table and the time span it covers."""

    bins: DataFrame
    lo: object
    hi: object

    def keys(self) -> DataFrame:
        """Distinct (tag, bin) pairs of the windows, for pre-filtering readings before a shuffle."""
        return self.bins.select("tag", "bin").distinct()

    def restrict(self, readings: DataFrame) -> DataFrame:
        """Readings inside the covered time span; a literal bound the scan can push down."""
        if self.lo is None:
            return readings.where(F.lit(False))
        bounded = readings.where(F.col("timestamp").between(ts_literal(self.lo), ts_literal(self.hi)))
        if "reading_date" in readings.columns:
            # A date-partitioned readings table: the same bounds prune whole folders.
            bounded = bounded.where(F.col("reading_date").between(F.lit(self.lo.date()), F.lit(self.hi.date())))
        return bounded


def plan_windows(windows: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> WindowPlan:
    """Write the binned window table to the shared work folder and find its time span.

    The span becomes a literal bound on the readings scan that the Parquet
    reader can push down. Whether the written table is broadcast is Spark's
    choice, by its size in bytes.
    """
    from millgain.sources.store import materialize

    bins = materialize(window_bins(windows, settings), "windows")
    span = bins.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return WindowPlan(bins, span["lo"], span["hi"])


def range_join(plan: WindowPlan, series: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows of ``series`` (with ``tag`` and ``timestamp``) inside each window of the same tag.

    Output: the window's shift_start, unit_id and side plus every column of
    ``series`` except ``tag`` and ``bin``; a row inside two windows appears
    twice. A ``bin`` that ``series`` has already is used as it is, so that a
    series partitioned by it stays where it is.
    """
    keyed = series if "bin" in series.columns else series.withColumn("bin", range_bin("timestamp", settings.range_bin_minutes))
    joined = keyed.join(plan.bins, ["tag", "bin"])
    cols = [c for c in series.columns if c not in ("tag", "bin")]
    return (joined.where((F.col("timestamp") >= F.col("lo")) & (F.col("timestamp") <= F.col("hi")))
            .select(*ANCHOR, "side", *cols))


def minute_sums(windowed_instants: DataFrame) -> DataFrame:
    """Collapse windowed valid instants to one row per anchor, side and minute."""
    return (windowed_instants.groupBy(*ANCHOR, "side", epoch_minute("timestamp").alias("minute"))
            .agg(F.sum("n").alias("n"), F.sum("sum_value").alias("sum_value"), F.sum("sum_hl").alias("sum_hl")))


def slot_sums(windowed_instants: DataFrame, block_minutes: int, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Like :func:`minute_sums`, with the minutes put together that every grouping into blocks keeps together.

    Lookback slots are the baseline's buckets. Response blocks count from some
    midnight, so their edges are whole multiples of the greatest width that
    divides both a block and a day; slots of that width never cross an edge or
    a midnight. ``minute`` is the slot's first minute. An anchor has a few
    slots, however densely its readings were sampled.
    """
    m = epoch_minute("timestamp")
    width = F.when(F.col("side") == LOOKBACK, settings.baseline_bucket_minutes).otherwise(gcd(int(block_minutes), MINUTES_PER_DAY))
    return (windowed_instants.groupBy(*ANCHOR, "side", (m - F.pmod(m, width)).alias("minute"))
            .agg(F.sum("n").alias("n"), F.sum("sum_value").alias("sum_value"), F.sum("sum_hl").alias("sum_hl")))


def regime_expr(settings: PlantSettings = DEFAULT_SETTINGS):
    """Regime 1 when baseline >= ratio * baseline_limit (ratio 0.9 by default), else 2."""
    return F.when(F.col("baseline") >= F.lit(settings.regime_ratio) * F.col("baseline_limit"), 1).otherwise(2).cast("int")


def window_groups(minutes: DataFrame, block_minutes: int, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Lookback quarter-hours and response blocks of every anchor, each with the anchor's baseline.

    One row per anchor, side and non-empty group: ``group_start``,
    ``mean_value``, ``mean_hl``, ``n_rows``, and the anchor's ``baseline``,
    ``baseline_limit`` (unweighted means of its quarter-hour means, null when
    the lookback is empty) and ``n_buckets``.

    Lookback groups are clock quarter-hours. Response blocks are B minutes
    wide and count from midnight of the date of the anchor's earliest response
    reading, so for B not dividing a day they differ from clock-aligned
    windows, and a response crossing midnight keeps the earlier origin. Block
    edges fall on whole minutes, so minute sums assign exactly.

    ``minutes`` holds sums per minute or per slot (see :func:`slot_sums`).
    Both windows of an anchor are handled in one pass partitioned by anchor:
    after these sums are shuffled once by anchor, the origin, the
    grouping, the baseline and the later per-anchor gain all reuse that
    partitioning.
    """
    per_anchor = Window.partitionBy(*ANCHOR)
    m = F.col("minute")
    is_back = F.col("side") == LOOKBACK
    first_response = F.min(F.when(~is_back, m)).over(per_anchor)
    origin = F.floor(first_response / F.lit(1440)) * F.lit(1440)
    bw = settings.baseline_bucket_minutes
    b = int(block_minutes)
    group = F.when(is_back, m - F.pmod(m, F.lit(bw))).otherwise(
        F.col("_origin") + F.floor((m - F.col("_origin")) / F.lit(b)) * F.lit(b))
    grouped = (minutes.withColumn("_origin", origin)
               .groupBy(*ANCHOR, "side", group.alias("_group"))
               .agg((F.sum("sum_value") / F.sum("n")).alias("mean_value"),
                    (F.sum("sum_hl") / F.sum("n")).alias("mean_hl"),
                    F.sum("n").alias("n_rows")))
    return grouped.select(
        *ANCHOR, "side", minute_to_ts("_group").alias("group_start"), "mean_value", "mean_hl", "n_rows",
        F.avg(F.when(is_back, F.col("mean_value"))).over(per_anchor).alias("baseline"),
        F.avg(F.when(is_back, F.col("mean_hl"))).over(per_anchor).alias("baseline_limit"),
        F.count(F.when(is_back, 1)).over(per_anchor).alias("n_buckets"))


def baseline_buckets(groups: DataFrame) -> DataFrame:
    """Per anchor and clock quarter-hour of the lookback: bucket_start, value_mean, hl_mean, n_rows."""
    return (groups.where(F.col("side") == LOOKBACK)
            .select(*ANCHOR, F.col("group_start").alias("bucket_start"), F.col("mean_value").alias("value_mean"),
                    F.col("mean_hl").alias("hl_mean"), "n_rows"))


def baseline_mean(groups: DataFrame) -> DataFrame:
    """Per anchor with lookback readings: baseline, baseline_limit and the number of quarter-hours."""
    return (groups.where(F.col("side") == LOOKBACK)
            .groupBy(*ANCHOR)
            .agg(F.first("baseline").alias("baseline"), F.first("baseline_limit").alias("baseline_limit"),
                 F.first("n_buckets").alias("n_buckets")))


def regime_classification(baseline: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each baseline with its regime."""
    return baseline.select(*ANCHOR, "baseline", "baseline_limit", regime_expr(settings).alias("regime"))


def response_blocks(groups: DataFrame) -> DataFrame:
    """Per anchor and non-empty response block: bloque, promedio_tph, promedio_hl."""
    return (groups.where(F.col("side") == LOOKAHEAD)
            .select(*ANCHOR, F.col("group_start").alias("bloque"), F.col("mean_value").alias("promedio_tph"),
                    F.col("mean_hl").alias("promedio_hl")))


def paired_windows(groups: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Response blocks of anchors that also have a baseline, with that baseline and regime."""
    return (groups.where((F.col("side") == LOOKAHEAD) & F.col("baseline").isNotNull())
            .select(*ANCHOR, F.col("group_start").alias("bloque"), F.col("mean_value").alias("promedio_tph"),
                    "baseline", "baseline_limit", regime_expr(settings).alias("regime")))


def block_gain(paired: DataFrame, block_minutes: int) -> DataFrame:
    """Tonnes gained per block: (promedio_tph - baseline) * B / 60."""
    gain = (F.col("promedio_tph") - F.col("baseline")) * F.lit(block_minutes) / F.lit(60.0)
    return paired.withColumn("block_gain", gain)


def unit_gain(gains: DataFrame) -> DataFrame:
    """Per scored anchor: regime, signed gain (sum of its block gains) and block count."""
    return (gains.groupBy(*ANCHOR, "regime")
            .agg(F.sum("block_gain").alias("gain"), F.count(F.lit(1)).alias("n_blocks")))


class Scoring:
    """The scoring steps for a set of anchors, built lazily and shared between jobs.

    Only :attr:`windows` runs work when first used: it writes the window
    table (four rows per anchor) to the shared work folder, which cuts the
    schedule's lineage, and finds the scan bounds. Everything else is a lazy DataFrame.
    """

    def __init__(self, anchors: DataFrame, readings: DataFrame, limits: DataFrame,
                 settings: PlantSettings = DEFAULT_SETTINGS):
        self.anchors = anchors
        self.readings = readings
        self.limits = limits
        self.settings = settings

    @cached_property
    def windows(self) -> WindowPlan:
        return plan_windows(anchor_windows(self.anchors, self.settings), self.settings)

    @cached_property
    def windowed(self) -> DataFrame:
        """Valid instants inside each window."""
        from millgain.operators.readings import valid_instants

        instants = valid_instants(self.windows.restrict(self.readings), self.limits, self.settings,
                                  keys=self.windows.keys())
        return range_join(self.windows, instants, self.settings)

    @cached_property
    def minutes(self) -> DataFrame:
        return minute_sums(self.windowed)

    def window_rows(self) -> DataFrame:
        """Valid readings of each window as weighted rows: anchor, side, timestamp, value, hl, weight."""
        from millgain.operators.readings import valid_readings

        rows = valid_readings(self.windows.restrict(self.readings), self.limits, self.settings,
                              keys=self.windows.keys())
        return range_join(self.windows, rows.select("tag", "timestamp", "value", "hl", "weight"), self.settings)

    def _block(self, minutes: int | None) -> int:
        if minutes is not None and minutes < 1:
            raise ValueError(f"block_minutes must be at least 1, got {minutes}")
        return self.settings.block_minutes if minutes is None else minutes

    def groups(self, block_minutes: int | None = None) -> DataFrame:
        b = self._block(block_minutes)
        return window_groups(slot_sums(self.windowed, b, self.settings), b, self.settings)

    @cached_property
    def buckets(self) -> DataFrame:
        return baseline_buckets(self.groups())

    @cached_property
    def baseline(self) -> DataFrame:
        return baseline_mean(self.groups())

    @cached_property
    def regimes(self) -> DataFrame:
        return regime_classification(self.baseline, self.settings)

    def blocks(self, block_minutes: int | None = None) -> DataFrame:
        return response_blocks(self.groups(block_minutes))

    def paired(self, block_minutes: int | None = None) -> DataFrame:
        return paired_windows(self.groups(block_minutes), self.settings)

    def block_gains(self, block_minutes: int | None = None) -> DataFrame:
        b = self._block(block_minutes)
        return block_gain(self.paired(b), b)

    def labels(self) -> DataFrame:
        """unit_label per anchor, from the measured window table."""
        return self.windows.bins.select(*ANCHOR, "unit_label").distinct()

    def unit_gains(self, block_minutes: int | None = None) -> DataFrame:
        """shift_start, unit_id, unit_label, regime, gain, n_blocks for every scored anchor."""
        return unit_gain(self.block_gains(block_minutes)).join(self.labels(), ANCHOR)
