"""Runnable jobs: each reads the plant tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters. The folder
holds one Parquet file or folder per table (``input_tags.parquet``,
``limits_tags.parquet``, ``units.parquet``, ``issued.parquet``,
``recom_implemented.parquet``, for the advice uptake ``advice_links.parquet``
and, for the stored-report jobs, ``gain_history.parquet``). Defaults of the run parameters (``now``,
``cutoff``) reproduce the documented example run of the plant data; a
scheduled deployment passes its own.

Computed figures are rounded with :func:`millgain.functions.expressions.report_round`;
stored and raw values pass through unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.functions.expressions import not_within_limits, report_round, running_threshold
from millgain.functions.timeseries import minutes_between
from millgain.operators import readings as rd
from millgain.operators import report as rpt
from millgain.operators import schedule as sch
from millgain.operators.windows import ANCHOR, LOOKAHEAD, LOOKBACK
from millgain.plans.shift_report import ShiftReport
from millgain.sources.tables import StoredPlant, read_table

# Clock of the example refresh run; a scheduled run passes the real time.
EXAMPLE_NOW = "2025-06-04 08:07:45"
# Mid-shift cutoff of the example run from a given cutoff.
EXAMPLE_CUTOFF = "2025-06-02 08:07:00"
# Cutoff of the example removal of stored rows.
EXAMPLE_REMOVAL_CUTOFF = "2025-06-02 08:00:00"


def as_datetime(value: datetime | str) -> datetime:
    """A run parameter given as text (``YYYY-MM-DD HH:MM:SS``) or datetime, as a datetime."""
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def _rounded(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[report_round(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def plant_report(spark: SparkSession, tables_dir: str, settings: PlantSettings = DEFAULT_SETTINGS,
                 since: datetime | str | None = None, **limits) -> ShiftReport:
    """The lazily built shift report over the plant tables in ``tables_dir``."""
    return ShiftReport(StoredPlant(spark, tables_dir), settings, since, **limits)


def schedule_report(spark: SparkSession, tables_dir: str, settings: PlantSettings = DEFAULT_SETTINGS) -> ShiftReport:
    """The shift report's schedule steps only; the readings table is not read."""
    return ShiftReport(StoredPlant(spark, tables_dir), settings)


# --------------------------------------------------------------------------- readings


def table_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historian readings with the declared schema, every stored row as it is."""
    return read_table(spark, tables_dir, "input_tags")


def tag_config_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with every configuration row of its tag (limit tags, equipment)."""
    t = StoredPlant(spark, tables_dir)
    return rd.tag_config_join(t.input_tags, t.limits_tags)


def high_limit_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured reading with the high-limit sample(s) at exactly the same instant, or null."""
    t = StoredPlant(spark, tables_dir)
    return rd.high_limit_alignment(t.input_tags, t.limits_tags)


def low_limit_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each configured reading repeated once per low-limit sample at its instant (at least once)."""
    t = StoredPlant(spark, tables_dir)
    return rd.low_limit_alignment(t.input_tags, t.limits_tags)


def throughput_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured readings with the value kept only above the equipment's running threshold."""
    t = StoredPlant(spark, tables_dir)
    return rd.throughput_gate(t.input_tags, t.limits_tags)


def complete_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid readings every window uses: gated throughput with a numeric high limit at the same instant."""
    t = StoredPlant(spark, tables_dir)
    return rd.complete_readings(t.input_tags, t.limits_tags)


def duplicate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag instants recorded more than once, with how many distinct values they carry (NaN counts once)."""
    r = read_table(spark, tables_dir, "input_tags").where(F.col("tag").isNotNull() & F.col("timestamp").isNotNull())
    return (r.groupBy("tag", "timestamp")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_distinct_values"))
            .where(F.col("n_rows") >= 2))


def _unit_config(t) -> DataFrame:
    """Configuration rows of catalogued unit tags; other tags never reach a per-unit view."""
    return t.limits_tags.join(t.units.select("tag"), "tag", "left_semi")


def _unit_readings(t) -> DataFrame:
    """Readings of unit throughput tags with a timestamp, tagged with the unit id."""
    return (t.input_tags.where(F.col("timestamp").isNotNull())
            .join(t.units.select("unit_id", "tag"), "tag"))


def missing_limit_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and day, throughput samples with no high-limit sample at the same instant.

    Throughput samples and high-limit samples (relabelled with the throughput
    tag they serve) are stacked and counted per tag and instant in one
    map-side-combined aggregation, instead of joining the two sides.
    """
    t = StoredPlant(spark, tables_dir)
    serves = (t.limits_tags.where(F.col("taghl").isNotNull() & F.col("tag").isNotNull())
              .select(F.col("taghl").alias("_hl"), "tag").distinct())
    readings = t.input_tags.where(F.col("timestamp").isNotNull())
    tput = (readings.join(t.units.select("tag"), "tag", "left_semi")
            .select("tag", "timestamp", F.lit(False).alias("_is_hl")))
    hl = (readings.join(serves, readings["tag"] == serves["_hl"])
          .select(serves["tag"], "timestamp", F.lit(True).alias("_is_hl")))
    per_instant = (tput.unionByName(hl).groupBy("tag", "timestamp")
                   .agg(F.count(F.when(~F.col("_is_hl"), 1)).alias("n"), F.max("_is_hl").alias("matched"))
                   .where(F.col("n") > 0))
    per_day = (per_instant.groupBy("tag", F.to_date("timestamp").alias("day"))
               .agg(F.sum("n").alias("n_readings"),
                    F.sum(F.when(~F.col("matched"), F.col("n")).otherwise(0)).alias("n_unmatched")))
    return per_day.join(t.units.select("tag", "unit_id"), "tag").select("unit_id", "day", "n_readings", "n_unmatched")


def reading_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and clock hour: samples that arrived, valid samples, and their mean."""
    from millgain.functions.timeseries import floor_minutes

    t = StoredPlant(spark, tables_dir)
    arrived = (_unit_readings(t).groupBy("unit_id", "tag", floor_minutes("timestamp", 60).alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("n_readings")))
    valid = (rd.valid_instants(t.input_tags, _unit_config(t))
             .groupBy("tag", floor_minutes("timestamp", 60).alias("hour_start"))
             .agg(F.sum("n").alias("n_valid"), (F.sum("sum_value") / F.sum("n")).alias("mean_valid")))
    return (arrived.join(valid, ["tag", "hour_start"], "left")
            .select("unit_id", "hour_start", "n_readings",
                    F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
                    report_round(F.col("mean_valid")).alias("mean_valid")))


def gated_out_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and day, the share of throughput samples failing the running threshold."""
    t = StoredPlant(spark, tables_dir)
    gate = rd.throughput_gate(t.input_tags.where(F.col("timestamp").isNotNull()), _unit_config(t))
    rows = gate.join(t.units.select("unit_id", "tag"), "tag")
    out = F.count(F.when(F.col("gated_value").isNull(), 1))
    return (rows.groupBy("unit_id", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), out.alias("n_gated_out"))
            .withColumn("share", report_round(F.col("n_gated_out") / F.col("n_rows"))))


def valid_reading_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per unit, approximate 10th, 50th and 90th percentiles of valid throughput.

    Quantiles come from mergeable summaries (``percentile_approx``), so a unit
    holding most readings is summarised in parallel; the rank error is at
    most ``n / accuracy``. Each returned value is an actual reading.
    """
    t = StoredPlant(spark, tables_dir)
    valid = rd.expand_weight(rd.valid_readings(t.input_tags, _unit_config(t)).join(t.units.select("tag", "unit_id"), "tag"))
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (valid.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("_q"))
            .select("unit_id", "n_valid", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def limit_config_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per configured tag: problems that silently change or suppress its scores."""
    t = StoredPlant(spark, tables_dir)
    cfg = t.limits_tags.where(F.col("tag").isNotNull())
    hl_names = cfg.where(F.col("taghl").isNotNull()).select(F.col("taghl").alias("tag")).distinct()
    seen = (t.input_tags.select("tag").join(hl_names, "tag", "left_semi").distinct()
            .select(F.col("tag").alias("taghl"), F.lit(True).alias("_seen")))
    units = t.units.groupBy("tag").agg(F.min("unit_id").alias("unit_id"), F.collect_set("unit_id").alias("_units"))
    rows = cfg.join(units, "tag", "left").join(seen, "taghl", "left")
    eq = F.col("related_equipment")
    return (rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first("unit_id", ignorenulls=True).alias("unit_id"),
        F.max(F.col("unit_id").isNotNull() & (eq.isNull() | ~F.array_contains("_units", eq))).alias("equipment_mismatch"),
        F.max(running_threshold(eq, DEFAULT_SETTINGS).isNull()).alias("no_threshold"),
        F.max(F.col("taghl").isNull()).alias("no_high_limit"),
        F.max(F.col("taghl").isNotNull() & F.col("_seen").isNull()).alias("hl_without_readings"))
        .select("tag", "n_rows", "unit_id",
                *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in
                  ("equipment_mismatch", "no_threshold", "no_high_limit", "hl_without_readings")]))


# --------------------------------------------------------------------------- schedule


def issued_since(spark: SparkSession, tables_dir: str, now: datetime | str = EXAMPLE_NOW,
                 hours: int = DEFAULT_SETTINGS.refresh_hours) -> DataFrame:
    """Issued rows from the default refresh cutoff on: ``hours`` before ``now``, cut to the minute."""
    return sch.issued_since(read_table(spark, tables_dir, "issued"), sch.refresh_cutoff(as_datetime(now), hours))


def distinct_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct batch times on the issued side and on the implemented side."""
    return sch.distinct_batches(read_table(spark, tables_dir, "issued"),
                                read_table(spark, tables_dir, "recom_implemented"))


def issued_vs_implemented(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct issue time paired with itself when implemented, else null."""
    return sch.issued_vs_implemented(read_table(spark, tables_dir, "issued"),
                                     read_table(spark, tables_dir, "recom_implemented"))


def ordered_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The issue schedule in ascending issue time."""
    return issued_vs_implemented(spark, tables_dir).orderBy("issued_ts")


def shift_last_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shift's batch: its latest implemented issue time, or null."""
    return sch.shift_last_batch(issued_vs_implemented(spark, tables_dir)).select("shift_start", "batch_ts")


def shift_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shift from the first to the last issued one, with its batch or null."""
    return sch.shift_gap_fill(issued_vs_implemented(spark, tables_dir)).select("shift_start", "batch_ts")


def closed_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts with a successor (the last one is withheld) and the successor's start."""
    return sch.closed_shifts(issued_vs_implemented(spark, tables_dir)).select("shift_start", "next_shift_start", "batch_ts")


def shift_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported shift's batch and whether it will show nulls, zeros or gains."""
    impl = read_table(spark, tables_dir, "recom_implemented")
    shifts = sch.closed_shifts(sch.issued_vs_implemented(read_table(spark, tables_dir, "issued"), impl))
    actionable = (impl.where(not_within_limits(F.col("entre_limites")) & F.col("created_at").isNotNull())
                  .select(F.col("created_at").alias("batch_ts")).distinct()
                  .withColumn("_actionable", F.lit(True)))
    status = (F.when(F.col("n_issue_times") == 0, "no_issue")
              .when(F.col("batch_ts").isNull(), "not_implemented")
              .when(F.col("_actionable").isNull(), "nothing_actionable")
              .otherwise("actionable"))
    return (shifts.join(actionable, "batch_ts", "left")
            .select("shift_start", "batch_ts", F.col("n_issue_times").cast("long").alias("n_issue_times"),
                    status.alias("status")))


def actionable_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implemented rows not already within limits, with the columns scoring uses."""
    return sch.actionable_recommendations(read_table(spark, tables_dir, "recom_implemented"))


def orphan_implementations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implemented rows that answer no issued batch and are therefore never reported."""
    impl = read_table(spark, tables_dir, "recom_implemented")
    issued = (read_table(spark, tables_dir, "issued").where(F.col("created_at").isNotNull())
              .select("created_at").distinct())
    return (impl.join(issued, "created_at", "left_anti")
            .select("id", "created_at", "updated_at", "n_molino", "entre_limites"))


def batch_implementation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issued batch: advice given, advice implemented and advice actionable."""
    issued = read_table(spark, tables_dir, "issued").where(F.col("created_at").isNotNull())
    impl = read_table(spark, tables_dir, "recom_implemented").where(F.col("created_at").isNotNull())
    given = (issued.groupBy(F.col("created_at").alias("batch_ts"))
             .agg(F.count_distinct("rec_id").alias("issued_rows"), F.count_distinct("n_molino").alias("units_advised")))
    act = not_within_limits(F.col("entre_limites"))
    done = (impl.groupBy(F.col("created_at").alias("batch_ts"))
            .agg(F.count(F.lit(1)).alias("implemented_rows"), F.count(F.when(act, 1)).alias("actionable_rows"),
                 F.count_distinct(F.when(act, F.col("n_molino"))).alias("units_acted")))
    return (given.join(done, "batch_ts", "left")
            .select("batch_ts", "issued_rows", "units_advised",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("implemented_rows", "actionable_rows", "units_acted")]))


def exact_median(df: DataFrame, key: str, value: str, accuracy: int = 100_000) -> DataFrame:
    """Exact median of ``value`` per ``key`` without gathering a whole group.

    Two ``percentile_approx`` values bracket the middle ranks (their rank
    error is at most ``n / accuracy``). Equal values are counted first; the
    counts below the bracket are only summed, and the few distinct values
    inside it are sorted with their counts to find the middle value, or the
    mean of the two middle values for an even count. Nulls are ignored.
    """
    d = 4.0 / accuracy
    vals = df.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_v"))
    stats = (vals.groupBy(key)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.percentile_approx("_v", [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("_b")))
    v, low, high = F.col("_v"), F.col("_b")[0], F.col("_b")[1]
    middle = (vals.groupBy(key, "_v").agg(F.count(F.lit(1)).alias("_c")).join(stats, key)
              .groupBy(key, "_n")
              .agg(F.coalesce(F.sum(F.when(v < low, F.col("_c"))), F.lit(0)).alias("_below"),
                   F.array_sort(F.collect_list(F.when((v >= low) & (v <= high), F.struct("_v", "_c")))).alias("_mid")))

    def ranked(rank):
        """The value at a rank: the last one before which fewer values lie."""
        start = F.struct(F.col("_below").alias("seen"), F.lit(None).cast("double").alias("found"))
        return F.aggregate("_mid", start, lambda s, x: F.struct(
            (s["seen"] + x["_c"]).alias("seen"),
            F.when(s["seen"] < rank, x["_v"]).otherwise(s["found"]).alias("found")), lambda s: s["found"])

    n = F.col("_n")
    return middle.select(key, ((ranked(F.floor((n + 1) / 2)) + ranked(F.floor(n / 2) + 1)) / 2).alias("median"))


def action_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, minutes from an issued batch to the operators' action (min, median, max).

    The median is exact and computed by :func:`exact_median`, which never
    gathers all of a unit's latencies in one task.
    """
    t = StoredPlant(spark, tables_dir)
    issued = t.issued.where(F.col("created_at").isNotNull()).select("created_at").distinct()
    rows = (t.recom_implemented.join(issued, "created_at", "left_semi")
            .join(t.units.select(F.col("unit_id").alias("n_molino")), "n_molino", "left_semi")
            .select(F.col("n_molino").alias("unit_id"), "updated_at",
                    minutes_between("created_at", "updated_at").alias("latency")))
    summary = (rows.groupBy("unit_id")
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count(F.when(F.col("updated_at").isNull(), 1)).alias("n_no_action"),
                    F.min("latency").alias("_min"), F.max("latency").alias("_max")))
    return (summary.join(exact_median(rows, "unit_id", "latency"), "unit_id", "left")
            .select("unit_id", "n_rows", "n_no_action", report_round(F.col("_min")).alias("min_minutes"),
                    report_round(F.col("median")).alias("median_minutes"),
                    report_round(F.col("_max")).alias("max_minutes")))


def shift_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actionable rows of each reported shift's chosen batch."""
    return schedule_report(spark, tables_dir).recommendations


def unit_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift recommendations with the unit's tag and label; unknown units dropped."""
    return schedule_report(spark, tables_dir).unit_rows


def unknown_unit_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actionable rows of chosen batches naming no catalogued unit, which are never scored."""
    r = schedule_report(spark, tables_dir)
    known = r.tables.units.select(F.col("unit_id").alias("n_molino"))
    return (r.recommendations.join(known, "n_molino", "left_anti")
            .select("shift_start", "batch_ts", "id", "n_molino", "updated_at"))


def first_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported shift and unit, when operators first acted on the chosen batch (the anchors)."""
    return schedule_report(spark, tables_dir).anchors


def cross_shift_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors whose response hour reaches the next shift or whose action precedes the issue time."""
    s = DEFAULT_SETTINGS
    a = schedule_report(spark, tables_dir).anchors
    past = minutes_between("shift_start", "action_ts") + F.lit(float(s.lookahead_minutes)) >= F.lit(float(s.shift_minutes))
    before = F.col("action_ts") < F.col("batch_ts")
    return (a.select(*ANCHOR, "batch_ts", "action_ts", past.alias("past_shift_end"), before.alias("before_issue"))
            .where(F.col("past_shift_end") | F.col("before_issue")))


# --------------------------------------------------------------------------- windows and scores


def _window_rows(spark: SparkSession, tables_dir: str, side: str) -> DataFrame:
    rows = plant_report(spark, tables_dir).scoring.window_rows()
    return rd.expand_weight(rows.where(F.col("side") == side)).select(*ANCHOR, "timestamp", "value", "hl")


def lookback_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's valid readings in the hour up to the batch's issue time."""
    return _window_rows(spark, tables_dir, LOOKBACK)


def lookahead_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's valid readings in the hour from the first action."""
    return _window_rows(spark, tables_dir, LOOKAHEAD)


def baseline_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's lookback readings averaged per clock quarter-hour."""
    return _rounded(plant_report(spark, tables_dir).scoring.buckets, ["value_mean", "hl_mean"])


def baseline_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor's baseline throughput and high limit: unweighted means of its quarter-hour means."""
    return _rounded(plant_report(spark, tables_dir).scoring.baseline, ["baseline", "baseline_limit"])


def regime_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each baseline's regime: 1 near the high limit (at least 90%), else 2."""
    return _rounded(plant_report(spark, tables_dir).scoring.regimes, ["baseline", "baseline_limit"])


def response_blocks(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """Each anchor's response readings averaged per B-minute block counted from midnight."""
    return _rounded(plant_report(spark, tables_dir).scoring.blocks(block_minutes), ["promedio_tph", "promedio_hl"])


def paired_windows(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """Response blocks of anchors that also have a baseline, with that baseline and regime."""
    return _rounded(plant_report(spark, tables_dir).scoring.paired(block_minutes),
                    ["promedio_tph", "baseline", "baseline_limit"])


def block_gain(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """Tonnes gained or lost per response block."""
    g = plant_report(spark, tables_dir).scoring.block_gains(block_minutes)
    return g.select(*ANCHOR, "bloque", report_round(F.col("block_gain")).alias("block_gain"))


def unit_gain(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """Every scored anchor's regime and signed gain in tonnes."""
    g = plant_report(spark, tables_dir).unit_gains(block_minutes)
    return g.select(*ANCHOR, "unit_label", "regime", report_round(F.col("gain")).alias("gain"))


def scored_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored unit and shift: batch, action, baseline, limit, regime, block count and gain."""
    return _rounded(plant_report(spark, tables_dir).scored_actions(), ["baseline", "baseline_limit", "gain"])


def unscored_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors that got no score, and which window lacked valid readings."""
    return plant_report(spark, tables_dir).unscored_actions()


def near_boundary_regimes(spark: SparkSession, tables_dir: str, band: float = 0.01) -> DataFrame:
    """Baselines within ``band`` of the 90% regime boundary, whose regime is fragile."""
    s = DEFAULT_SETTINGS
    r = plant_report(spark, tables_dir).scoring.regimes
    near = F.abs(F.col("baseline") - F.lit(s.regime_ratio) * F.col("baseline_limit")) <= F.lit(band) * F.abs(F.col("baseline_limit"))
    return _rounded(r.where(near).select(*ANCHOR, "baseline", "baseline_limit",
                                         (F.col("baseline") / F.col("baseline_limit")).alias("ratio"), "regime"),
                    ["baseline", "baseline_limit", "ratio"])


def block_size_sensitivity(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (15, 30, 60)) -> DataFrame:
    """Per unit, total gain under several response block sizes, from one shared window scan."""
    r = plant_report(spark, tables_dir)
    parts = [r.unit_gains(b).groupBy("unit_id").agg(F.sum("gain").alias("_g")).withColumn("_b", F.lit(b))
             for b in sizes]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy("unit_id")
            .agg(*[report_round(F.sum(F.when(F.col("_b") == b, F.col("_g")))).alias(f"total_b{b}") for b in sizes]))


def daily_unit_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored gains totalled per calendar day of the shift and unit."""
    g = plant_report(spark, tables_dir).unit_gains()
    return (g.groupBy(F.to_date("shift_start").alias("day"), "unit_id", "unit_label")
            .agg(report_round(F.sum("gain")).alias("total_gain"), F.count(F.lit(1)).alias("scored_shifts"),
                 F.count(F.when(F.col("regime") == 1, 1)).alias("regime1_shifts")))


def unit_gain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains over the whole period per unit and regime."""
    g = plant_report(spark, tables_dir).unit_gains()
    return (g.groupBy("unit_id", "regime", "unit_label")
            .agg(F.count(F.lit(1)).alias("scored_shifts"), F.sum("gain").alias("_t"))
            .select("unit_id", "regime", "unit_label", "scored_shifts", report_round(F.col("_t")).alias("total_gain"),
                    report_round(F.col("_t") / F.col("scored_shifts")).alias("mean_gain")))


def gain_by_action_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How scored gains vary with the hour of day at which operators acted."""
    r = plant_report(spark, tables_dir)
    g = r.unit_gains().join(r.anchors.select(*ANCHOR, "action_ts"), ANCHOR)
    return (g.groupBy("unit_id", F.hour("action_ts").alias("action_hour"))
            .agg(F.count(F.lit(1)).alias("n_scored"), report_round(F.avg("gain")).alias("mean_gain")))


# --------------------------------------------------------------------------- report


def shift_gain_report(spark: SparkSession, tables_dir: str, block_minutes: int = 60) -> DataFrame:
    """The per-shift, per-unit throughput gain report: one 27-column row per closed shift."""
    return plant_report(spark, tables_dir).report(block_minutes)


def custom_block_report(spark: SparkSession, tables_dir: str, block_minutes: int = 50) -> DataFrame:
    """The shift report with B-minute response blocks counted from midnight (50 by default)."""
    return plant_report(spark, tables_dir).report(block_minutes)


def report_since_cutoff(spark: SparkSession, tables_dir: str, cutoff: datetime | str = EXAMPLE_CUTOFF) -> DataFrame:
    """The report as a run from ``cutoff`` produces it: earlier issue times are ignored."""
    return plant_report(spark, tables_dir, since=as_datetime(cutoff)).report()


def gain_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of shifts with a batch: 26 regime-by-unit cells, zero by default."""
    r = plant_report(spark, tables_dir)
    return rpt.gain_pivot(r.wide())


def placeholder_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows of shifts without a batch: the timestamp and 26 nulls."""
    r = schedule_report(spark, tables_dir)
    empty = r.shifts.where(F.col("batch_ts").isNull()).select(F.col("shift_start").alias("TimeStamp"))
    return empty.select("TimeStamp", *[F.lit(None).cast("double").alias(c) for c in r.settings.report_cells])


def top_shifts_by_gain(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k shifts with the largest total gain across all units, ranked 1..k."""
    s = DEFAULT_SETTINGS
    rows = plant_report(spark, tables_dir).wide().where("has_batch")
    total = F.lit(0.0)
    for c in s.report_cells:
        total = total + F.col(c)
    order = [F.col("total").desc(), F.col("TimeStamp").asc()]
    top = rows.select("TimeStamp", total.alias("total")).orderBy(*order).limit(k)
    # The window runs over at most k rows that the limit has already gathered.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select("TimeStamp", report_round(F.col("total")).alias("total_gain"), rank.alias("rank"))


def report_unpivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored wide report as long rows of shift, unit, regime and gain."""
    return rpt.report_unpivot(read_table(spark, tables_dir, "gain_history"))


def duplicate_stored_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts stored more than once, with how many distinct versions they have."""
    s = DEFAULT_SETTINGS
    h = read_table(spark, tables_dir, "gain_history").where(F.col("TimeStamp").isNotNull())
    return (h.groupBy("TimeStamp")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(F.struct(*[F.col(c) for c in s.report_cells])).alias("n_versions"))
            .where(F.col("n_rows") >= 2))


def stored_vs_recomputed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where the stored report disagrees with a fresh computation of the same shift.

    Only the stored shifts are recomputed.
    """
    stored = read_table(spark, tables_dir, "gain_history")
    keys = stored.where(F.col("TimeStamp").isNotNull()).select(F.col("TimeStamp").alias("shift_start"))
    fresh = plant_report(spark, tables_dir, only_shifts=keys).report()
    return rpt.report_differences(stored, fresh)


def replace_from_cutoff(spark: SparkSession, tables_dir: str, cutoff: datetime | str = EXAMPLE_REMOVAL_CUTOFF) -> DataFrame:
    """The stored rows that survive removal from ``cutoff`` on: older and unstamped rows."""
    from millgain.sources.sinks import rows_before

    return rows_before(read_table(spark, tables_dir, "gain_history"), as_datetime(cutoff))


# --------------------------------------------------------------------------- further views


def regime_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, how often consecutive scored shifts switch between regime 1 and 2.

    A unit that keeps switching is operating around 90% of its high limit, where
    the regime, and with it the report cell, depends on small baseline changes.
    The window runs per unit over its scored shifts only (one row per shift).
    """
    g = plant_report(spark, tables_dir).unit_gains()
    prev = F.lag("regime").over(Window.partitionBy("unit_id").orderBy("shift_start"))
    marked = g.select("unit_id", "unit_label", "regime", prev.alias("_prev"))
    n = F.count(F.lit(1))
    switches = F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("regime")), 1))
    return (marked.groupBy("unit_id", "unit_label")
            .agg(n.alias("n_scored"), switches.alias("n_transitions"))
            .withColumn("transition_share",
                        report_round(F.when(F.col("n_scored") > 1, F.col("n_transitions") / (F.col("n_scored") - 1)))))


def batch_response_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reported shift with a batch: units advised, units acted on, and units whose response was measurable.

    Separates "the advice had no effect" from "the effect could not be
    measured": a unit counts as scored only when both its windows held valid
    readings.
    """
    r = plant_report(spark, tables_dir)
    chosen = r.shifts.where(F.col("batch_ts").isNotNull()).select("shift_start", "batch_ts")
    units = r.tables.units.select(F.col("unit_id").alias("n_molino"))
    advised = (r.tables.issued.join(units, "n_molino", "left_semi")
               .groupBy(F.col("created_at").alias("batch_ts")).agg(F.count_distinct("n_molino").alias("units_advised")))
    acted = r.anchors.groupBy("shift_start").agg(F.count(F.lit(1)).alias("units_acted"))
    scored = r.unit_gains().groupBy("shift_start").agg(F.count(F.lit(1)).alias("units_scored"))
    return (chosen.join(advised, "batch_ts", "left").join(acted, "shift_start", "left").join(scored, "shift_start", "left")
            .select("shift_start", "batch_ts",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("units_advised", "units_acted", "units_scored")]))


def unit_uptake_by_variable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit and advised setpoint variable, how much of the issued advice operators acted on.

    A recommendation counts as acted on when a link leads from it to an
    operator's log row that was not already within limits. Copies of a
    recommendation, further links and further actions count once. Advice for
    unknown units is left out; advice without a variable forms its own group.
    ``share`` is the plain ratio, not rounded.
    """
    t = StoredPlant(spark, tables_dir)
    advice = t.issued.select("rec_id", F.col("n_molino").alias("unit_id"), "variable").dropDuplicates(["rec_id"])
    actions = t.recom_implemented.where(not_within_limits(F.col("entre_limites"))).select(F.col("id").alias("log_id"))
    acted = t.advice_links.join(actions, "log_id", "left_semi").select("rec_id", F.lit(1).alias("acted")).distinct()
    counts = (advice.join(acted, "rec_id", "left").groupBy("unit_id", "variable")
              .agg(F.count(F.lit(1)).alias("n_issued"), F.count("acted").alias("n_acted")))
    return (counts.join(t.units.select("unit_id", "unit_label"), "unit_id")
            .select("unit_id", "unit_label", "variable", "n_issued", "n_acted",
                    (F.col("n_acted") / F.col("n_issued")).alias("share")))
