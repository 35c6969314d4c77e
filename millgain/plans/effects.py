"""Jobs that ask what came of the advice: outcomes per recommendation, paying mixes, stoppages and sensor faults.

Like the other jobs, each takes ``(spark, tables_dir)``. Response blocks have
60 minutes, and gains are in tonnes, not rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS
from millgain.functions.expressions import not_within_limits
from millgain.functions.timeseries import epoch_minute, minutes_between, plus_minutes, range_bin
from millgain.operators import readings as rd
from millgain.operators import schedule as sch
from millgain.operators import windows as win
from millgain.operators.windows import ANCHOR
from millgain.plans.jobs import exact_median, plant_report
from millgain.sources.store import materialize
from millgain.sources.tables import StoredPlant

#: Highest equipment number with a running threshold.
LAST_EQUIPMENT = 13
#: A reading above this multiple of its high limit can only come from a faulty sensor.
FAULT_RATIO = 2


def recommendation_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recommendation with the operators' action on it and the unit's gain after the batch.

    Links attribute actions to a recommendation; rows already within limits
    are no actions. The earliest action gives the applied value. Regime and
    gain belong to the batch and unit, so recommendations of one batch for one
    unit share them. Unlike in the shift report, every batch is scored. They
    are null without an action or without valid readings in both windows.
    """
    t = StoredPlant(spark, tables_dir)
    advice = t.issued.select("rec_id", "created_at", "n_molino", "variable", "val_recommended").dropDuplicates(["rec_id"])
    log = (t.recom_implemented.where(not_within_limits(F.col("entre_limites")))
           .select(F.col("id").alias("log_id"), "updated_at", "val_actual"))
    earliest = F.min(F.when(F.col("updated_at").isNotNull(), F.struct("updated_at", "log_id", "val_actual")))
    actions = (t.advice_links.where(F.col("rec_id").isNotNull()).distinct().join(log, "log_id")
               .groupBy("rec_id").agg(F.count(F.lit(1)).alias("n"), earliest.alias("first")))

    # Each batch takes the place of a shift, so that all of them are scored.
    batches = t.issued.select(F.col("created_at").alias("shift_start"), F.col("created_at").alias("batch_ts")).distinct()
    anchors = sch.first_action(sch.unit_lookup(sch.shift_recommendations(batches, t.recom_implemented), t.units))
    gains = win.Scoring(anchors, t.input_tags, t.limits_tags).unit_gains().select(
        F.col("shift_start").alias("created_at"), F.col("unit_id").alias("n_molino"), "regime", "gain")
    acted = F.col("n").isNotNull()
    return (advice.join(actions, "rec_id", "left").join(gains, ["created_at", "n_molino"], "left")
            .select("rec_id", "created_at", "n_molino", "variable", "val_recommended",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n_actions"),
                    F.col("first.updated_at").alias("action_ts"), F.col("first.val_actual").alias("applied_value"),
                    F.when(acted, F.col("regime")).alias("regime"), F.when(acted, F.col("gain")).alias("gain")))


def gain_by_action_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regime and combination of acted-on setpoints: cases, their median gain and the share that gained.

    A case is a batch and unit with a gain. Its mix lists the distinct
    variables of its acted-on recommendations, and it counts under that full
    mix only.
    """
    scored = recommendation_outcomes(spark, tables_dir).where(F.col("gain").isNotNull())
    cases = (scored.groupBy("created_at", "n_molino")
             .agg(F.first("regime").alias("regime"), F.first("gain").alias("gain"),
                  F.array_sort(F.collect_set("variable")).alias("mix"))
             .select(F.struct("regime", "mix").alias("kind"), "gain"))
    # Written once: the median compares gains with bounds taken from the same gains.
    cases = materialize(cases, "action-mixes")
    counts = cases.groupBy("kind").agg(F.count(F.lit(1)).alias("n_cases"),
                                       F.avg((F.col("gain") > 1e-6).cast("double")).alias("share_positive"))
    return (counts.join(exact_median(cases, "kind", "gain"), "kind")
            .select("kind.regime", "kind.mix", "n_cases", F.col("median").alias("median_gain"), "share_positive"))


def unit_stoppages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stoppage of a unit, and how many scored response hours it falls into.

    A stoppage is a run of instants at which no reading exceeds the running
    threshold; faulty readings (null, NaN or negative) say nothing, and a gap
    in the readings does not end it. Runs are found within each unit's days
    first, and only those are put together over time, so that no task sorts
    all readings of a unit.
    """
    report = plant_report(spark, tables_dir)
    t, width = report.tables, DEFAULT_SETTINGS.range_bin_minutes
    scored = report.unit_gains().select(*ANCHOR).join(report.anchors.select(*ANCHOR, "action_ts"), ANCHOR)
    hours = scored.select("unit_id", "shift_start", F.col("action_ts").alias("lo"),
                          plus_minutes("action_ts", DEFAULT_SETTINGS.lookahead_minutes).alias("hi"))
    responses = (win.window_bins(hours).groupBy("unit_id", "bin")
                 .agg(F.collect_list(F.struct("shift_start", "lo", "hi")).alias("responses")))

    usable = t.input_tags.where(F.col("timestamp").isNotNull() & (F.col("value") >= 0) & ~F.isnan("value"))
    instants = (rd.throughput_gate(usable, t.limits_tags).where(F.col("related_equipment") <= LAST_EQUIPMENT)
                .join(t.units.select("unit_id", "tag"), "tag")
                .groupBy("unit_id", "timestamp").agg(F.max(F.col("gated_value").isNotNull()).alias("running"))
                .withColumns({"day": F.to_date("timestamp"), "bin": range_bin("timestamp", width)}))
    hit = F.transform(F.filter("responses", lambda r: F.col("timestamp").between(r["lo"], r["hi"])),
                      lambda r: r["shift_start"])

    def numbered(rows: DataFrame, by: list[str], time: str) -> DataFrame:
        """Number the runs of equal ``running`` within a partition."""
        order = Window.partitionBy(*by).orderBy(time)
        changed = (~F.col("running").eqNullSafe(F.lag("running").over(order))).cast("long")
        return rows.withColumn("_changed", changed).withColumn("run", F.sum("_changed").over(order))

    daily = (numbered(instants.join(responses, ["unit_id", "bin"], "left"), ["unit_id", "day"], "timestamp")
             .groupBy("unit_id", "day", "run", "running")
             .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("n"),
                  F.flatten(F.collect_set(hit)).alias("hits")))
    runs = (numbered(daily, ["unit_id"], "start_ts").groupBy("unit_id", "run", "running")
            .agg(F.min("start_ts").alias("start_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n_instants"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_responses")))
    restart = F.lead("start_ts").over(Window.partitionBy("unit_id").orderBy("start_ts"))
    return (runs.withColumn("restart_ts", restart).where(~F.col("running"))
            .select("unit_id", "start_ts", "last_ts", "restart_ts",
                    minutes_between("start_ts", "restart_ts").alias("minutes"), "n_instants", "n_responses"))


def fault_distorted_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored gains whose windows hold impossible readings, with and without those readings.

    No mill runs at twice its high limit, but the report averages such stuck
    values like any other. ``clean_regime`` and ``clean_gain`` leave them out;
    both are null when a window has no other reading.
    """
    block = DEFAULT_SETTINGS.block_minutes
    suspect = F.col("value") > FAULT_RATIO * F.col("hl")
    minutes = materialize(
        plant_report(spark, tables_dir).scoring.window_rows()
        .groupBy(*ANCHOR, "side", epoch_minute("timestamp").alias("minute"), suspect.alias("suspect"))
        .agg(F.sum("weight").alias("n"), F.sum(F.col("value") * F.col("weight")).alias("sum_value"),
             F.sum(F.col("hl") * F.col("weight")).alias("sum_hl")), "window-minutes")
    faults = minutes.where("suspect").groupBy(*ANCHOR).agg(F.sum("n").alias("n_suspect"))
    touched = minutes.join(faults, ANCHOR, "left_semi")

    def gains(rows: DataFrame) -> DataFrame:
        return win.unit_gain(win.block_gain(win.paired_windows(win.window_groups(rows, block)), block))

    clean = gains(touched.where(~F.col("suspect"))).select(
        *ANCHOR, F.col("regime").alias("clean_regime"), F.col("gain").alias("clean_gain"))
    return (gains(touched).join(faults, ANCHOR).join(clean, ANCHOR, "left")
            .select(*ANCHOR, "n_suspect", "regime", "gain", "clean_regime", "clean_gain"))
