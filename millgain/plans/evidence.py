"""Jobs that ask how far the reported gains can be trusted: controls, chance, missing limits and units of measure.

Like the other jobs, each takes ``(spark, tables_dir)``. Response blocks have
60 minutes, and gains are in tonnes, not rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS
from millgain.functions.expressions import is_number
from millgain.functions.timeseries import range_bin
from millgain.operators import readings as rd
from millgain.operators import windows as win
from millgain.operators.windows import ANCHOR
from millgain.plans.jobs import exact_median, plant_report
from millgain.sources.store import materialize
from millgain.sources.tables import read_table

#: Resamples behind each interval, and how many of them one row of work makes.
RESAMPLES = 10_000
PER_ROW = 100


def control_adjusted_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, its gains after operators acted on it, against its changes while only other units were acted on.

    In a shift with actions, every unit without any logged row for the batch is
    a control, scored as if it had been acted on when the first unit was. If
    throughput rises as much on its own, the advice earned nothing. ``p_above``
    is the share of all pairs of an acted and a control score that the acted
    one wins; it comes from counts in order of the gains, not from pairs.
    """
    report = plant_report(spark, tables_dir)
    acted = report.anchors.withColumn("acted", F.lit(True))
    # The catalogue has one row per unit of the plant.
    units = [F.struct(*[F.lit(v).alias(c) for c, v in row.asDict().items()])
             for row in report.tables.units.select("unit_id", "tag", "unit_label").collect()]
    if not units:
        units = [F.struct(F.lit(None).cast("int").alias("unit_id"), F.lit("").alias("tag"), F.lit("").alias("unit_label"))]
    logged = report.tables.recom_implemented.select(F.col("created_at").alias("batch_ts"), F.col("n_molino").alias("unit_id"))
    controls = (report.anchors.groupBy("shift_start", "batch_ts").agg(F.min("action_ts").alias("action_ts"))
                .select("*", F.inline(F.array(*units))).join(logged, ["batch_ts", "unit_id"], "left_anti")
                .withColumn("acted", F.lit(False)))
    anchors = materialize(acted.unionByName(controls), "control-anchors")
    scoring = win.Scoring(anchors, report.tables.input_tags, report.tables.limits_tags, report.settings)
    scores = materialize(
        scoring.unit_gains().join(anchors.select(*ANCHOR, "acted"), ANCHOR)
        .select("unit_id", "unit_label", "acted", F.struct("unit_id", "acted").alias("kind"), "gain"), "control-scores")

    medians = exact_median(scores, "kind", "gain").select("kind.*", "median")
    counts = scores.groupBy("unit_id", "unit_label", "acted").agg(F.count(F.lit(1)).alias("n")).join(medians, ["unit_id", "acted"])
    of_kind = {"acted": F.col("acted"), "control": ~F.col("acted")}
    table = counts.groupBy("unit_id", "unit_label").agg(
        *[F.coalesce(F.max(F.when(is_kind, F.col("n"))), F.lit(0)).alias(f"n_{kind}") for kind, is_kind in of_kind.items()],
        *[F.max(F.when(is_kind, F.col("median"))).alias(f"{kind}_gain") for kind, is_kind in of_kind.items()])

    levels = scores.groupBy("unit_id", F.round("gain", 6).alias("level")).agg(
        F.count_if("acted").alias("n_acted"), F.count_if(~F.col("acted")).alias("n_control"))
    below = Window.partitionBy("unit_id").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    won = (levels.withColumn("beaten", F.coalesce(F.sum("n_control").over(below), F.lit(0)) + F.col("n_control") / 2)
           .groupBy("unit_id").agg(F.sum(F.col("n_acted") * F.col("beaten")).alias("won")))
    pairs = F.col("n_acted") * F.col("n_control")
    return table.join(won, "unit_id").select(
        "unit_id", "unit_label", "n_acted", "n_control", "acted_gain", "control_gain",
        (F.col("acted_gain") - F.col("control_gain")).alias("effect"), F.when(pairs > 0, F.col("won") / pairs).alias("p_above"))


def _resampled_means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means of resamples with replacement; equal resamples give equal means to the last bit."""
    for batch in batches:
        means = []
        for values, turn in zip(batch.column("gains"), batch.column("turn").to_pylist()):
            gains = np.array(values.values)
            drawn = np.random.default_rng([len(gains), turn]).multinomial(len(gains), np.full(len(gains), 1 / len(gains)), PER_ROW)
            means.append((drawn * gains).sum(axis=1) / len(gains))
        yield pa.RecordBatch.from_pydict({"scope": batch.column("scope"), "means": pa.array(means, pa.list_(pa.float64()))})


def resampled_interval(gains: DataFrame) -> DataFrame:
    """Per ``scope`` of ``gains`` (scope, gain): the mean, its 95 % bootstrap interval and the share of means above zero.

    A scope has one gain per shift at most, so its sorted gains travel as one
    array, and the resampling is spread over the cluster. The seeds depend on
    the turn only, so results do not change with the order of the rows.
    """
    scopes = gains.groupBy("scope").agg(F.count("gain").alias("n"), F.avg("gain").alias("mean_gain"),
                                        F.sort_array(F.collect_list("gain")).alias("gains")).where("n > 0")
    scopes = materialize(scopes, "resampled-scopes")
    turns = scopes.select("scope", "gains", F.explode(F.sequence(F.lit(1), F.lit(RESAMPLES // PER_ROW))).alias("turn"))
    means = (turns.repartition("scope", "turn").mapInArrow(_resampled_means, "scope string, means array<double>")
             .groupBy("scope").agg(F.sort_array(F.flatten(F.collect_list("means"))).alias("means")))

    def quantile(share: float):
        return F.element_at("means", int(np.ceil(share * RESAMPLES)))

    positive = F.size(F.filter("means", lambda m: m > 0)) / RESAMPLES
    return scopes.join(means, "scope").select("scope", "n", "mean_gain", quantile(0.025).alias("low"),
                                              quantile(0.975).alias("high"), positive.alias("p_positive"))


def gain_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the mean gain of each unit, and of the plant per shift, is distinguishable from chance."""
    gains = materialize(plant_report(spark, tables_dir).unit_gains().select(*ANCHOR, "gain"), "unit-gains")
    plant = gains.groupBy("shift_start").agg(F.sum("gain").alias("gain")).select(F.lit("plant").alias("scope"), "gain")
    return resampled_interval(gains.select(F.col("unit_id").cast("string").alias("scope"), "gain").unionByName(plant))


def last_known_limits(instants: DataFrame, samples: DataFrame) -> DataFrame:
    """``instants`` (taghl, timestamp, ...) with ``limit``, the latest one of ``samples`` (taghl, timestamp, limit) till then.

    An as-of join in two steps: within the hour by a window over both, and from
    earlier hours by the last sample of each hour. No tag is sorted as a whole.
    """
    width = DEFAULT_SETTINGS.range_bin_minutes
    one = samples.groupBy("taghl", "timestamp").agg(F.max("limit").alias("limit")).withColumn("bin", range_bin("timestamp", width))
    wanted = instants.withColumn("bin", range_bin("timestamp", width))
    hours = one.groupBy("taghl", "bin").agg(F.max_by("limit", "timestamp").alias("last")).unionByName(
        wanted.select("taghl", "bin").distinct().withColumn("last", F.lit(None).cast("double")))
    earlier = Window.partitionBy("taghl").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    # One row per tag and hour, so this window stays small however many samples there are.
    carried = (hours.groupBy("taghl", "bin").agg(F.max("last").alias("last"))
               .withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).drop("last"))
    near = one.join(wanted.select("taghl", "bin").distinct(), ["taghl", "bin"], "left_semi")
    within = Window.partitionBy("taghl", "bin").orderBy("timestamp", F.col("wanted").asc())
    both = (near.withColumn("wanted", F.lit(False)).unionByName(
        wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
        .withColumn("limit", F.last("limit", ignorenulls=True).over(within)))
    return (both.where("wanted").join(carried, ["taghl", "bin"])
            .select(*instants.columns, F.coalesce("limit", "carried").alias("limit")))


def limit_asof_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors whose gain would change if readings without a limit at their instant used the last known one.

    The report drops such readings. ``n_recovered`` counts them over both
    windows of the anchor; ``new_regime`` and ``new_gain`` are the score with
    them, next to the reported one.
    """
    report = plant_report(spark, tables_dir)
    scoring, t, block = report.scoring, report.tables, report.settings.block_minutes
    instants = materialize(rd.unlimited_instants(
        scoring.windows.restrict(t.input_tags), t.limits_tags, report.settings, keys=scoring.windows.keys()), "unlimited-instants")
    samples = (rd.limit_tag_samples(t.input_tags, t.limits_tags, "taghl")
               .where(F.col("timestamp").isNotNull() & is_number(F.col("value")))
               .select(F.col("tag").alias("taghl"), "timestamp", F.col("value").alias("limit")))
    recovered = last_known_limits(instants, samples).where(F.col("limit").isNotNull()).select(
        "tag", "timestamp", "n", "sum_value", (F.col("limit") * F.col("n")).alias("sum_hl"))
    added = materialize(win.minute_sums(win.range_join(scoring.windows, recovered, report.settings)), "recovered-minutes")

    counts = added.groupBy(*ANCHOR).agg(F.sum("n").alias("n_recovered"))
    known = materialize(scoring.minutes.join(counts, ANCHOR, "left_semi"), "known-minutes")

    def gains(minutes: DataFrame, prefix: str) -> DataFrame:
        scored = win.unit_gain(win.block_gain(win.paired_windows(win.window_groups(minutes, block)), block))
        return scored.select(*ANCHOR, F.col("regime").alias(f"{prefix}regime"), F.col("gain").alias(f"{prefix}gain"))

    merged = (known.unionByName(added).groupBy(*ANCHOR, "side", "minute")
              .agg(*[F.sum(c).alias(c) for c in ("n", "sum_value", "sum_hl")]))
    return counts.join(gains(known, ""), ANCHOR, "left").join(gains(merged, "new_"), ANCHOR, "left").select(
        *ANCHOR, "n_recovered", "regime", "gain", "new_regime", "new_gain")


def unit_of_measure_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each unit's limit tags share the unit of measure of its throughput, and the scores that hang on it.

    The tag registry gives the quantity of each tag and its factor to the base
    unit. ``factor`` turns limit values into the throughput's unit; it is null
    unless both tags measure one quantity. ``n_regime_changed`` counts the
    unit's scores whose regime differs with converted high limits.
    """
    report = plant_report(spark, tables_dir)
    registry = read_table(spark, tables_dir, "tag_registry")
    limit_tags = (report.tables.limits_tags.select("tag", F.inline(F.array(*[
        F.struct(F.col(c).alias("limit_tag"), F.lit(c == "taghl").alias("high")) for c in ("taghl", "tagll")])))
        .where(F.col("limit_tag").isNotNull()).groupBy("tag", "limit_tag").agg(F.bool_or("high").alias("is_high")))

    def registered(tag: str, prefix: str) -> DataFrame:
        usable = is_number(F.col("to_base")) & (F.col("to_base") > 0) & (F.col("to_base") < float("inf"))
        return registry.select(F.col("tag").alias(tag), F.col("uom").alias(f"{prefix}uom"), F.col("quantity").alias(f"{prefix}quantity"),
                               F.when(usable, F.col("to_base")).alias(f"{prefix}to_base"))

    factor = F.when(F.col("quantity") == F.col("limit_quantity"), F.col("limit_to_base") / F.col("to_base"))
    pairs = (report.tables.units.select("unit_id", "tag").join(limit_tags, "tag")
             .join(registered("tag", ""), "tag", "left").join(registered("limit_tag", "limit_"), "limit_tag", "left")
             .select("unit_id", "limit_tag", "is_high", "uom", "limit_uom", factor.alias("factor")))
    scores = report.scored_actions().select("unit_id", "baseline", "baseline_limit", F.col("regime").alias("scored_regime"))
    converted = pairs.join(scores, "unit_id", "left").withColumn("baseline_limit", F.col("baseline_limit") * F.col("factor"))
    changed = F.count_if(win.regime_expr(report.settings) != F.col("scored_regime"))
    return converted.groupBy(*pairs.columns).agg(F.count("scored_regime").alias("n_scored"), changed.alias("changed")).select(
        "unit_id", "limit_tag", "is_high", "uom", "limit_uom", "factor",
        F.coalesce(F.abs(F.col("factor") - 1) <= 1e-9, F.lit(False)).alias("comparable"), "n_scored",
        F.when(F.col("is_high") & F.col("factor").isNotNull(), F.col("changed")).alias("n_regime_changed"))
