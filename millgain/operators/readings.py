"""Aligning historian readings with their configuration and limits.

The historian stores every tag in one long table. A throughput reading is
*valid* for scoring when it exceeds its equipment's running threshold and a
high-limit sample exists at exactly the same instant. Duplicated configuration
rows, high-limit rows and low-limit rows all repeat a reading, and those
repeats reweight every later mean, so nothing here deduplicates.

Row-level results carry the low-limit repetition as an integer ``weight``
column instead of physical copies; :func:`expand_weight` turns it back into
rows where a job must list them. The scoring jobs use
:func:`valid_instants`, which collapses the readings per configuration row
and instant in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.config import DEFAULT_SETTINGS, PlantSettings
from millgain.functions.expressions import gated, is_number
from millgain.functions.timeseries import range_bin

CONFIG_COLUMNS = ["tagll", "taghl", "related_equipment"]
# Role of a stored tag for a configuration row: its throughput, high-limit or low-limit tag.
ROLE_THROUGHPUT, ROLE_HIGH, ROLE_LOW = 0, 1, 2
#: Time bins per row of the filter that keeps readings near a window: a day of hourly bins.
PACKED_BINS = 24


def tag_config_join(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Attach the configuration rows of each reading by exact tag match.

    One row per (reading, configuration row) pair with equal tags; a null tag
    matches nothing.
    """
    cfg = limits.select(F.col("tag").alias("_cfg_tag"), *CONFIG_COLUMNS)
    return (readings.join(cfg, readings["tag"] == cfg["_cfg_tag"])
            .select("tag", "timestamp", "value", *CONFIG_COLUMNS))


def limit_tag_samples(readings: DataFrame, limits: DataFrame, limit_column: str) -> DataFrame:
    """Readings of the tags named in ``limit_column`` of the configuration."""
    names = limits.where(F.col(limit_column).isNotNull()).select(F.col(limit_column).alias("tag")).distinct()
    return readings.join(names, "tag", "left_semi")


def high_limit_alignment(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Each configured reading with the high-limit sample(s) at the same instant.

    One row per matching high-limit sample (value kept as stored), or one row
    with ``hl`` null when there is none. Null timestamps never match.
    """
    base = tag_config_join(readings, limits)
    hl = (limit_tag_samples(readings, limits, "taghl")
          .select(F.col("tag").alias("taghl"), F.col("timestamp").alias("_hl_ts"), F.col("value").alias("hl")))
    joined = base.join(hl, (base["taghl"] == hl["taghl"]) & (base["timestamp"] == hl["_hl_ts"]), "left")
    return joined.select(base["tag"], base["timestamp"], base["value"], base["related_equipment"], hl["hl"])


def low_limit_counts(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Number of low-limit samples per (low-limit tag, instant), as ``tagll, timestamp, n_ll``."""
    ll = limit_tag_samples(readings, limits, "tagll").where(F.col("timestamp").isNotNull())
    return ll.groupBy(F.col("tag").alias("tagll"), "timestamp").agg(F.count(F.lit(1)).alias("n_ll"))


def low_limit_alignment(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Repeat each configured reading once per low-limit sample at the same instant (at least once)."""
    base = tag_config_join(readings, limits)
    counts = low_limit_counts(readings, limits)
    joined = base.join(counts, ["tagll", "timestamp"], "left")
    rep = F.greatest(F.coalesce(F.col("n_ll"), F.lit(0)), F.lit(1))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), rep.cast("int"))))
            .select("tag", "timestamp", "value", "related_equipment"))


def throughput_gate(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Configured readings with ``gated_value``: the value if above its threshold, else null."""
    base = tag_config_join(readings, limits)
    return base.select("tag", "timestamp", "value", "related_equipment",
                       gated(F.col("value"), F.col("related_equipment"), settings).alias("gated_value"))


def attach_limits(throughput: DataFrame, readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Pair gated throughput rows with high-limit samples and weigh them by low-limit repeats.

    ``throughput`` must hold ``timestamp``, ``value``, ``taghl`` and ``tagll``
    (plus any other columns, which are kept). Only high-limit samples that are
    numbers can make a valid reading, so the join is inner. The result has
    ``hl`` and ``weight`` = max(1, low-limit samples at the instant).
    """
    hl = (limit_tag_samples(readings, limits, "taghl").where(F.col("timestamp").isNotNull() & is_number(F.col("value")))
          .select(F.col("tag").alias("taghl"), "timestamp", F.col("value").alias("hl")))
    ll = low_limit_counts(readings, limits)
    return (throughput.join(hl, ["taghl", "timestamp"])
            .join(ll, ["tagll", "timestamp"], "left")
            .withColumn("weight", F.greatest(F.coalesce(F.col("n_ll"), F.lit(0)), F.lit(1)))
            .drop("n_ll"))


def gated_throughput(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Configured readings that pass the gate and are numbers, with their configuration."""
    g = gated(F.col("value"), F.col("related_equipment"), settings)
    return (tag_config_join(readings.where(F.col("timestamp").isNotNull()), limits)
            .withColumn("value", g)
            .where(is_number(F.col("value"))))


def valid_readings(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS,
                   keys: DataFrame | None = None) -> DataFrame:
    """Valid readings with multiplicity as ``weight``: tag, timestamp, value, hl, related_equipment, weight.

    ``keys`` optionally keeps only readings in some time bins, as in :func:`valid_instants`.
    """
    if keys is not None:
        readings = within_keys(readings, config_roles(limits), keys, settings)
    tput = gated_throughput(readings, limits, settings)
    return (attach_limits(tput, readings, limits)
            .select("tag", "timestamp", "value", "hl", "related_equipment", "weight"))


def expand_weight(df: DataFrame, weight: str = "weight") -> DataFrame:
    """Repeat each row ``weight`` times and drop the weight column."""
    return (df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(weight).cast("int"))))
            .drop("_copy", weight))


def complete_readings(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The valid readings as rows, repeats included: tag, timestamp, value, hl, related_equipment."""
    return expand_weight(valid_readings(readings, limits, settings))


def config_roles(limits: DataFrame) -> DataFrame:
    """Which configuration row each tag serves, and in which role.

    Equal configuration rows are one row here with their number in ``copies``,
    since each repeats readings on its own; ``cfg_id`` is a hash of the row's
    columns. The throughput tag has role 0, the high-limit tag role 1 and the
    low-limit tag role 2.
    """
    columns = ("tag", "tagll", "taghl", "related_equipment")
    distinct = limits.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    # The hash skips nulls, so each column's null flag goes in as well.
    cfg_id = F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])
    roles = distinct.select(
        cfg_id.alias("cfg_id"), F.col("tag").alias("cfg_tag"), "related_equipment", "copies",
        F.explode(F.array(
            F.struct(F.col("tag").alias("tag"), F.lit(ROLE_THROUGHPUT).alias("role")),
            F.struct(F.col("taghl").alias("tag"), F.lit(ROLE_HIGH).alias("role")),
            F.struct(F.col("tagll").alias("tag"), F.lit(ROLE_LOW).alias("role")),
        )).alias("r"))
    return (roles.select("cfg_id", "cfg_tag", "related_equipment", "copies", F.col("r.tag").alias("tag"),
                         F.col("r.role").alias("role"))
            .where(F.col("tag").isNotNull()))


def within_keys(readings: DataFrame, roles: DataFrame, keys: DataFrame | None,
                settings: PlantSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readings whose (tag, time bin) can serve a key (``tag, bin`` of throughput tags).

    The keys are translated to the stored tags of every role through the
    configuration, so one key set filters throughput and limit samples alike.
    They are packed into one row per tag and :data:`PACKED_BINS` bins, so the
    filter grows with the period and the number of tags but not with the
    number of windows or readings. It is broadcast, and no reading is shuffled
    for it.
    """
    if keys is None:
        return readings
    pack = F.floor(F.col("bin") / F.lit(PACKED_BINS))
    packed = (keys.join(roles.select(F.col("cfg_tag").alias("tag"), F.col("tag").alias("_raw")), "tag")
              .groupBy(F.col("_raw").alias("_tag"), pack.alias("_pack")).agg(F.collect_set("bin").alias("_bins")))
    wanted = ((F.col("tag") == F.col("_tag")) & (pack == F.col("_pack")) & F.array_contains("_bins", F.col("bin")))
    return (readings.withColumn("bin", range_bin("timestamp", settings.range_bin_minutes))
            .join(F.broadcast(packed), wanted, "left_semi").drop("bin"))


def _per_instant(readings: DataFrame, limits: DataFrame, settings: PlantSettings, keys: DataFrame | None) -> DataFrame:
    """Samples of every configuration row counted per instant, in one shuffle by throughput tag and time bin.

    ``a`` valid throughput samples with sum ``st``, ``b`` numeric high-limit
    samples with sum ``sh``, ``x`` other high-limit samples, ``c`` low-limit
    samples; the time ``bin``; and the configuration row's ``copies``, ``tag`` and ``taghl``.
    """
    roles = config_roles(limits)
    readings = within_keys(readings.where(F.col("timestamp").isNotNull()), roles, keys, settings)
    tagged = readings.join(roles, "tag")
    role = F.col("role")
    v = (F.when(role == ROLE_THROUGHPUT, gated(F.col("value"), F.col("related_equipment"), settings))
         .when(role == ROLE_HIGH, F.col("value")))
    # Neighbouring instants share a partition, so that windows meet them there and sums over time combine before a later shuffle.
    tagged = (tagged.select(F.col("cfg_tag").alias("tag"), range_bin("timestamp", settings.range_bin_minutes).alias("bin"),
                            "cfg_id", "timestamp", "role", v.alias("v"))
              .repartition("tag", "bin"))
    usable = F.coalesce(is_number(F.col("v")), F.lit(False))
    is_t = (role == ROLE_THROUGHPUT) & usable
    is_h = (role == ROLE_HIGH) & usable
    per_instant = (tagged.groupBy("tag", "bin", "cfg_id", "timestamp")
                   .agg(F.count(F.when(is_t, 1)).alias("a"), F.sum(F.when(is_t, F.col("v"))).alias("st"),
                        F.count(F.when(is_h, 1)).alias("b"), F.sum(F.when(is_h, F.col("v"))).alias("sh"),
                        F.count(F.when((role == ROLE_HIGH) & ~usable, 1)).alias("x"),
                        F.count(F.when(role == ROLE_LOW, 1)).alias("c")))
    names = roles.groupBy("cfg_id", "copies").agg(
        F.max(F.when(role == ROLE_HIGH, F.col("tag"))).alias("taghl"))
    return per_instant.where(F.col("a") > 0).join(names, "cfg_id")


def valid_instants(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS,
                   keys: DataFrame | None = None) -> DataFrame:
    """Valid readings collapsed per configuration row and instant.

    Returns ``tag, bin, timestamp, n, sum_value, sum_hl``: at an instant with ``a``
    valid throughput samples, ``b`` numeric high-limit samples and ``c``
    low-limit samples, the valid rows number ``a * b * max(c, 1)``; their
    value sum is ``sum(t) * b * max(c, 1)`` and their limit sum
    ``sum(h) * a * max(c, 1)``. Means over these sums equal means over the
    repeated rows, but the readings are shuffled only once, after a map-side
    combine, instead of once per limit join.

    ``keys`` (``tag, bin`` of throughput tags) keeps only readings in those
    time bins (see :func:`within_keys`), before anything is shuffled.
    """
    rep = F.greatest(F.col("c"), F.lit(1)) * F.col("copies")
    return (_per_instant(readings, limits, settings, keys).where(F.col("b") > 0)
            .select("tag", "bin", "timestamp",
                    (F.col("a") * F.col("b") * rep).alias("n"),
                    (F.col("st") * F.col("b") * rep).alias("sum_value"),
                    (F.col("sh") * F.col("a") * rep).alias("sum_hl")))


def unlimited_instants(readings: DataFrame, limits: DataFrame, settings: PlantSettings = DEFAULT_SETTINGS,
                       keys: DataFrame | None = None) -> DataFrame:
    """Readings that only lack a limit to be valid, collapsed per configuration row and instant.

    Returns ``tag, taghl, timestamp, n, sum_value``. A reading counts once for
    each high-limit sample at its instant that is no number, or once if there
    is no sample at all, and is repeated like a valid one.
    """
    without = F.when(F.col("b") + F.col("x") == 0, 1).otherwise(F.col("x"))
    rep = without * F.greatest(F.col("c"), F.lit(1)) * F.col("copies")
    return (_per_instant(readings, limits, settings, keys).where(F.col("taghl").isNotNull() & (rep > 0))
            .select("tag", "taghl", "timestamp", (F.col("a") * rep).alias("n"), (F.col("st") * rep).alias("sum_value")))
