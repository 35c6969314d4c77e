"""Approximate quantiles against exact ranks, and zone-free time arithmetic."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from millgain.functions import timeseries as ts
from millgain.operators import readings as rd
from millgain.plans import jobs
from millgain.sources.tables import StoredPlant


def test_quantiles_lie_within_the_rank_bound(spark, small_tables):
    t = StoredPlant(spark, small_tables)
    exact = (rd.complete_readings(t.input_tags, t.limits_tags).join(t.units.select("tag", "unit_id"), "tag")
             .groupBy("unit_id").agg(F.sort_array(F.collect_list("value")).alias("v")).collect())
    values = {r["unit_id"]: r["v"] for r in exact}
    got = jobs.valid_reading_quantiles(spark, small_tables).collect()
    assert {r["unit_id"] for r in got} == set(values)
    for r in got:
        v = values[r["unit_id"]]
        n = len(v)
        assert r["n_valid"] == n and r["p10"] <= r["p50"] <= r["p90"]
        for q, p in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r["unit_id"], q)


def test_time_helpers_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        # 2024-09-08 00:30 does not exist on Santiago's zoned clock; as a wall-clock value it is fine.
        value = datetime(2024, 9, 8, 0, 30, 12, 345678)
        df = spark.createDataFrame([(value,)], "t timestamp_ntz")
        row = df.select(ts.epoch_micros("t").alias("us"), ts.floor_minutes("t", 240).alias("shift"),
                        ts.minute_to_ts(ts.epoch_minute("t")).alias("minute"),
                        ts.plus_minutes("t", -60).alias("back")).first()
        assert row["us"] == int((value - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        assert row["shift"] == datetime(2024, 9, 8, 0, 0)
        assert row["minute"] == datetime(2024, 9, 8, 0, 30)
        assert row["back"] == datetime(2024, 9, 7, 23, 30, 12, 345678)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_quantiles_on_built_rows_with_odd_values(spark):
    """Invented readings: 1..200 t/h above threshold plus NaN, null, fault and duplicated-limit rows."""
    import os
    import tempfile

    from millgain.schemas import INPUT_TAGS, ISSUED, LIMITS_TAGS, RECOM_IMPLEMENTED, UNITS

    base = datetime(2024, 1, 1)
    rows = []
    for i in range(200):
        t = base + timedelta(minutes=i)
        rows += [("TPH_1", t, 156.0 + i), ("HL_1", t, 500.0)]
    t0 = datetime(2024, 1, 2)
    rows += [("TPH_1", t0, float("nan")), ("HL_1", t0, 500.0), ("TPH_1", t0.replace(hour=1), None),
             ("HL_1", t0.replace(hour=1), 500.0), ("TPH_1", t0.replace(hour=2), -1.0),
             ("HL_1", t0.replace(hour=2), 500.0), ("TPH_1", t0.replace(hour=3), 999.0),
             ("HL_1", t0.replace(hour=3), 500.0), ("LL_1", t0.replace(hour=3), 1.0), ("LL_1", t0.replace(hour=3), 1.0)]
    folder = tempfile.mkdtemp(prefix="quantile-plant-")
    tables = {"input_tags": (rows, INPUT_TAGS), "limits_tags": ([("TPH_1", "LL_1", "HL_1", 1)], LIMITS_TAGS),
              "units": ([(1, "TPH_1", "M1")], UNITS), "issued": ([], ISSUED), "recom_implemented": ([], RECOM_IMPLEMENTED)}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    row = jobs.valid_reading_quantiles(spark, folder).collect()[0]
    # 200 valid readings 156..355 plus 999 counted twice (two low-limit rows); NaN, null and -1 are not valid.
    values = sorted([156.0 + i for i in range(200)] + [999.0, 999.0])
    n = len(values)
    assert row["n_valid"] == n
    for q, p in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
        ranks = [i + 1 for i, x in enumerate(values) if x == p]
        assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (q, p)


def test_exact_median_against_brute_force(spark):
    """Invented values: groups of odd and even size, ties, nulls and one large group."""
    import random
    import statistics

    rnd = random.Random(7)
    groups = {1: [5.0], 2: [1.0, 9.0], 3: [2.0, 2.0, 2.0, 7.0], 4: [rnd.uniform(-50, 50) for _ in range(999)],
              5: [float(rnd.randint(0, 20)) for _ in range(20_000)], 6: [3.5, None, 1.5, None]}
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [(7, None)]
    df = spark.createDataFrame(rows, "k int, v double")
    for accuracy in (10, 1_000, 100_000):
        got = {r["k"]: r["median"] for r in jobs.exact_median(df, "k", "v", accuracy).collect()}
        for k, vs in groups.items():
            clean = [x for x in vs if x is not None]
            assert got[k] == statistics.median(clean), (accuracy, k)
        assert 7 not in got or got[7] is None
