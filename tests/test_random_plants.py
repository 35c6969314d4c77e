"""Random small plants, odd rows included, against the plain SQL statement of the report.

Every table here is generated by a seeded random generator for the test.
"""

import os
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from compare import diff_rows, duck_rows, spark_rows
from millgain.plans import duckdb_sql, jobs
from millgain.schemas import INPUT_TAGS, ISSUED, LIMITS_TAGS, RECOM_IMPLEMENTED, UNITS

START = datetime(2024, 3, 1)


def _plant(seed: int):
    rnd = random.Random(seed)
    units = [(u, f"T{u}", "MUN" if u == 13 else f"M{u}") for u in (1, 2, 9, 13)]
    limits = [(f"T{u}", f"L{u}", f"H{u}", eq) for u, eq in ((1, 1), (2, 2), (9, 8), (13, 13))]
    limits += [("T2", "L2", "H2", 2), ("T9", None, "H9", None), ("X1", "L1", "H1", 14)]
    readings = []
    for u, base in ((1, 160), (2, 170), (9, 165), (13, 720)):
        t = START
        while t < START + timedelta(hours=30):
            t += timedelta(seconds=rnd.choice([30, 60, 90, 300]) + rnd.choice([0, 0, 0.25]))
            v = base + rnd.uniform(-15, 25)
            roll = rnd.random()
            if roll < 0.02:
                v = float("nan")
            elif roll < 0.04:
                v = None
            elif roll < 0.05:
                v = -1.0
            readings.append((f"T{u}", t, v))
            if rnd.random() < 0.8:
                readings.append((f"H{u}", t, base * 1.1 + rnd.uniform(-5, 5) if rnd.random() > 0.02 else None))
            if rnd.random() < 0.25:
                readings.extend([(f"L{u}", t, 1.0)] * rnd.choice([1, 1, 2]))
            if rnd.random() < 0.01:
                readings.append((f"T{u}", t, v))
    readings += [(None, START, 200.0), ("T1", None, 200.0), ("t1", START + timedelta(hours=1), 200.0)]
    issued, implemented, rec, rid = [], [], 1, 1
    for k in range(rnd.randint(6, 14)):
        batch = START + timedelta(minutes=15 * rnd.randint(4, 110))
        for _ in range(rnd.randint(1, 4)):
            issued.append((rec, batch, rnd.choice([1, 2, 9, 13, 14, None]), "feed_rate", 1.0, 2.0))
            rec += 1
        if rnd.random() < 0.7:
            for _ in range(rnd.randint(1, 4)):
                acted = batch + timedelta(minutes=rnd.randint(-30, 150)) if rnd.random() > 0.1 else None
                implemented.append((rid, batch, acted, 1.0, "x", rnd.choice([1, 2, 9, 13, 14, None]),
                                    rnd.choice([False, False, True, None])))
                rid += 1
    implemented.append((rid, START + timedelta(hours=3, seconds=1), START + timedelta(hours=3, minutes=5), 1.0,
                        None, 1, False))
    return {"input_tags": (readings, INPUT_TAGS), "limits_tags": (limits, LIMITS_TAGS), "units": (units, UNITS),
            "issued": (issued, ISSUED), "recom_implemented": (implemented, RECOM_IMPLEMENTED)}


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_random_plant_report_matches_sql(spark, seed):
    folder = tempfile.mkdtemp(prefix=f"random-plant-{seed}-")
    for name, (rows, schema) in _plant(seed).items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job, sql in ((jobs.shift_gain_report, duckdb_sql.SHIFT_GAIN_REPORT_SQL),
                     (jobs.custom_block_report, duckdb_sql.CUSTOM_BLOCK_REPORT_SQL),
                     (jobs.scored_actions, duckdb_sql.SCORED_ACTIONS_SQL)):
        cols, rows = spark_rows(job(spark, folder))
        dcols, drows = duck_rows(sql, folder)
        assert cols == dcols
        assert not diff_rows(rows, drows), (job.__name__, diff_rows(rows, drows))
