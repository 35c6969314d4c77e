"""Bootstrap intervals against all possible resamples of small samples."""

from itertools import product

import numpy as np
import pytest

from millgain.plans import evidence

SAMPLES = {"one": [3.0], "two": [-1.0, 2.0], "ties": [0.0, 0.0, 5.0], "five": [-7.5, -0.1, 0.2, 4.0, 30.0]}


def test_interval_of_small_samples(spark):
    rows = [(scope, v) for scope, values in SAMPLES.items() for v in values] + [("nothing", None)]
    frame = spark.createDataFrame(rows, "scope string, gain double")
    found = {r["scope"]: r for r in evidence.resampled_interval(frame).collect()}
    assert set(found) == set(SAMPLES)
    for scope, values in SAMPLES.items():
        means = np.array([sum(sorted(drawn)) / len(values) for drawn in product(values, repeat=len(values))])
        row = found[scope]
        assert row["n"] == len(values) and row["mean_gain"] == pytest.approx(np.mean(values))
        assert np.mean(means < row["low"] - 1e-9) <= 0.035 and np.mean(means <= row["low"] + 1e-9) >= 0.015
        assert np.mean(means > row["high"] + 1e-9) <= 0.035 and np.mean(means >= row["high"] - 1e-9) >= 0.015
        assert row["p_positive"] == pytest.approx(np.mean(means > 1e-12), abs=0.02)
    again = evidence.resampled_interval(frame.orderBy("gain").repartition(3)).collect()
    assert {r["scope"]: r for r in again} == found


def test_last_known_limit_comes_from_any_earlier_hour(spark):
    at = "2024-01-01 {}:00".format
    samples = spark.createDataFrame([("H", at("01:10"), 5.0), ("H", at("03:20"), 6.0), ("H", at("03:20"), 7.0), ("G", at("09:00"), 1.0)],
                                    "taghl string, timestamp string, limit double")
    wanted = spark.createDataFrame([("H", at(t), i) for i, t in enumerate(("01:09", "01:10", "02:00", "03:19", "03:20", "08:00"))],
                                   "taghl string, timestamp string, i int")
    found = evidence.last_known_limits(*(f.withColumn("timestamp", f["timestamp"].cast("timestamp_ntz")) for f in (wanted, samples)))
    assert [r["limit"] for r in found.orderBy("i").collect()] == [None, 5.0, 5.0, 5.0, 7.0, 7.0]
