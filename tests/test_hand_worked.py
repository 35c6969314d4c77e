"""Diagnostics on small hand-made plants, with rows worked out by hand from what each job promises."""

import tempfile

from millgain.plans import jobs
from plant import at, make_plant, units_rows


def _folder(spark, readings=(), issued=(), implemented=(), **config):
    folder = tempfile.mkdtemp(prefix="plant-")
    plant = make_plant(spark, list(readings), list(issued), list(implemented), **config)
    for name in ("input_tags", "limits_tags", "units", "issued", "recom_implemented"):
        getattr(plant, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_missing_limits_of_units_that_share_a_tag(spark):
    readings = [("TPH_1", at("01:00"), 200.0), ("TPH_1", at("02:00"), 210.0), ("HL_1", at("02:00"), 300.0)]
    folder = _folder(spark, readings, units=[*units_rows(), (20, "TPH_1", "M20")])
    day = at("00:00").date()
    assert _rows(jobs.missing_limit_readings(spark, folder)) == [(1, day, 2, 1), (20, day, 2, 1)]


def test_audit_of_a_shared_tag_counts_configuration_rows_once(spark):
    folder = _folder(spark, [], limits=[("TPH_1", None, None, 1)], units=[(1, "TPH_1", "M1"), (20, "TPH_1", "M20")])
    assert _rows(jobs.limit_config_audit(spark, folder)) == [("TPH_1", 1, 1, False, False, True, False)]


def test_coverage_and_gated_share(spark):
    readings = [("TPH_1", at("01:00"), 200.0), ("TPH_1", at("01:30"), 155.0), ("TPH_1", at("01:40"), 300.0),
                ("HL_1", at("01:00"), 300.0), ("HL_1", at("01:30"), 300.0)]
    folder = _folder(spark, readings)
    # 155 is not above the threshold, and 300 has no high limit.
    assert _rows(jobs.reading_coverage(spark, folder)) == [(1, at("01:00"), 3, 1, 200.0)]
    assert _rows(jobs.gated_out_share(spark, folder)) == [(1, at("00:00").date(), 3, 1, 0.3333)]


def test_duplicate_readings(spark):
    readings = [("A", at("01:00"), 1.0), ("A", at("01:00"), 2.0), ("A", at("01:00"), 2.0), ("A", at("02:00"), 1.0)]
    assert _rows(jobs.duplicate_readings(spark, _folder(spark, readings))) == [("A", at("01:00"), 3, 2)]


def test_schedule_and_orphans(spark):
    issued = [at("01:00"), at("09:00"), at("13:00"), at("17:00")]
    implemented = [(1, at("01:00"), at("01:10"), 1, False), (2, at("13:00"), at("13:10"), 1, True),
                   (3, at("02:00"), at("02:10"), 1, False)]
    folder = _folder(spark, [], issued, implemented)
    assert sorted((r["shift_start"], r["status"]) for r in jobs.shift_schedule(spark, folder).collect()) == [
        (at("00:00"), "actionable"), (at("04:00"), "no_issue"), (at("08:00"), "not_implemented"),
        (at("12:00"), "nothing_actionable")]
    assert [r["id"] for r in jobs.orphan_implementations(spark, folder).collect()] == [3]


def test_median_latency_with_many_ties(spark):
    """Of 1,001 latencies, 600 are 5 minutes and 401 are 9: equal values are counted, and the middle one is 5."""
    implemented = [(i, at("01:00"), at("01:05") if i < 600 else at("01:09"), 1, False) for i in range(1001)]
    folder = _folder(spark, [], [at("01:00")], implemented)
    assert _rows(jobs.action_latency(spark, folder)) == [(1, 1001, 0, 5.0, 5.0, 9.0)]
