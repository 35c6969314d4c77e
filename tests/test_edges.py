"""Edge cases of the scoring rules, each on a small invented plant."""

import math

import pytest
from pyspark.sql import functions as F

from millgain.operators import readings as rd
from millgain.plans.shift_report import ShiftReport
from plant import at, make_plant, with_high_limits


def _report(spark, readings, issued, implemented, block=60, **kw):
    rows = ShiftReport(make_plant(spark, readings, issued, implemented, **kw)).report(block).collect()
    return {r["TimeStamp"]: r.asDict() for r in rows}


def _hl(rows, value=200.0):
    return with_high_limits(rows, lambda u: value)


def test_nan_and_fault_readings_are_not_valid(spark):
    rows = [("TPH_1", at("01:00"), float("nan")), ("TPH_1", at("01:10"), 180.0), ("TPH_1", at("01:20"), None)]
    p = make_plant(spark, _hl(rows), [], [])
    gate = {r["timestamp"]: r["gated_value"] for r in rd.throughput_gate(p.input_tags, p.limits_tags).collect()}
    assert math.isnan(gate[at("01:00")]) and gate[at("01:10")] == 180.0 and gate[at("01:20")] is None
    valid = rd.complete_readings(p.input_tags, p.limits_tags).collect()
    assert [r["timestamp"] for r in valid] == [at("01:10")]


def test_equipment_without_threshold_gates_everything(spark):
    limits = [("TPH_1", "LL_1", "HL_1", None), ("TPH_2", "LL_2", "HL_2", 14), ("TPH_3", "LL_3", "HL_3", -2)]
    rows = [("TPH_1", at("01:00"), 900.0), ("TPH_2", at("01:00"), 900.0), ("TPH_3", at("01:00"), 156.0)]
    p = make_plant(spark, _hl(rows), [], [], limits=limits)
    gate = {r["tag"]: r["gated_value"] for r in rd.throughput_gate(p.input_tags, p.limits_tags).collect()}
    assert gate == {"TPH_1": None, "TPH_2": None, "TPH_3": 156.0}


def test_threshold_follows_configuration_not_unit(spark):
    # Unit 9's tag is configured with equipment 8, so its threshold is 155, not 160.
    limits = [("TPH_9", "LL_9", "HL_9", 8)]
    p = make_plant(spark, _hl([("TPH_9", at("01:00"), 158.0)]), [], [], limits=limits)
    assert rd.complete_readings(p.input_tags, p.limits_tags).count() == 1


def test_baseline_exactly_at_ninety_percent_is_regime_one(spark):
    rows = [("TPH_1", at("01:30"), 180.0), ("TPH_1", at("02:30"), 190.0)]
    got = _report(spark, _hl(rows), [at("02:00"), at("05:00")], [(1, at("02:00"), at("02:10"), 1, False)])
    assert got[at("00:00")]["caso1M1"] == pytest.approx(10.0)


def test_response_crossing_midnight_keeps_first_day_origin(spark):
    # Action at 23:40; blocks of 50 minutes from 00:00 of the first day: ..., 23:20, 00:10 (next day).
    rows = [("TPH_1", at("23:00"), 200.0), ("TPH_1", at("23:45"), 210.0), ("TPH_1", at("00:20", 1), 230.0)]
    got = _report(spark, _hl(rows, 1000.0), [at("23:30"), at("04:00", 1)],
                  [(1, at("23:30"), at("23:40"), 1, False)], block=50)
    # baseline 200; blocks [23:20, 00:10) -> 210 and [00:10, 01:00) -> 230; weight 50/60.
    assert got[at("20:00")]["caso2M1"] == pytest.approx((10 + 30) * 50 / 60, abs=1e-4)


def test_response_runs_into_next_shift(spark):
    rows = [("TPH_1", at("03:00"), 200.0), ("TPH_1", at("03:50"), 200.0), ("TPH_1", at("04:30"), 260.0)]
    got = _report(spark, _hl(rows, 1000.0), [at("03:30"), at("09:00")], [(1, at("03:30"), at("03:45"), 1, False)])
    assert got[at("00:00")]["caso2M1"] == pytest.approx(60.0)


def test_action_before_issue_and_shared_instant(spark):
    # The reading at 02:00 is in both windows when the action is at the issue time.
    rows = [("TPH_1", at("01:30"), 200.0), ("TPH_1", at("02:00"), 220.0)]
    got = _report(spark, _hl(rows, 1000.0), [at("02:00"), at("05:00")], [(1, at("02:00"), at("02:00"), 1, False)])
    assert got[at("00:00")]["caso2M1"] == pytest.approx(220 - 210)


def test_unknown_unit_and_null_actions_are_skipped(spark):
    rows = [("TPH_1", at("01:30"), 200.0), ("TPH_1", at("02:30"), 220.0)]
    impl = [(1, at("02:00"), None, 1, False), (2, at("02:00"), at("02:10"), 14, False),
            (3, at("02:00"), at("02:10"), None, None)]
    got = _report(spark, _hl(rows, 1000.0), [at("02:00"), at("05:00")], impl)
    assert all(v == 0.0 for k, v in got[at("00:00")].items() if k != "TimeStamp")


def test_last_shift_withheld_and_empty_schedules(spark):
    assert _report(spark, [], [], []) == {}
    assert _report(spark, [], [at("02:00"), at("03:00")], []) == {}
    got = _report(spark, [], [at("02:00"), at("09:00")], [])
    assert sorted(got) == [at("00:00"), at("04:00")]


def test_later_batch_hides_earlier_even_if_nothing_actionable(spark):
    rows = [("TPH_1", at("00:30"), 200.0), ("TPH_1", at("01:30"), 240.0)]
    impl = [(1, at("01:00"), at("01:10"), 1, False), (2, at("03:00"), at("03:05"), 1, True)]
    got = _report(spark, _hl(rows, 1000.0), [at("01:00"), at("03:00"), at("05:00")], impl)
    assert got[at("00:00")]["caso2M1"] == 0.0


def test_duplicate_configuration_and_high_limits_repeat_readings(spark):
    limits = [("TPH_1", "LL_1", "HL_1", 1), ("TPH_1", "LL_1", "HL_1", 1)]
    rows = [("TPH_1", at("01:00"), 200.0), ("HL_1", at("01:00"), 300.0), ("HL_1", at("01:00"), 310.0),
            ("LL_1", at("01:00"), 1.0), ("LL_1", at("01:00"), 1.0), ("LL_1", at("01:00"), 1.0)]
    p = make_plant(spark, rows, [], [], limits=limits)
    assert rd.complete_readings(p.input_tags, p.limits_tags).count() == 2 * 2 * 3
    inst = rd.valid_instants(p.input_tags, p.limits_tags).agg(F.sum("n"), F.sum("sum_hl")).first()
    assert inst[0] == 12 and inst[1] == pytest.approx((300 + 310) * 2 * 3)


def test_repeated_configuration_rows_with_null_columns(spark):
    """Equal configuration rows repeat readings; rows that differ in a null column stay apart."""
    rows = [("TPH_1", at("01:00"), 300.0), ("HL_1", at("01:00"), 310.0)]
    limits = [("TPH_1", None, "HL_1", 1), ("TPH_1", None, "HL_1", 1), ("TPH_1", "HL_1", None, 1), ("TPH_1", None, "HL_1", None)]
    p = make_plant(spark, rows, [], [], limits=limits)
    inst = rd.valid_instants(p.input_tags, p.limits_tags).agg(F.sum("n"), F.sum("sum_value")).first()
    assert tuple(inst) == (2, 600.0)
    assert rd.complete_readings(p.input_tags, p.limits_tags).count() == 2


def test_large_configuration(spark):
    """A configuration of more than 100,000 rows works like any other."""
    p = make_plant(spark, [("TPH_1", at("01:00"), 300.0), ("HL_1", at("01:00"), 310.0)], [], [])
    more = spark.range(120_000).select(F.concat(F.lit("X"), "id").alias("tag"), F.lit(None).cast("string").alias("tagll"),
                                       F.lit(None).cast("string").alias("taghl"), F.lit(1).alias("related_equipment"))
    assert rd.valid_instants(p.input_tags, p.limits_tags.unionByName(more)).agg(F.sum("n")).first()[0] == 1


@pytest.mark.parametrize("minutes", [0, -30])
def test_block_sizes_below_one_are_rejected(spark, minutes):
    from millgain.plans.shift_report import ShiftReport

    with pytest.raises(ValueError, match="block_minutes"):
        ShiftReport(make_plant(spark, [], [at("02:00")], [])).report(minutes)


def test_response_reading_needs_a_high_limit(spark):
    # The 02:30 sample has no high-limit sample at its instant, so only 02:10 counts in the response.
    rows = [("TPH_1", at("01:30"), 200.0), ("HL_1", at("01:30"), 1000.0),
            ("TPH_1", at("02:10"), 230.0), ("HL_1", at("02:10"), 1000.0),
            ("TPH_1", at("02:30"), 900.0)]
    got = _report(spark, rows, [at("02:00"), at("05:00")], [(1, at("02:00"), at("02:05"), 1, False)])
    assert got[at("00:00")]["caso2M1"] == pytest.approx(30.0)
