"""The hand-worked plant: expected figures were derived by hand from the rules."""

import pytest

from millgain.plans.shift_report import ShiftReport
from plant import at, golden_plant


def _rows(spark, block_minutes=60, extra=()):
    r = ShiftReport(golden_plant(spark, extra))
    return {row["TimeStamp"]: row.asDict() for row in r.report(block_minutes).collect()}


def _only(row, expected):
    for k, v in row.items():
        if k == "TimeStamp":
            continue
        assert v == pytest.approx(expected.get(k, 0.0)), k


def test_report_rows_and_cells(spark):
    rows = _rows(spark)
    assert sorted(rows) == [at("00:00"), at("04:00"), at("08:00"), at("12:00")]
    # Unit 1: buckets 180 and 200 give baseline 190 (a plain mean would give 185),
    # regime 1; blocks 205 and 220 give 15 + 30. Unit 13: baseline 810 < 900, regime 2.
    _only(rows[at("00:00")], {"caso1M1": 45.0, "caso2MUN": -30.0})
    # Issued but not implemented, and nothing issued: placeholders with nulls.
    assert all(v is None for k, v in rows[at("04:00")].items() if k != "TimeStamp")
    assert all(v is None for k, v in rows[at("08:00")].items() if k != "TimeStamp")
    # A batch with nothing actionable: zeros, not nulls.
    _only(rows[at("12:00")], {})


@pytest.mark.parametrize("block, m1, mun", [(30, 30.0, -20.0), (50, 50.0, -12.5)])
def test_block_sizes(spark, block, m1, mun):
    _only(_rows(spark, block)[at("00:00")], {"caso1M1": m1, "caso2MUN": mun})


def test_duplicate_low_limits_reweight(spark):
    extra = [("LL_1", at("01:00"), 1.0), ("LL_1", at("01:00"), 2.0)]
    _only(_rows(spark, 60, extra)[at("00:00")], {"caso1M1": 47.5, "caso2MUN": -30.0})


def test_unscored_reasons(spark):
    r = ShiftReport(golden_plant(spark))
    got = {(row["unit_id"], row["reason"]) for row in r.unscored_actions().collect()}
    assert got == {(9, "no_baseline"), (2, "no_response")}


def test_scored_actions_explain_cells(spark):
    r = ShiftReport(golden_plant(spark))
    got = {row["unit_id"]: row.asDict() for row in r.scored_actions().collect()}
    assert set(got) == {1, 13}
    assert got[1]["action_ts"] == at("02:20") and got[1]["batch_ts"] == at("02:00")
    assert got[1]["baseline"] == pytest.approx(190.0) and got[1]["regime"] == 1 and got[1]["n_blocks"] == 2
    assert got[13]["baseline"] == pytest.approx(810.0) and got[13]["regime"] == 2
