"""Outcome jobs over the hand-worked plant with a few made-up rows added; all figures are worked out by hand."""

import pytest

from millgain.plans import effects
from millgain.schemas import TABLES
from plant import at, golden_plant


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Unit 1 stops during its response hour and at midnight; units 1 and 2 each report a stuck value."""
    extra = [("TPH_1", at("02:30"), 0.0), ("TPH_1", at("02:40"), 10.0), ("TPH_1", at("23:50"), 1.0),
             ("TPH_1", at("23:55"), -1.0), ("TPH_1", at("00:10", 1), 2.0), ("TPH_1", None, 3.0), (None, at("00:10"), 4.0),
             ("TPH_1", at("02:55"), 99999.0), ("HL_1", at("02:55"), 200.0),
             ("TPH_2", at("02:30"), 5000.0), ("HL_2", at("02:30"), 200.0)]
    plant = golden_plant(spark, extra)
    issued = [(1, at("02:00"), 1, "feed", 0.0, 5.0), (1, at("02:00"), 1, "feed", 0.0, 5.0),
              (2, at("02:00"), 1, "water", 0.0, 6.0), (3, at("02:00"), 13, None, 0.0, 7.0),
              (4, at("00:30"), 1, "feed", 0.0, 8.0), (5, at("05:00"), None, None, None, None)]
    # Log row 4 was within limits already; 3 answers after 2; the link to 99 leads nowhere.
    links = [(2, 1), (2, 1), (3, 1), (4, 2), (5, 3), (1, 4), (99, 5), (6, None)]
    root = tmp_path_factory.mktemp("plant")
    frames = {name: getattr(plant, name) for name in ("input_tags", "limits_tags", "units", "recom_implemented")}
    frames["issued"] = spark.createDataFrame(issued, TABLES["issued"])
    frames["advice_links"] = spark.createDataFrame(links, TABLES["advice_links"])
    for name, frame in frames.items():
        frame.coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


# Unit 1: baseline 190; response blocks (200 + 210 + 99999) / 3 from 02:00 and 220 from 03:00.
STUCK_GAIN = (200 + 210 + 99999) / 3 - 190 + 30


def test_gains_with_and_without_stuck_values(spark, tables):
    found = {r["unit_id"]: tuple(r)[2:] for r in effects.fault_distorted_gains(spark, tables).collect()}
    assert found == {1: (1, 1, pytest.approx(STUCK_GAIN), 1, pytest.approx(45.0)), 2: (1, 1, 4820.0, None, None)}


def test_stoppages_reach_over_gaps_faults_and_midnight(spark, tables):
    found = {tuple(r) for r in effects.unit_stoppages(spark, tables).collect()}
    assert found == {
        (1, at("01:20"), at("01:20"), at("01:35"), 15.0, 1, 0),
        (1, at("02:30"), at("02:40"), at("02:50"), 20.0, 2, 1),
        (1, at("23:50"), at("00:10", 1), None, None, 2, 0),
        (9, at("01:30"), at("01:30"), at("02:30"), 60.0, 1, 0),
        (13, at("01:45"), at("01:45"), at("02:00"), 15.0, 1, 0),
    }


def test_links_lead_from_advice_to_action_and_gain(spark, tables):
    found = {r["rec_id"]: tuple(r)[5:] for r in effects.recommendation_outcomes(spark, tables).collect()}
    # Unit 13: baseline (800 + 820) / 2, as 700 is below its threshold; responses 800 from 02:00 and 790 from 03:00.
    assert found == {
        1: (2, at("02:20"), None, 1, pytest.approx(STUCK_GAIN)), 2: (0, None, None, None, None),
        3: (1, at("02:00"), None, 2, pytest.approx(-30.0)), 4: (1, at("00:40"), None, None, None),
        5: (0, None, None, None, None)}


def test_cases_count_under_their_full_mix(spark, tables):
    found = {(r["regime"], *r["mix"]): tuple(r)[2:] for r in effects.gain_by_action_mix(spark, tables).collect()}
    assert found == {(1, "feed"): (1, pytest.approx(STUCK_GAIN), 1.0), (2,): (1, pytest.approx(-30.0), 0.0)}
