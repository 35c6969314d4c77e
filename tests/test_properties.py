"""Properties that hold for any input."""

import pytest
from pyspark.sql import functions as F

from millgain.plans.shift_report import ShiftReport
from millgain.sources.tables import PlantTables, StoredPlant
from plant import at, make_plant, with_high_limits


def _collect(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_result_does_not_depend_on_row_order_or_partitioning(spark, small_tables):
    t = StoredPlant(spark, small_tables)
    shuffled = PlantTables(t.input_tags.repartition(7).orderBy(F.rand(3)), t.limits_tags, t.units,
                           t.issued.repartition(3).orderBy(F.rand(5)), t.recom_implemented.repartition(2))
    assert _collect(ShiftReport(t).report()) == _collect(ShiftReport(shuffled).report())


def test_constant_signal_gains_nothing(spark):
    rows = [("TPH_4", at(f"{h:02d}:{m:02d}"), 250.0) for h in range(0, 6) for m in range(0, 60, 5)]
    got = ShiftReport(make_plant(spark, with_high_limits(rows, lambda u: 400.0), [at("02:00"), at("05:00")],
                                 [(1, at("02:00"), at("02:07"), 4, False)])).report().collect()
    assert all(v == 0.0 for k, v in got[0].asDict().items() if k != "TimeStamp")
    assert ShiftReport(make_plant(spark, with_high_limits(rows, lambda u: 400.0), [at("02:00"), at("05:00")],
                                  [(1, at("02:00"), at("02:07"), 4, False)])).unit_gains().count() == 1


def test_at_most_one_regime_cell_per_unit(spark, small_tables):
    r = ShiftReport(StoredPlant(spark, small_tables))
    for row in r.report().where(F.col("caso1M1").isNotNull()).collect():
        d = row.asDict()
        for label in r.settings.report_labels:
            assert d[f"caso1{label}"] == 0.0 or d[f"caso2{label}"] == 0.0


def test_scored_and_unscored_cover_every_anchor_once(spark, small_tables):
    r = ShiftReport(StoredPlant(spark, small_tables))
    scored = {(x[0], x[1]) for x in r.unit_gains().select("shift_start", "unit_id").collect()}
    unscored = {(x[0], x[1]) for x in r.unscored_actions().select("shift_start", "unit_id").collect()}
    anchors = {(x[0], x[1]) for x in r.anchors.select("shift_start", "unit_id").collect()}
    assert not scored & unscored and scored | unscored == anchors


def test_report_sums_equal_scored_gains(spark, small_tables):
    r = ShiftReport(StoredPlant(spark, small_tables))
    cells = r.settings.report_cells
    total_cells = r.report().select(sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cells).alias("t")).agg(F.sum("t")).first()[0]
    total_gain = r.unit_gains().agg(F.sum("gain")).first()[0] or 0.0
    assert total_cells == pytest.approx(total_gain, abs=1e-3 * max(1, len(cells)))


def test_shuffle_joins_give_the_same_report(spark, small_tables):
    """Without any broadcast, every join shuffles both sides and the rows stay the same."""
    default = _collect(ShiftReport(StoredPlant(spark, small_tables)).report())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _collect(ShiftReport(StoredPlant(spark, small_tables)).report()) == default
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
