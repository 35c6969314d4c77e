"""Advice uptake over a few made-up rows, with the expected shares worked out by hand."""

from millgain.plans import jobs
from millgain.schemas import TABLES


def test_links_attribute_actions_to_advice(spark, tmp_path):
    rows = {
        "units": [(1, "TPH_1", "1011"), (2, "TPH_2", "1012")],
        # Recommendation 1 is stored twice; 5 and 6 are for no known unit.
        "issued": [(i, None, unit, variable, 0.0, 1.0) for i, unit, variable in (
            (1, 1, "speed"), (1, 1, "speed"), (2, 1, "speed"), (3, 1, None), (4, 2, "Speed"), (5, 9, "speed"),
            (6, None, "speed"))],
        "recom_implemented": [(10, None, None, None, None, 2, False), (11, None, None, None, None, None, None),
                              (12, None, None, None, None, 1, True)],
        # 1 has two actions and a repeated link, 2 only a row within limits, 4 only links that lead nowhere.
        "advice_links": [(10, 1), (10, 1), (11, 1), (12, 2), (11, 3), (99, 4), (None, 4), (10, None)],
    }
    for name, some in rows.items():
        spark.createDataFrame(some, TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {tuple(r) for r in jobs.unit_uptake_by_variable(spark, str(tmp_path)).collect()}
    assert found == {(1, "1011", "speed", 2, 1, 0.5), (1, "1011", None, 1, 1, 1.0), (2, "1012", "Speed", 1, 0, 0.0)}
