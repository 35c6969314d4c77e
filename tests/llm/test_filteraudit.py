"""The audit of filter orders against its SQL statement, which removes documents order by order."""

import duckdb
import pytest
from compare import diff_rows, spark_rows

from millgain.llm import filteraudit

SCHEMA = "doc_id long, source string, text string, n_words int"


def _sql_rows(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}*/*.parquet')")
    cur = con.execute(filteraudit.FILTER_AUDIT_SQL)
    return [d[0] for d in cur.description], cur.fetchall()


def _long(words, extra=""):
    return " ".join(f"w{i}" for i in range(words)) + extra


def test_same_counts_as_sql_on_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([
        (1, "web", _long(250), 1), (2, "web", _long(250), 2), (3, None, _long(250), 3), (4, "", None, 4), (5, "log", "", 5),
        (6, "web", _long(199, " $"), None), (7, "web", "a b " * 200, 1), (8, "log", "ÀB" * 3, 1), (9, "log", "é" * 48 + "AB", 1),
        (10, "log", _long(200, "\xa0#"), 1), (11, "web", " \t\n", 1), (12, "log", _long(250) + " ", 1), (13, None, "A b |", 1),
        (14, None, "A b |", 1), (15, "web", _long(20_000), 1)], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 0, 1), (6, 1, 1), (6, 0, None), (10, None, 1), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/documents")
    labels.write.parquet(f"{tmp_path}/labels")
    columns, rows = spark_rows(filteraudit.filter_audit(docs, labels))
    expected_columns, expected = _sql_rows(tmp_path)
    assert columns == expected_columns
    assert len(rows) == 3 * 120 * 5
    assert not diff_rows(rows, expected)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(7, "x", "same", 0), (7, "x", "same", 0), (8, "y", "same", 0), (None, "y", "same", 0)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["docs"], r["failed"]) for r in filteraudit.failure_combinations(docs, labels).collect()}
    assert found == {("x", 2, 1), ("y", 1, 17), ("y", 1, 1)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.filter_audit(docs, labels).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_example_tables(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    found = filteraudit.filter_audit(*(spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels")))
    assert not diff_rows(spark_rows(found)[1], con.execute(filteraudit.FILTER_AUDIT_SQL).fetchall())
