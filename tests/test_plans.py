"""Physical plan checks: no Python in the hot path, no all-pairs joins, pushed-down scans."""

import contextlib
import io
import re

from millgain.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _scans(plan: str, table: str = "") -> list[str]:
    """Detail blocks of the Parquet scan nodes, optionally of one table."""
    blocks = [b for b in plan.split("\n\n") if re.match(r"^\(\d+\) Scan parquet", b.strip())]
    return [b for b in blocks if f"/{table}" in b] if table else blocks


def test_report_plan_has_no_python_and_no_all_pairs_join(spark, small_tables):
    plan = _plan(jobs.shift_gain_report(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    # The binned range join is an equi-join against the broadcast window table.
    assert "BroadcastHashJoin" in plan


def test_cutoff_run_bounds_the_readings_scan(spark, small_tables):
    plan = _plan(jobs.report_since_cutoff(spark, small_tables))
    scans = _scans(plan, "input_tags.parquet")
    assert scans and all("GreaterThanOrEqual(timestamp" in s and "LessThanOrEqual(timestamp" in s for s in scans)


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.issued_vs_implemented(spark, small_tables))
    scans = _scans(plan)
    assert len(scans) == 2 and all("ReadSchema: struct<created_at:timestamp_ntz>" in s for s in scans)


def test_every_job_plans_without_python_udfs(spark, small_tables):
    for name in ("complete_readings", "reading_coverage", "valid_reading_quantiles", "block_size_sensitivity",
                 "duplicate_readings", "missing_limit_readings", "action_latency", "top_shifts_by_gain"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_refresh_scores_only_recent_shifts_and_bounds_the_scan(spark, small_tables):
    from datetime import datetime

    from millgain.plans.shift_report import ShiftReport
    from millgain.sources.tables import StoredPlant

    r = ShiftReport(StoredPlant(spark, small_tables), from_shift=datetime(2025, 6, 3, 8, 0))
    plan = _plan(r.report())
    scans = _scans(plan, "input_tags.parquet")
    assert scans and all("GreaterThanOrEqual(timestamp" in s for s in scans)
    assert r.anchors.where("shift_start < timestamp_ntz'2025-06-03 08:00:00'").count() == 0


def test_date_partitioned_readings_prune_folders(spark, small_tables):
    import tempfile

    from pyspark.sql import functions as F

    from compare import diff_rows

    folder = tempfile.mkdtemp(prefix="partitioned-")
    for name in ("limits_tags", "units", "issued", "recom_implemented"):
        jobs.read_table(spark, small_tables, name).write.parquet(f"{folder}/{name}.parquet")
    (jobs.read_table(spark, small_tables, "input_tags").where(F.col("timestamp").isNotNull())
     .withColumn("reading_date", F.to_date("timestamp"))
     .write.partitionBy("reading_date").parquet(f"{folder}/input_tags.parquet"))
    df = jobs.report_since_cutoff(spark, folder)
    scans = _scans(_plan(df), "input_tags.parquet")
    assert scans and all("PartitionFilters: [" in s and "reading_date" in s.split("PartitionFilters:")[1].split("\n")[0]
                         for s in scans)
    # Rows without a timestamp never take part in scoring, so the results agree.
    assert not diff_rows([tuple(r) for r in df.collect()],
                         [tuple(r) for r in jobs.report_since_cutoff(spark, small_tables).collect()])


def test_readings_near_many_windows_are_found_without_a_shuffle(spark, small_tables):
    """The windows may be too many to broadcast; the filter of the readings is not, and takes no sorted join."""
    from millgain.operators import readings as rd
    from millgain.plans.shift_report import ShiftReport
    from millgain.sources.tables import StoredPlant

    t = StoredPlant(spark, small_tables)
    keys = ShiftReport(t).scoring.windows.keys()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near = rd.within_keys(t.input_tags, rd.config_roles(t.limits_tags), keys)
        plan = _plan(near)
        assert "BroadcastHashJoin LeftSemi" in plan and "SortMergeJoin LeftSemi" not in plan
        assert 0 < near.count() < t.input_tags.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
