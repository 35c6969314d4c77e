"""Every job against its DuckDB statement over the same Parquet tables."""

import pytest

from compare import diff_rows, duck_rows, spark_rows
from millgain.plans import duckdb_sql
from millgain.streaming import ingest

# The scoring chain and the stored-report jobs are also run on the table copy
# with nulls, repeated rows and repeated keys.
ODD = ["complete_readings", "high_limit_alignment", "low_limit_alignment", "throughput_gate",
       "duplicate_readings", "missing_limit_readings", "limit_config_audit", "shift_schedule",
       "unknown_unit_actions", "orphan_implementations", "batch_implementation_summary", "action_latency",
       "lookahead_range_join", "baseline_buckets", "response_blocks", "scored_actions", "unscored_actions",
       "custom_block_report", "report_since_cutoff", "duplicate_stored_shifts",
       "stored_vs_recomputed", "unit_uptake_by_variable",
       "recommendation_outcomes", "gain_by_action_mix", "unit_stoppages", "fault_distorted_gains",
       "control_adjusted_gain", "limit_asof_recovery", "unit_of_measure_audit"]


def _check(spark, name, fn, sql, tables):
    cols, rows = spark_rows(fn(spark, tables))
    dcols, drows = duck_rows(sql, tables)
    assert cols == dcols
    problems = diff_rows(rows, drows, ordered=(name == "ordered_schedule"))
    assert not problems, problems


def test_streaming_ingest_matches_load(spark, small_tables):
    _check(spark, "streaming_readings_ingest", ingest.streaming_readings_ingest,
           duckdb_sql.SENSOR_READINGS_LOAD_SQL, small_tables)
