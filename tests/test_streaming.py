"""Streaming jobs: late rows revise results, and restarts neither lose nor repeat rows."""

import os
import tempfile
import time
from millgain.schemas import INPUT_TAGS, ISSUED, LIMITS_TAGS, RECOM_IMPLEMENTED, UNITS
from millgain.streaming import ingest
from plant import GOLDEN_IMPLEMENTED, GOLDEN_ISSUED, at, golden_readings, limits_rows, units_rows


def _write_parts(spark, folder, name, schema, parts):
    """Write a growing table as one Parquet file per part, oldest part first."""
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
        time.sleep(1.1)


def _golden_folder(spark):
    """The hand-worked plant as a tables folder whose growing tables arrive in parts.

    The second reading part holds readings older than the first, so they
    arrive late and must revise the shift they belong to.
    """
    folder = tempfile.mkdtemp(prefix="plant-")
    readings = golden_readings()
    late = [r for r in readings if r[0] in ("TPH_13", "HL_13")]
    early = [r for r in readings if r not in late]
    spark.createDataFrame(limits_rows(), LIMITS_TAGS).write.parquet(f"{folder}/limits_tags.parquet")
    spark.createDataFrame(units_rows(), UNITS).write.parquet(f"{folder}/units.parquet")
    issued = [(i + 1, t, None, None, None, None) for i, t in enumerate(GOLDEN_ISSUED)]
    impl = [(i, c, u, None, None, n, f) for i, c, u, n, f in GOLDEN_IMPLEMENTED]
    _write_parts(spark, folder, "issued", ISSUED, [issued[:3], issued[3:]])
    _write_parts(spark, folder, "recom_implemented", RECOM_IMPLEMENTED, [impl[:5], impl[5:]])
    _write_parts(spark, folder, "input_tags", INPUT_TAGS, [early, late])
    return folder


def test_readings_ingest_restart_repeats_nothing(spark, small_tables):
    root = tempfile.mkdtemp(prefix="ingest-")
    first = ingest.streaming_readings_ingest(spark, small_tables, root=root).count()
    second = ingest.streaming_readings_ingest(spark, small_tables, root=root).count()
    assert first == second > 0
    assert os.path.isdir(f"{root}/quarantine")
