"""Streaming ingest of historian readings into a date-partitioned readings table.

Rows with both a tag and a timestamp go to the readings table, partitioned
by ``reading_date``; the rest go to a quarantine table. Both outputs use
Spark's file sink, whose commit log makes each micro-batch land exactly once,
so a stop and restart from the same checkpoint neither loses nor repeats
rows. No watermark is used: late rows are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain.schemas import READINGS_TABLE
from millgain.sources.store import new_run_dir
from millgain.sources.tables import conform
from millgain.streaming.sources import stream_table


def start_readings_ingest(spark: SparkSession, tables_dir: str, root: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Start the readings and quarantine sinks under ``root``; returns both streaming queries."""
    src = stream_table(spark, tables_dir, "input_tags", max_files_per_trigger)
    ok = F.col("tag").isNotNull() & F.col("timestamp").isNotNull()
    good = conform(src.where(ok).withColumn("reading_date", F.to_date("timestamp")), READINGS_TABLE)
    bad = src.where(~ok)
    queries = []
    for name, df, parts in (("readings", good, ["reading_date"]), ("quarantine", bad, [])):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{root}/_checkpoints/{name}"))
        if parts:
            w = w.partitionBy(*parts)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        queries.append(w.start(f"{root}/{name}"))
    return queries


def streaming_readings_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Stream every available reading into the readings table and return that table."""
    root = root or new_run_dir(spark, "readings_stream")
    for q in start_readings_ingest(spark, tables_dir, root):
        q.awaitTermination()
    return conform(spark.read.schema(READINGS_TABLE).parquet(f"{root}/readings"), READINGS_TABLE)
