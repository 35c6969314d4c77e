"""Reading the plant tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns, cast to the declared types, in declared order."""
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder ``{tables_dir}/{name}.parquet``).

    The declared schema is given to the reader, so no footer has to be read to
    infer it. Rows are returned as stored: nothing is trimmed, filtered or
    deduplicated.
    """
    df = spark.read.schema(TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return conform(df, TABLES[name])


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historian readings for computations over time ranges.

    When the readings table is partitioned by ``reading_date`` (as the
    readings load writes it), that column is kept, so that time bounds on a
    run can also prune whole date folders.
    """
    df = spark.read.schema(TABLES["input_tags"]).parquet(f"{tables_dir.rstrip('/')}/input_tags.parquet")
    extra = [F.col("reading_date")] if "reading_date" in df.columns else []
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES["input_tags"].fields]
    return df.select(*declared, *extra)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
              partition_column: str | None = None, lower: str | None = None, upper: str | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a plant table from a database, partitioned on a numeric or time column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return conform(reader.load(), TABLES[name])


@dataclass(frozen=True)
class PlantTables:
    """The plant's input tables as DataFrames."""

    input_tags: DataFrame
    limits_tags: DataFrame
    units: DataFrame
    issued: DataFrame
    recom_implemented: DataFrame


class StoredPlant:
    """The plant's input tables in a folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark, self._dir = spark, tables_dir

    @cached_property
    def input_tags(self) -> DataFrame:
        return read_readings(self._spark, self._dir)

    @cached_property
    def limits_tags(self) -> DataFrame:
        return read_table(self._spark, self._dir, "limits_tags")

    @cached_property
    def units(self) -> DataFrame:
        return read_table(self._spark, self._dir, "units")

    @cached_property
    def issued(self) -> DataFrame:
        return read_table(self._spark, self._dir, "issued")

    @cached_property
    def recom_implemented(self) -> DataFrame:
        return read_table(self._spark, self._dir, "recom_implemented")

    @cached_property
    def advice_links(self) -> DataFrame:
        return read_table(self._spark, self._dir, "advice_links")
