"""Declared schemas of the plant tables and of the stored shift report."""

from __future__ import annotations

from pyspark.sql import types as T

from millgain.config import REGIMES, REPORT_LABELS

TS = T.TimestampNTZType()

INPUT_TAGS = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", TS),
    T.StructField("value", T.DoubleType()),
])

LIMITS_TAGS = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("tagll", T.StringType()),
    T.StructField("taghl", T.StringType()),
    T.StructField("related_equipment", T.IntegerType()),
])

UNITS = T.StructType([
    T.StructField("unit_id", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("unit_label", T.StringType()),
])

ISSUED = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("created_at", TS),
    T.StructField("n_molino", T.IntegerType()),
    T.StructField("variable", T.StringType()),
    T.StructField("val_actual", T.DoubleType()),
    T.StructField("val_recommended", T.DoubleType()),
])

RECOM_IMPLEMENTED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("val_actual", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("n_molino", T.IntegerType()),
    T.StructField("entre_limites", T.BooleanType()),
])

ADVICE_LINKS = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("rec_id", T.LongType()),
])

TAG_REGISTRY = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("uom", T.StringType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("to_base", T.DoubleType()),
])

REPORT_CELLS: list[str] = [f"caso{r}{label}" for label in REPORT_LABELS for r in REGIMES]

REPORT = T.StructType(
    [T.StructField("TimeStamp", TS)] + [T.StructField(c, T.DoubleType()) for c in REPORT_CELLS]
)

READINGS_TABLE = T.StructType(INPUT_TAGS.fields + [T.StructField("reading_date", T.DateType())])

TABLES: dict[str, T.StructType] = {
    "input_tags": INPUT_TAGS,
    "limits_tags": LIMITS_TAGS,
    "units": UNITS,
    "issued": ISSUED,
    "recom_implemented": RECOM_IMPLEMENTED,
    "advice_links": ADVICE_LINKS,
    "tag_registry": TAG_REGISTRY,
    "gain_history": REPORT,
}
