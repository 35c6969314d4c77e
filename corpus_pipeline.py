"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Between stages
the documents are written to the shared work folder and read again, so a lost
executor repeats one stage at most.

1. Quality rules reject poor documents.
2. Near-duplicate detection keeps one document of each group.
3. Long passages that occur more than once are removed.
4. Documents that contain benchmark items are dropped.
5. The remaining texts are tokenized and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millgain.llm import jobs
from millgain.sources.store import materialize

STAGES = [
    ("quality rules", jobs.good_documents),
    ("near-duplicate removal", jobs.distinct_documents),
    ("repeated passage removal", jobs.documents_without_repeats),
    ("benchmark decontamination", jobs.documents_without_leaks),
    ("packing", jobs.packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
