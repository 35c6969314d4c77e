"""A store of token ids, compressed per document with a shared dictionary.

The store is a folder with three Parquet tables:

- ``dictionary``: the Zstandard dictionary, its SHA-256 and the width of an id.
- ``blocks``: runs of documents in ascending id order. Each document is a
  Zstandard frame of its own; ``ends`` has the end of each frame in ``frames``.
- ``shards``: for each shard of blocks, how many ids come before it.

The dictionary is trained on serialized id arrays of at most ``SAMPLE``
documents, so short documents compress well though each can be read alone:
:func:`read` with ``only`` skips blocks without the wanted documents and
decompresses just their frames. Spark writes the files, so a repeated task
leaves no partial ones, and any storage that Spark reaches will do.

Each document ends with ``end_id``; a null or empty text has just that id. Null
document ids come first, and documents with equal ids follow each other. An
empty table gives an empty store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain.llm.buffers import doc_blocks, flat_bytes
from millgain.llm.tokens import encoder

#: Documents on which the dictionary is trained, at most.
SAMPLE = 2000
#: Bytes of text of each of them that are used, at most.
SAMPLE_BYTES = 20_000
DICTIONARY_BYTES = 1 << 16
#: Bytes of text in a block, but for one longer document.
BLOCK = 1 << 20


def _train(samples: list[bytes]) -> bytes:
    """A dictionary for the samples; empty if there is too little to learn from."""
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < 10 or size < 1024:
        return b""
    return zstandard.train_dictionary(size, samples, level=3).as_bytes()


def write(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
          end_id: int = 2) -> None:
    """Write the token ids of all documents to the new folder ``path``."""
    spark = docs.sparkSession
    columns = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    width = 2 if encoder(tokenizer_file).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

    def serialized(batch_texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
        data, offsets = flat_bytes(batch_texts)
        for lo, hi in doc_blocks(offsets, BLOCK):
            ids, at = encoder(tokenizer_file).encode(data[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
            yield lo, [np.append(ids[a:b], np.uint32(end_id)).astype(f"<u{width}").tobytes()
                       for a, b in zip(at[:-1], at[1:])]

    total = docs.count()
    sample = columns.select(F.substring("text", 1, SAMPLE_BYTES)).sample(min(1.0, 2 * SAMPLE / max(total, 1)), seed=7)
    texts = pa.array([row[0] for row in sample.limit(SAMPLE).collect()], pa.string())
    dictionary = _train([one for _, some in serialized(texts) for one in some])
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "dictionary string, content binary, width int") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=held, write_content_size=True).compress
        shard, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for lo, documents in serialized(batch.column("text")):
                frames = [press(d) for d in documents]
                counts = np.array([len(d) // width for d in documents])
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                one = pa.array([0, len(documents)], pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "dictionary": pa.array([digest]),
                    "n_tokens": pa.array([int(counts.sum())], pa.int64()),
                    "ids": pa.ListArray.from_arrays(one, batch.column("id").slice(lo, len(documents))),
                    "starts": pa.ListArray.from_arrays(one, pa.array(starts, pa.int64())),
                    "ends": pa.ListArray.from_arrays(one, pa.array(np.cumsum([len(f) for f in frames]), pa.int64())),
                    "frames": pa.array([b"".join(frames)], pa.binary())})

    (columns.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(compress, f"shard int, dictionary string, n_tokens long, ids array<{dict(columns.dtypes)['id']}>, "
                           "starts array<long>, ends array<long>, frames binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    sizes.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).write.parquet(f"{path}/shards")


def read(spark: SparkSession, path: str, only: Iterable | None = None) -> DataFrame:
    """Documents of a store: id, start (ids of all documents before it), n_tokens and ids (unsigned 32-bit).

    ``only`` limits the result to the documents with these ids.
    """
    known = spark.read.parquet(f"{path}/dictionary").first()
    content, width = bytes(known["content"]), known["width"]
    if hashlib.sha256(content).hexdigest() != known["dictionary"]:
        raise ValueError(f"the dictionary in {path} is damaged")
    blocks = spark.read.parquet(f"{path}/blocks").filter(F.col("dictionary") == known["dictionary"])
    wanted = None if only is None else set(only)
    if wanted is not None:
        blocks = blocks.filter(F.arrays_overlap("ids", F.array(*map(F.lit, wanted)).cast(blocks.schema["ids"].dataType)))
    shards = spark.read.parquet(f"{path}/shards").select("shard", "before")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = zstandard.ZstdCompressionDict(content) if content else None
        unpress = zstandard.ZstdDecompressor(dict_data=held).decompress
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column("ids")[i].values
                ends = np.array(batch.column("ends")[i].values)
                frames = memoryview(batch.column("frames")[i].as_buffer())
                rows = [j for j, name in enumerate(ids.to_pylist()) if wanted is None or name in wanted]
                found = [np.frombuffer(unpress(frames[ends[j - 1] if j else 0: ends[j]]), f"<u{width}") for j in rows]
                taken = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_pydict({
                    "id": ids.take(taken),
                    "start": pa.array(np.array(batch.column("starts")[i].values)[rows] + batch.column("before")[i].as_py(),
                                      pa.int64()),
                    "n_tokens": pa.array([len(f) for f in found], pa.int64()),
                    "ids": pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())})

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return (blocks.join(shards, "shard").select("ids", "starts", "ends", "frames", "before")
            .mapInArrow(expand, f"id {id_type}, start long, n_tokens long, ids binary"))
