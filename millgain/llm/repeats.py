"""Removal of long passages that occur more than once, with a run-length index.

A byte is removed when a string of ``length`` bytes that covers it starts at
more than one place of the corpus. Matches never cross documents, may overlap,
and are judged on the texts as given.

The corpus is indexed in shards that can be built and searched apart:

1. Every window of ``length`` bytes is assigned to its anchor, the substring of
   ``ANCHOR`` bytes with the smallest hash. Equal windows have equal anchors,
   so all windows of one anchor content form a shard that answers for itself.
   Consecutive windows with one anchor travel as one piece.
2. Pieces that are equal as a whole settle by counting. Pieces whose anchor
   occurs nowhere else hold no repeat.
3. The distinct pieces left are indexed: :class:`RunLengthIndex` sorts the
   suffixes, keeps the run ends of the Burrows-Wheeler transform with their
   positions and match lengths, and streams the matching statistics of the
   text from them.
4. An anchor with very many distinct pieces (a passage shared by much of the
   corpus, in ever other surroundings) is spread over the cluster instead:
   its windows are hashed one by one and counted, with the same result.

Null texts are empty. Documents shorter than ``length`` bytes stay as they
are. Exact repeats of a row count as two documents. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.llm.buffers import RollingHash, doc_blocks, flat_bytes, packed_rows, same_row
from millgain.sources.store import materialize

#: Bytes of the substring that names a window's shard.
ANCHOR = 64
#: Bytes handled at once by the array code; longer documents are read in overlapping parts.
BLOCK = 1 << 18
#: Bits of a position in an index.
PLACE_BITS = 21
#: Bytes after which an index is closed with its anchor.
INDEX_BYTES = 1 << 19
#: Distinct pieces of one anchor above which its windows are counted one by one; fewer if they would overfill an index.
CROWDED = 1000


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1: width - 1 + n])


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of the texts in ``data``: text number, first and last window start, anchor hash, content hash."""
    for lo, hi in doc_blocks(offsets, BLOCK):
        start, end = int(offsets[lo]), int(offsets[hi])
        for part in range(start, max(start + 1, end - length + 1), BLOCK if hi == lo + 1 else max(1, end - start)):
            stop = min(end, part + BLOCK + length - 1) if hi == lo + 1 else end
            if stop - part < length:
                continue
            block = data[part:stop]
            bounds = np.clip(offsets[lo: hi + 1] - part, 0, stop - part)
            long_enough = np.flatnonzero(np.diff(bounds) >= length)
            if not len(long_enough):
                continue
            hashes = RollingHash(block).of_length(ANCHOR)
            place = np.arange(len(hashes), dtype=np.uint64)
            low = np.uint64(0xFFFFFFFF)
            anchor_at = (_sliding_min((hashes & ~low) | place, length - ANCHOR + 1) & low).astype(np.int64)
            change = np.zeros(len(anchor_at) + 1, np.int8)
            change[bounds[long_enough]] = 1
            np.subtract.at(change, bounds[long_enough + 1] - length + 1, 1)
            windows = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))
            new = np.flatnonzero((np.diff(anchor_at[windows]) != 0) | (np.diff(windows) != 1)) + 1
            firsts = windows[np.concatenate([[0], new])]
            lasts = windows[np.concatenate([new - 1, [len(windows) - 1]])]
            doc = np.searchsorted(bounds, firsts, side="right") - 1
            raw = memoryview(block)
            content = np.fromiter((xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in
                                   zip(firsts.tolist(), (lasts + length).tolist())), np.uint64, len(firsts))
            shift = part - offsets[lo + doc]
            yield lo + doc, firsts + shift, lasts + shift, hashes[anchor_at[firsts]], content


class RunLengthIndex:
    """The run ends of a text's Burrows-Wheeler transform, and what follows from them.

    The longest match of a suffix with its neighbour in suffix order shrinks by
    one from each text position to the next, unless the position sits at the
    end of a run of equal preceding letters. So the positions at run ends, each
    with its match length, give the match length of every position.
    """

    def __init__(self, text: np.ndarray, starts: np.ndarray):
        """``text`` holds parts that end in byte 255, which UTF-8 never uses; ``starts`` are the parts' first bytes."""
        if len(text) >> PLACE_BITS:
            raise ValueError(f"an index holds less than {1 << PLACE_BITS} bytes, not {len(text)}")
        self.text, self.starts = text, starts
        order, rank = self._suffix_order(text)
        preceding = np.where(order > 0, text[order - 1], 255)
        head = np.ones(len(order), bool)
        head[1:] = preceding[1:] != preceding[:-1]
        self.runs = int(head.sum())
        tail = np.concatenate([head[1:], [True]])
        self.samples = []
        for ends, step in ((head, -1), (tail, 1)):
            at = np.union1d(order[ends], starts)
            other = rank[at] + step
            known = (other >= 0) & (other < len(order))
            matched = np.zeros(len(at), np.int64)
            matched[known] = self._common(at[known], order[other[known]])
            self.samples.append((at, matched))

    @staticmethod
    def _suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix array and its inverse, by prefix doubling; a value and its position share one sortable word."""
        n, low = len(text), np.uint64((1 << PLACE_BITS) - 1)
        padded = np.concatenate([text, np.zeros(4, np.uint8)]).astype(np.uint64)
        word = np.zeros(n, np.uint64)
        for i in range(5):
            word = (word << np.uint64(8)) | padded[i: i + n]
        entry = np.sort((word << np.uint64(PLACE_BITS)) | np.arange(n, dtype=np.uint64))
        order = (entry & low).astype(np.int64)
        rank = np.empty(n + 1, np.int64)
        rank[n] = -1
        slots = np.arange(n)
        key, depth = entry >> np.uint64(PLACE_BITS), 5
        while True:
            new = np.ones(len(slots), bool)
            new[1:] = (key[1:] != key[:-1]) | (np.diff(slots) != 1)
            first = np.maximum.accumulate(np.where(new, slots, 0))
            rank[order[slots]] = first
            alone = new & np.concatenate([new[1:], [True]])
            slots, first = slots[~alone], first[~alone]
            if not len(slots):
                return order, rank[:n]
            at = order[slots]
            after = (rank[np.minimum(at + depth, n)] + 1).astype(np.uint64)
            entry = np.sort((first.astype(np.uint64) << np.uint64(2 * PLACE_BITS)) | (after << np.uint64(PLACE_BITS)) | at.astype(np.uint64))
            order[slots] = (entry & low).astype(np.int64)
            key, depth = entry >> np.uint64(PLACE_BITS), 2 * depth

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``, not beyond the part of ``a``."""
        padded = np.concatenate([self.text, np.zeros(8, np.uint8)])
        words = np.lib.stride_tricks.as_strided(padded, (len(self.text) + 1, 8), (1, 1))
        limit = np.append(self.starts[1:], len(self.text))[np.searchsorted(self.starts, a, side="right") - 1] - 1 - a
        out, live, depth = limit.copy(), np.arange(len(a)), 0
        while len(live):
            live = live[limit[live] > depth]
            p, q = a[live] + depth, b[live] + depth
            inside = (p < len(self.text)) & (q < len(self.text))
            out[live[~inside]] = depth
            live, p, q = live[inside], p[inside], q[inside]
            differs = words[p] != words[q]
            any_differs = differs.any(axis=1)
            out[live[any_differs]] = depth + differs[any_differs].argmax(axis=1)
            live, depth = live[~any_differs], depth + 8
        return np.minimum(out, limit)

    def repeated(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last of every run of positions whose match with another suffix has ``length`` bytes or more."""
        found = []
        for at, matched in self.samples:
            last = np.minimum(at + matched - length, np.append(at[1:], len(self.text)) - 1)
            found.append((at[last >= at], last[last >= at]))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _piece_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column("text"))
            for doc, first, last, anchor, content in anchored_pieces(data, offsets, length):
                rows = pa.array(doc)
                yield pa.RecordBatch.from_pydict({
                    "row_key": batch.column("row_key").take(rows), "id": batch.column("id").take(rows),
                    "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32()),
                    "anchor": pa.array(anchor.view(np.int64)), "content": pa.array(content.view(np.int64))})
    return run


def _cut_texts(length: int):
    """Fetch the text of the pieces to index; of crowded anchors, the hash of every window instead."""
    def cuts(raw: memoryview, pieces: list[dict]) -> Iterator[tuple[int, int, bytes | None]]:
        for p in pieces:
            if p["crowded"]:
                for s in range(p["first"], p["last"] + 1):
                    yield xxhash.xxh3_64_intdigest(raw[s: s + length]) - (1 << 63), s, None
            else:
                yield p["anchor"], p["first"], bytes(raw[p["first"]: p["last"] + length])

    def packed(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
        rows, anchor, at, cut = zip(*out)
        taken = pa.array(rows, pa.int64())
        return pa.RecordBatch.from_pydict({
            "row_key": batch.column("row_key").take(taken), "id": batch.column("id").take(taken),
            "anchor": pa.array(anchor, pa.int64()), "at": pa.array(at, pa.int32()), "cut": pa.array(cut, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for i, (text, pieces) in enumerate(zip(batch.column("text"), batch.column("pieces"))):
                for cut in cuts(memoryview(text.as_buffer()), pieces.as_py()):
                    out.append((i, *cut))
                    if len(out) == 10_000:
                        yield packed(batch, out)
                        out = []
            if out:
                yield packed(batch, out)
    return run


def _search_shards(length: int):
    """Index runs of whole anchors, sorted by anchor, and report their repeated windows."""
    def search(id_type: pa.DataType, keys: list, ids: list, firsts: list, parts: list[bytes]) -> pa.RecordBatch:
        text = np.frombuffer(b"\xff".join(parts) + b"\xff", np.uint8)
        starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])[:-1]]).astype(np.int64)
        low, high = RunLengthIndex(text, starts).repeated(length)
        part = np.searchsorted(starts, low, side="right") - 1
        shift = np.asarray(firsts, np.int64)[part] - starts[part]
        taken = pa.array(part)
        return pa.RecordBatch.from_pydict({
            "row_key": pa.array(keys, pa.int64()).take(taken), "id": pa.array(ids, id_type).take(taken),
            "low": pa.array(low + shift, pa.int32()), "high": pa.array(high + shift + length, pa.int32())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, current, id_type = ([], [], [], []), 0, None, None
        for batch in batches:
            id_type = batch.column("id").type
            for key, i, anchor, at, cut in zip(*(batch.column(c).to_pylist() for c in
                                                 ("row_key", "id", "anchor", "at", "cut"))):
                if anchor != current and size > INDEX_BYTES:
                    yield search(id_type, *held)
                    held, size = ([], [], [], []), 0
                current, size = anchor, size + len(cut) + 1
                for column, value in zip(held, (key, i, at, cut)):
                    column.append(value)
        if size:
            yield search(id_type, *held)
    return run


def repeated_spans(packed: DataFrame, text_col: str, length: int) -> DataFrame:
    """Byte ranges ``[low, high)`` of repeated passages per row, as (row_key, id, spans); ranges may overlap."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    id_type = dict(packed.dtypes)["id"]
    text = F.coalesce(packed["row"][text_col], F.lit("")).alias("text")
    columns = packed.select("row_key", "id", text)

    pieces = materialize(columns.mapInArrow(
        _piece_batches(length), f"row_key long, id {id_type}, first int, last int, anchor long, content long"),
        "repeats-pieces")

    classes = pieces.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "id", "first", "last")).alias("one"))
    shared = (classes.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("copies_of_all"))
              .filter("copies_of_all > 1").select(F.col("anchor").alias("shared_anchor"), "contents"))
    known = materialize(classes.join(shared, classes["anchor"] == shared["shared_anchor"]).drop("shared_anchor"),
                        "repeats-classes")

    whole = pieces.join(known.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi") \
        .select("row_key", "id", F.col("first").alias("low"), (F.col("last") + length).alias("high"))

    # A piece has at most 2 * length - ANCHOR bytes, and an index up to INDEX_BYTES before its last anchor.
    crowded = min(CROWDED, ((1 << PLACE_BITS) - 1 - INDEX_BYTES - 2 * length) // (2 * length))
    wanted = (known.filter("contents > 1")
              .select("one.*", "anchor", (F.col("contents") > crowded).alias("crowded"))
              .groupBy("row_key", "id").agg(F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("pieces")))
    cuts = materialize(
        columns.join(wanted, same_row(columns, wanted)).select(columns["row_key"], columns["id"], "text", "pieces")
        .mapInArrow(_cut_texts(length), f"row_key long, id {id_type}, anchor long, at int, cut binary"),
        "repeats-texts")

    indexed = (cuts.filter("cut is not null").repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_search_shards(length), f"row_key long, id {id_type}, low int, high int"))

    single = cuts.filter("cut is null").select("row_key", "id", F.col("anchor").alias("window"), "at")
    counted = single.groupBy("window").count().filter("count > 1").select("window")
    spread = single.join(counted, "window", "left_semi").select(
        "row_key", "id", F.col("at").alias("low"), (F.col("at") + length).alias("high"))

    return (whole.unionByName(indexed).unionByName(spread)
            .groupBy("row_key", "id").agg(F.collect_set(F.struct("low", "high")).alias("spans")))


def _merged(spans: list[dict] | None) -> list[list[int]]:
    out: list[list[int]] = []
    for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
        if out and low <= out[-1][1]:
            out[-1][1] = max(out[-1][1], high)
        else:
            out.append([low, high])
    return out


def _cut(text: pa.Scalar, spans: pa.Scalar) -> tuple[int, bytes, int]:
    """Length of a text in bytes, what is left without the spans, and the number of runs removed."""
    raw, runs = memoryview(text.as_buffer()), _merged(spans.as_py())
    edges = [0, *(e for run in runs for e in run), len(raw)]
    return len(raw), b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])), len(runs)


_REPORT = (T.StructType().add("n_bytes", T.LongType()).add("n_removed", T.LongType()).add("n_spans", T.LongType())
           .add("kept_sha256", T.StringType()))


@F.arrow_udf(_REPORT)
def _report(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for size, kept, runs in map(_cut, texts, spans):
        rows.append((size, size - len(kept), runs, hashlib.sha256(kept).hexdigest()))
    types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], _REPORT.names)


@F.arrow_udf(T.StringType())
def _cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([_cut(t, found)[1].decode("utf-8", "ignore") for t, found in zip(texts, spans)], pa.string())


def _with_spans(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    packed = packed_rows(docs, id_col, text_col)
    spans = repeated_spans(packed, text_col, length)
    return packed.join(spans, same_row(packed, spans), "left").select(
        "row", "spans", F.coalesce(packed["row"][text_col], F.lit("")).alias("text"))


def report_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Every row of ``docs`` as struct ``row``, and in struct ``result`` what :func:`clean_documents` would remove.

    ``result`` counts the bytes, the removed bytes and the removed runs, and has
    the SHA-256 of the remaining bytes.
    """
    return _with_spans(docs, id_col, text_col, length).select("row", _report("text", "spans").alias("result"))


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with repeated passages removed from their texts.

    A character that loses some of its bytes goes as a whole. Untouched rows
    stay as they are, null texts included; a row whose whole text repeats is
    dropped.
    """
    marked = _with_spans(docs, id_col, text_col, length)
    cleaned = marked.select("row", "spans", _cleaned("text", "spans").alias("kept"))
    text = F.when(F.col("spans").isNull(), F.col("row")[text_col]).otherwise(F.col("kept"))
    return (cleaned.filter(F.col("spans").isNull() | (F.col("kept") != ""))
            .select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns]))
