"""Near-duplicate documents by SimHash, with pigeonring filtering of candidates.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set. Two fingerprints link when at most ``distance`` bits
differ, and linked documents form groups.

Candidates come from the pigeonring principle. The 64 bits form a ring of
``distance + 1`` segments. If two fingerprints differ in at most ``distance``
bits, then from some segment on, every chain of consecutive segments stays
within its share of the budget: no difference in the first segment, and at
most ``chain length * distance / segments`` in each longer chain. Fingerprints
are therefore bucketed by the bits of a starting segment and, in larger
corpora, by more bits that the chain rule leaves unchanged. Within a bucket
only pairs that keep to the chain rule reach the full comparison. A crowded
bucket is cut into parts, and every two parts meet in a task of their own, so
no task holds more than a fixed number of fingerprints and no link is lost.

Texts are lower-cased in A-Z, words are runs without ASCII white space, and a
text with fewer words than a shingle is one shingle. Null texts and texts
without words have fingerprint zero and are linked like any other. Exact
copies share a fingerprint and are compared once. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.llm.buffers import doc_blocks, flat_bytes, packed_rows, same_row
from millgain.sources.store import materialize

BITS = 64
#: Fingerprints that a bucket of unrelated documents holds on average, at most.
BUCKET = 32
#: Fingerprints in a part of a crowded bucket, on average; a bucket of over twice as many is cut into parts.
PART = 1 << 14


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word; words never cross texts."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[True], space[:-1]]) | edge[:-1] if len(data) else space
    after = np.concatenate([space[1:], [True]]) | edge[1:] if len(data) else space
    starts = np.flatnonzero(~space & before)
    return starts, np.flatnonzero(~space & after) + 1, np.searchsorted(offsets, starts, side="right") - 1


def fingerprints(texts: pa.Array, shingle: int, seed: int = 42) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text."""
    data, offsets = flat_bytes(texts)
    out = np.zeros(len(texts), np.uint64)
    for lo, hi in doc_blocks(offsets, 1 << 18):
        bounds = offsets[lo: hi + 1] - offsets[lo]
        block = data[offsets[lo]: offsets[hi]]
        starts, ends, doc = word_bounds(block, bounds)
        if not len(starts):
            continue
        space = (block == 32) | ((block >= 9) & (block <= 13))
        keep = ~space
        keep[1:] |= keep[:-1]
        lowered = np.where((block >= 65) & (block <= 90), block | 32, np.where(space, 32, block)).astype(np.uint8)
        place = np.concatenate([[0], np.cumsum(keep)])
        words = np.bincount(doc, minlength=hi - lo)
        first = np.concatenate([[0], np.cumsum(words)[:-1]])
        shingles = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        index = np.arange(shingles.sum()) + np.repeat(first - np.concatenate([[0], np.cumsum(shingles)[:-1]]), shingles)
        last = np.minimum(index + shingle - 1, np.repeat(first + words - 1, shingles))
        raw, digest = lowered[keep].tobytes(), xxhash.xxh64_intdigest
        hashes = np.array([digest(raw[a:b], seed) for a, b in
                           zip(place[starts[index]].tolist(), place[ends[last]].tolist())], ">u8")
        some = np.flatnonzero(shingles)
        at = np.concatenate([[0], np.cumsum(shingles[some])[:-1]])
        counts = np.add.reduceat(np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1), at, axis=0, dtype=np.int64)
        bits = np.packbits(2 * counts > shingles[some][:, None], axis=1)
        out[lo + some] = np.ascontiguousarray(bits).view(">u8").ravel()
    return out


class Ring:
    """The chain rule for one bit distance: segments, chain masks and bucket masks."""

    def __init__(self, distance: int):
        self.distance, self.segments = distance, distance + 1
        cuts = [round(i * BITS / self.segments) for i in range(self.segments + 1)]
        self.spans = list(zip(cuts[:-1], cuts[1:]))

    @staticmethod
    def _mask(low: int, high: int) -> int:
        return (1 << high) - (1 << low)

    def chain(self, start: int) -> list[tuple[int, int]]:
        """Mask and budget of each chain that begins at segment ``start``, shortest first."""
        out, mask = [], 0
        for n in range(1, self.segments + 1):
            mask |= self._mask(*self.spans[(start + n - 1) % self.segments])
            out.append((mask, n * self.distance // self.segments))
        return out

    def bucket_masks(self, rows: int) -> list[tuple[int, int]]:
        """Pairs of start and bits to agree on, so selective that buckets of ``rows`` unrelated values stay small.

        Beyond the first segment, the next segments are cut in halves; for
        every pattern of touched halves that the chain rule allows, some mask
        uses only untouched ones.
        """
        width = BITS / self.segments
        more = 0
        while more < self.segments - 2 and rows > BUCKET * 2 ** (width + more * width / 2):
            more += 1
        chosen: dict[tuple[int, int], None] = {}
        for start in range(self.segments):
            halves = []
            for n in range(1, more + 1):
                low, high = self.spans[(start + n) % self.segments]
                halves += [(n, self._mask(low, (low + high) // 2)), (n, self._mask((low + high) // 2, high))]
            for size in range(more + 1):
                for touched in combinations(range(len(halves)), size):
                    if all(sum(halves[t][0] <= n for t in touched) <= (n + 1) * self.distance // self.segments
                           for n in range(1, more + 1)):
                        clean = [h for i, (_, h) in enumerate(halves) if i not in touched][:more]
                        chosen[start, self._mask(*self.spans[start]) | sum(clean)] = None
        return list(chosen)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _near(a: np.ndarray, b: np.ndarray, chain: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``a`` and ``b`` that keep every budget of the chain; the last chain is the whole ring."""
    differing = a[:, None] ^ b[None, :]
    rows, cols = np.nonzero(np.bitwise_count(differing & np.uint64(chain[1][0])) <= chain[1][1])
    left = differing[rows, cols]
    for mask, budget in chain[2:]:
        fits = np.bitwise_count(left & np.uint64(mask)) <= budget
        rows, cols, left = rows[fits], cols[fits], left[fits]
    return rows, cols


def bucket_links(values: np.ndarray, chain: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Links that connect what is close within a bucket: each member with the first of its group, not all pairs."""
    if len(values) <= 512:
        rows, _ = _near(values, values, chain)
        if len(rows) == len(values):
            return
        values = values[np.unique(rows[np.bincount(rows, minlength=len(values))[rows] > 1])]
    while len(values):
        head, front, values = values[0], values[:1], values[1:]
        while len(front) and len(values):
            step = front[: max(1, (1 << 20) // len(values))]
            front = front[len(step):]
            reached = np.zeros(len(values), bool)
            reached[_near(step, values, chain)[1]] = True
            for member in values[reached].tolist():
                yield int(head), member
            front, values = np.concatenate([front, values[reached]]), values[~reached]


def _search_buckets(chains: list[list[tuple[int, int]]]):
    """Link the fingerprints of each bucket; buckets arrive sorted and may span batches."""
    def found(start: int, parts: list[np.ndarray]) -> list[tuple[int, int]]:
        values = np.concatenate(parts)
        return list(bucket_links(values, chains[start])) if len(values) > 1 else []

    def batch_of(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        current, links = None, []
        for batch in batches:
            table, bucket, cell, start, value = (
                batch.column(c).to_numpy() for c in ("table", "bucket", "cell", "start", "fp"))
            cuts = np.flatnonzero((np.diff(table) != 0) | (np.diff(bucket) != 0) | (np.diff(cell) != 0)) + 1
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)]):
                if lo == hi:
                    continue
                name = (table[lo], bucket[lo], cell[lo])
                if name != current and held:
                    links += found(first, held)
                    held = []
                current, first = name, start[lo]
                held.append(value[lo:hi].view(np.uint64))
            if len(links) > 10_000:
                yield batch_of(links)
                links = []
        if held:
            links += found(first, held)
        if links:
            yield batch_of(links)
    return run


def with_cells(buckets: DataFrame) -> DataFrame:
    """``buckets`` (table, bucket, fp, ...) with the ``cell`` of its bucket in which a fingerprint is compared.

    Most buckets are one cell. In a crowded one, each two parts share a cell,
    and a fingerprint is repeated once for every other part.
    """
    crowded = materialize(
        buckets.groupBy("table", "bucket").count().filter(F.col("count") > 2 * PART)
        .select("table", "bucket", F.ceil(F.col("count") / PART).alias("parts")), "fingerprints-crowded")
    part = F.pmod(F.xxhash64("fp"), "parts")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: other != part)
    cells = F.transform(others, lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    return buckets.join(crowded, ["table", "bucket"], "left").select(
        *buckets.columns, F.explode(F.coalesce(cells, F.array(F.lit(0).cast("long")))).alias("cell"))


def connected(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b), as (node, root) with the smallest node as root.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows.
    Every round is written to the shared work folder, which cuts the lineage.
    """
    def attach(pairs: DataFrame, keep: str) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("hub"), F.least("a", "low").alias("low"))
        joined = pairs.join(least, pairs["a"] == least["hub"])
        return joined.filter(keep).select(F.col("b").alias("a"), F.col("low").alias("b"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = state(links)
    while seen[0]:
        both = links.union(links.select("b", "a"))
        large = attach(both, "b > a").distinct()
        small = attach(large, "b != low").union(
            large.groupBy("a").agg(F.min("b").alias("b"))).distinct()
        links = materialize(small, "links")
        now = state(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per document: id, row_key, fp (the fingerprint as a signed long) and component_id.

    ``component_id`` is the smallest id in the document's group of linked documents.
    """
    if not 1 <= distance <= 15:
        raise ValueError("distance must lie between 1 and 15 bits")

    @F.arrow_udf(T.LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(fingerprints(texts, shingle).view(np.int64))

    packed = packed_rows(docs, id_col, text_col)
    prints = materialize(packed.select(
        "id", "row_key", fingerprint(F.coalesce(packed["row"][text_col], F.lit(""))).alias("fp")), "fingerprints")
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("least")), "fingerprints-distinct")

    ring = Ring(distance)
    masks = ring.bucket_masks(distinct.count())
    buckets = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(t).alias("table"), F.lit(start).alias("start"),
                 F.col("fp").bitwiseAND(F.lit(_signed(mask))).alias("bucket"))
        for t, (start, mask) in enumerate(masks)])).alias("at")).select("fp", "at.*")
    links = (with_cells(buckets).repartition("table", "bucket", "cell").sortWithinPartitions("table", "bucket", "cell")
             .mapInArrow(_search_buckets([ring.chain(i) for i in range(ring.segments)]), "a long, b long"))

    groups = connected(links)
    rooted = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("id", "row_key", "fp", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                  distance: int = 4) -> DataFrame:
    """``docs`` with the document of the smallest id left in each group; an exact repeat of that row goes too."""
    groups = near_duplicates(docs, id_col, text_col, shingle, distance)
    chosen = (groups.groupBy("component_id").agg(F.min(F.struct("id", "row_key")).alias("one"))
              .filter("component_id is not null").select("one.*"))
    unnamed = groups.filter("component_id is null").select("id", "row_key").distinct()
    kept = chosen.union(unnamed)
    packed = packed_rows(docs, id_col, text_col)
    return (packed.join(kept, same_row(packed, kept), "left_semi").dropDuplicates(["row_key", "id"]).select("row.*"))
