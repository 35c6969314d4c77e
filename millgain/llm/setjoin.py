"""Documents linked by the Jaccard similarity of their word n-grams, with a token-group matrix.

A document's set holds the distinct runs of ``shingle`` words. Two documents
link when their sets' intersection has at least ``percent`` hundredths of the
size of their union; linked documents form groups. No link is lost:

1. Every set is summed up in one row, and equal sets are handled once. A table
   of counters estimates in how many documents each token (a hashed n-gram) occurs.
2. Tokens are ranked from rare to frequent. Linked sets must share several of
   the first tokens of either, so only these are compared. Documents that share
   fewer of them are done. The estimate sets the rank, and so the speed only.
   The texts of the rest are stored packed: they are smaller than their sets.
3. The others are partitioned into groups of similar documents: those with a
   common minimum hash are compared with a few leaders, and what links, stays
   together. Documents without a link so far are gathered by their minimum hash.
4. The token-group matrix says which groups hold a token. A document looks its
   rarest tokens up in it, and so finds the groups that it can have a link to.
5. The union of all tokens of such a group must cover enough of the document, which
   bounds the overlap; only then the group is opened, and the document compared with
   the members. One link is enough where the members are linked already.

Large groups are cut into parts of bounded size, and so are the documents that
look into one group, so no task holds more than a fixed number of tokens, but
for a single longer document.

Texts are lower-cased in A-Z; words are runs without ASCII white space. A text
with fewer words than a run is one run; null texts and texts without words have
an empty set, which links with nothing. Sets and tokens are compared by 64-bit
hashes. Exact repeats of a row count as two documents. Other columns are
ignored, whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.llm.buffers import RollingHash, doc_blocks, flat_bytes, packed_rows, scrambled
from millgain.llm.simhash import connected, word_bounds
from millgain.sources.store import materialize

#: Bytes handled at once by the array code, but for one longer document.
BLOCK = 1 << 18
#: Counters of the frequency table, and the slices in which tasks send them.
COUNTERS = 1 << 22
SLICES = 64
#: Hundredths of a set that are compared beyond what it can miss, so that linked sets share about as many of them.
BEYOND = 5
#: Minimum hashes by which similar documents meet, and the sets that newcomers are compared with.
ROUNDS = 2
LEADERS = 4
#: Documents in a part of a crowded meeting, or looking into one group at once.
MEETING = 1 << 12
#: Tokens in a part of a group.
GROUP_TOKENS = 1 << 20
#: Bits of the table that marks the documents with a possible link. Two documents can share a bit, which costs time only.
MARKS = 1 << 27
#: Stored texts that are unpacked at once.
UNPACKED = 1 << 8

_RADIX = np.uint64(0x9E3779B97F4A7C15)


def _word_hashes(block: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lowered = np.where((block >= 65) & (block <= 90), block | 32, block)
    out = np.zeros(len(starts), np.uint64)
    for lo in range(0, len(starts), 1 << 16):
        hi = min(lo + (1 << 16), len(starts))
        first = starts[lo]
        out[lo:hi] = RollingHash(lowered[first: ends[hi - 1]]).of(starts[lo:hi] - first, ends[lo:hi] - first)
    return out


def token_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct tokens of every text."""
    data, offsets = flat_bytes(texts)
    for lo, hi in doc_blocks(offsets, BLOCK):
        block = data[offsets[lo]: offsets[hi]]
        starts, ends, doc = word_bounds(block, offsets[lo: hi + 1] - offsets[lo])
        words = _word_hashes(block, starts, ends)
        count = np.bincount(doc, minlength=hi - lo) if len(doc) else np.zeros(hi - lo, np.int64)
        runs = words[: max(0, len(words) - shingle + 1)]
        for j in range(1, shingle):
            runs = scrambled(runs * _RADIX + words[j: j + len(runs)])
        first = 0
        for n in count.tolist():
            if n >= shingle:
                yield np.unique(runs[first: first + n - shingle + 1])
            elif n:
                whole = words[first: first + 1]
                for j in range(1, n):
                    whole = scrambled(whole * _RADIX + words[first + j])
                yield whole
            else:
                yield words[:0]
            first += n


def _summaries(shingle: int):
    """Size and hash of every set; and, once per task, in how many documents the tokens of each counter occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, held, waiting = np.zeros(COUNTERS, np.uint32), [], 0

        def add_up() -> None:
            counters[:] += np.bincount(np.concatenate(held) & np.uint64(COUNTERS - 1), minlength=COUNTERS).astype(np.uint32)

        key_type = None
        for batch in batches:
            sizes, nodes = [], []
            for tokens in token_sets(batch.column("text"), shingle):
                sizes.append(len(tokens))
                nodes.append(_node(tokens))
                held.append(tokens)
                waiting += len(tokens)
                if waiting > 1 << 20:
                    add_up()
                    held, waiting = [], 0
            key_type = batch.column("id").type
            empty = pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_key"), batch.column("id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *empty],
                ["row_key", "id", "n", "node", "slice", "counts"])
        if key_type is None:
            return
        if held:
            add_up()
        press = zstandard.ZstdCompressor(level=1).compress
        packed = [press(part.view(np.uint8).reshape(-1, 4).T.tobytes()) for part in np.split(counters, SLICES)]
        none = pa.nulls(SLICES, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, pa.nulls(SLICES, key_type), none, none, pa.array(range(SLICES), pa.int32()), pa.array(packed, pa.binary())],
            ["row_key", "id", "n", "node", "slice", "counts"])
    return run


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Total of each slice of the counters, as the quarter power of two below it."""
    totals: dict[int, np.ndarray] = {}
    unpress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for at, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
            planes = np.frombuffer(unpress(counts.as_buffer()), np.uint8).reshape(4, -1)
            part = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
            totals[at] = totals.get(at, 0) + part.astype(np.uint64)
    levels = [(4 * np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_pydict({"slice": pa.array(list(totals), pa.int32()), "levels": pa.array(levels, pa.binary())})


def _frequency_levels(counts: DataFrame) -> np.ndarray:
    """The frequency table: one byte for each of the fixed number of counters."""
    levels = np.zeros((SLICES, COUNTERS // SLICES), np.uint8)
    for row in counts.repartition("slice").mapInArrow(_sum_slices, "slice int, levels binary").collect():
        levels[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _node(tokens: np.ndarray) -> int | None:
    """The name of a set: a hash of its tokens; the empty set has none."""
    return xxhash.xxh3_64_intdigest(tokens) - (1 << 63) if len(tokens) else None


def _needed(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` shares with any set it links with, at least."""
    return -(-percent * size // 100)


def _rare_tokens(shingle: int, percent: int, levels: np.ndarray):
    """The tokens of every set that are rare enough to be compared; a task sends those of equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int | None] = {None}
        for batch in batches:
            found, nodes = [], []
            for tokens in token_sets(batch.column("text"), shingle):
                node = _node(tokens)
                if node in seen:
                    continue
                seen.add(node)
                # A stable sort of ascending tokens ranks equal levels alike in every document.
                order = np.argsort(levels[tokens & np.uint64(COUNTERS - 1)], kind="stable")
                found.append(tokens[order[: len(tokens) - _needed(len(tokens), percent) + 1 + len(tokens) * BEYOND // 100]])
                nodes.append(node)
            if not found:
                continue
            sizes = [len(f) for f in found]
            yield pa.RecordBatch.from_pydict({"token": pa.array(np.concatenate(found).view(np.int64)),
                                              "node": pa.array(np.repeat(np.array(nodes, np.int64), sizes))})
    return run


def _marks(keys: DataFrame) -> np.ndarray:
    """A bit for every ``row_key``, in a table of fixed size."""
    bit = F.pmod("row_key", F.lit(MARKS)) + 1
    slices = keys.groupBy(F.bitmap_bucket_number(bit).alias("slice")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect()
    size = len(slices[0]["bits"]) if slices else 1
    marks = np.zeros((-(-MARKS // (8 * size)), size), np.uint8)
    for row in slices:
        marks[row["slice"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def _stored_texts(shingle: int, marks: np.ndarray):
    """The marked texts, packed, with the smallest tokens of their sets under several hash functions."""
    turns = np.array([pow(int(_RADIX), 2 * r + 3, 1 << 64) for r in range(ROUNDS)], np.uint64)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor().compress
        for batch in batches:
            bit = batch.column("row_key").to_numpy() % MARKS
            texts = batch.column("text").filter(pa.array((marks[bit >> 3] >> (bit & 7) & 1).astype(bool)))
            found = [(t.as_buffer(), s) for t, s in zip(texts, token_sets(texts, shingle)) if len(s)]
            if found:
                least = [scrambled(s * turns).min(axis=1).view(np.int64) for _, s in found]
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array([_node(s) for _, s in found], pa.int64()), "n": pa.array([len(s) for _, s in found], pa.int64()),
                    "least": pa.array(least, pa.list_(pa.int64())), "text": pa.array([press(t) for t, _ in found], pa.binary())})
    return run


def _enough(count: str, size: str, percent: int) -> Column:
    """Whether a set shares as many compared tokens as with the smallest set that it could link with."""
    smallest = F.expr(f"({percent} * {size} + 99) div 100")
    return F.col(count) >= 1 + F.floor(smallest * BEYOND / 100)


def _links(a: int, b: int, shared: int, percent: int) -> bool:
    return 100 * shared >= percent * (a + b - shared)


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[tuple, dict]]:
    """Every row as its group, named by some columns, and its other columns; the set is made from the packed text."""
    unpress = zstandard.ZstdDecompressor().decompress
    for batch in (whole.slice(at, UNPACKED) for whole in batches for at in range(0, len(whole), UNPACKED)):
        groups = zip(*(batch.column(c).to_pylist() for c in names))
        nodes = batch.column("node").to_pylist()
        members = batch.column("member").to_pylist() if "member" in batch.schema.names else nodes
        texts = pa.array([unpress(t.as_buffer()) for t in batch.column("text")], pa.binary())
        for group, node, member, tokens in zip(groups, nodes, members, token_sets(texts, batch.column("shingle")[0].as_py())):
            yield group, {"node": node, "member": member, "tokens": tokens}


def _batched(links: Iterator[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, int]] = []

    def packed() -> pa.RecordBatch:
        a, b = zip(*held)
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    for link in links:
        held.append(link)
        if len(held) == 10_000:
            yield packed()
            held = []
    if held:
        yield packed()


def _follow_leaders(percent: int):
    """Compare each document of a meeting with the first ones that were unlike each other."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        current, leaders = None, []
        for group, row in _runs(batches, ["round", "least", "part"]):
            if group != current:
                current, leaders = group, []
            tokens = row["tokens"]
            for node, other in leaders:
                if _links(len(tokens), len(other), len(np.intersect1d(tokens, other, assume_unique=True)), percent):
                    yield row["node"], node
                    break
            else:
                if len(leaders) < LEADERS:
                    leaders.append((row["node"], tokens.copy()))
    return lambda batches: _batched(found(batches))


class Group:
    """The sets of a group: their union, and the member that each token comes from."""

    def __init__(self, members: list[tuple[int, np.ndarray]]):
        self.nodes = [node for node, _ in members]
        self.sizes = np.array([len(tokens) for _, tokens in members])
        tokens = np.concatenate([tokens for _, tokens in members])
        order = np.argsort(tokens, kind="stable")
        self.owners = np.repeat(np.arange(len(members)), self.sizes)[order]
        self.union, self.first = np.unique(tokens[order], return_index=True)
        self.last = np.append(self.first[1:], len(tokens))

    def links(self, tokens: np.ndarray, percent: int) -> list[int]:
        """The members that link with the set; they are not looked at if the union covers too little of it."""
        at = np.minimum(np.searchsorted(self.union, tokens), len(self.union) - 1)
        at = at[self.union[at] == tokens]
        if len(at) < _needed(len(tokens), percent):
            return []
        counts = self.last[at] - self.first[at]
        places = np.arange(counts.sum()) + np.repeat(self.first[at] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        shared = np.bincount(self.owners[places], minlength=len(self.nodes))
        linked = np.flatnonzero(100 * shared >= percent * (len(tokens) + self.sizes - shared))
        return [self.nodes[i] for i in linked]


def _open_groups(percent: int):
    """Load the members of each part of a group, which come first, and let the documents that look into it pass by."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        current, members, group = None, [], None
        for name, row in _runs(batches, ["name", "part", "turn", "mixed"]):
            if name != current:
                current, members, group = name, [], None
            if row["member"]:
                members.append((row["node"], row["tokens"].copy()))
                continue
            group = group or Group(members)
            for other in group.links(row["tokens"], percent)[: None if name[-1] else 1]:
                if other != row["node"]:
                    yield row["node"], other
    return lambda batches: _batched(found(batches))


def _similar(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among documents that have a minimum hash in common; enough of them to gather most groups."""
    meetings = sets.select("node", "shingle", "text", F.posexplode("least").alias("round", "least"))
    # Few meetings can be crowded: at most one for so many documents.
    crowded = meetings.groupBy("round", "least").count().filter(F.col("count") > MEETING)
    parts = F.coalesce(F.ceil(F.col("count") / MEETING), F.lit(1))
    rows = meetings.join(F.broadcast(crowded), ["round", "least"], "left").withColumn(
        "part", F.pmod(F.xxhash64("node", "round"), parts)).drop("count")
    return (rows.repartition("round", "least", "part").sortWithinPartitions("round", "least", "part", "node")
            .mapInArrow(_follow_leaders(percent), "a long, b long"))


def _across_groups(shared: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between documents of different groups, through the token-group matrix.

    ``shared`` holds the rare tokens (token, node) that several documents have, ``groups`` the (node, root) so far.
    """
    sizes = sets.select("node", "n", F.element_at("least", 1).alias("least")).distinct().join(groups, "node", "left")
    sizes = sizes.withColumns({"name": F.coalesce("root", "least"), "mixed": F.isnull("root")})
    weights = sizes.groupBy("name", "mixed").agg(F.sum("n").alias("weight"), (F.count("*") > 1).alias("several"))
    placed = materialize(sizes.join(weights, ["name", "mixed"]).select(
        "node", "n", "name", (F.col("mixed") & F.col("several")).alias("mixed"), F.struct("weight", "name").alias("rank"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("weight") / GROUP_TOKENS)).alias("part")), "sets-placed")

    held = Window.partitionBy("token")
    rows = materialize(shared.join(placed.drop("name"), "node").select(
        "*", F.count("*").over(held).alias("holders"), F.max("mixed").over(held).alias("open"),
        (F.min("rank").over(held) < F.max("rank").over(held)).alias("contested"))
        .filter("contested or open").drop("contested", "open"), "sets-contested")
    # Dealt by token before they are made distinct, the rows need not move again for the lookup.
    matrix = rows.select("token", "part", "mixed", F.col("rank").alias("group_rank")).repartition("token").distinct()
    # Sharing several of its tokens with a group, a document shares one of the first, and the rarest come first.
    own = Window.partitionBy("node")
    looking = (rows.withColumn("place", F.row_number().over(own.orderBy("holders", "token")))
               .withColumn("others", F.count("*").over(own) - F.col("place") + 1)
               .filter(_enough("others", "n", percent)).select("token", "node", "rank"))
    visits = materialize(looking.join(matrix, "token").filter("rank < group_rank or (rank = group_rank and mixed)")
                         .select("node", "group_rank.name", "part", "mixed").distinct(), "sets-visits")

    group = ["name", "part", "mixed"]
    turns = visits.groupBy(*group).agg(F.ceil(F.count("*") / MEETING).alias("turns"))
    visitors = visits.join(turns, group).select(
        "node", *group, F.pmod(F.xxhash64("node"), "turns").alias("turn"), F.lit(False).alias("member"))
    members = placed.join(turns, group).select(
        "node", *group, F.explode(F.sequence(F.lit(0).cast("long"), F.col("turns") - 1)).alias("turn"),
        F.lit(True).alias("member"))
    return (members.union(visitors).join(sets.select("node", "shingle", "text"), "node").repartition(*group, "turn")
            .sortWithinPartitions(*group, "turn", F.desc("member"), "node")
            .mapInArrow(_open_groups(percent), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5,
                      percent: int = 80) -> DataFrame:
    """One row per document: id, row_key, n_shingles (size of its set) and component_id (smallest id of its group)."""
    packed = packed_rows(docs, id_col, text_col)
    id_type = dict(packed.dtypes)["id"]
    texts = packed.select("row_key", "id", F.coalesce(packed["row"][text_col], F.lit("")).alias("text"))
    seen = materialize(texts.mapInArrow(
        _summaries(shingle), f"row_key long, id {id_type}, n long, node long, slice int, counts binary"), "sets-seen")
    prints = seen.filter("slice is null").select("row_key", "id", "n", "node")
    levels = _frequency_levels(seen.filter("slice is not null").select("slice", "counts"))

    # Tokens that only copies of one set have in common do not count. The rows move once, and lone tokens are never stored.
    rare = texts.select("text").mapInArrow(_rare_tokens(shingle, percent, levels), "token long, node long")
    held = Window.partitionBy("token")
    shared = materialize(rare.withColumn("several", F.min("node").over(held) < F.max("node").over(held))
                         .filter("several").select("token", "node").distinct(), "sets-shared")

    one = prints.filter("node is not null").groupBy("node").agg(
        F.min(F.struct("id", "row_key")).alias("one"), F.first("n").alias("n")).select("node", "one.*", "n")
    met = one.join(shared.groupBy("node").count(), "node").filter(_enough("count", "n", percent))
    sets = materialize(texts.select("row_key", "text").mapInArrow(
        _stored_texts(shingle, _marks(met)), "node long, n long, least array<long>, text binary").withColumn("shingle", F.lit(shingle)),
        "sets-stored")
    groups = connected(_similar(sets, percent))
    groups = connected(_across_groups(shared, sets, groups, percent).union(groups))

    rooted = one.select(F.col("node").alias("one_node"), "id").join(groups, F.col("one_node") == groups["node"], "left").select(
        "one_node", "id", F.coalesce("root", "one_node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest, "root").select("one_node", "component_id")
    return prints.join(named, prints["node"] == named["one_node"], "left").select(
        "id", "row_key", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
