"""A Merkle manifest of a dataset, with a witness for every document.

Every document is a leaf digest. Within a group (the source, say) the leaves
stand in ascending order; each run of ``ARITY`` consecutive nodes becomes the
digest of the run, level by level, until one node is left. The groups' nodes
form a tree of the same kind. A document's witness holds, per level, the
digests beside its node; with it, the root can be recomputed from the document
alone, so one document can be checked without the others.

Witnesses grow incrementally. Leaves are appended in order, aligned to blocks of
``BLOCK`` leaves that are built apart. An appended leaf starts an empty witness
in an open subtree; whenever a run of siblings completes, the witnesses below
each of them are extended by the others. The roots of the blocks are appended
to a tree of blocks in the same way, and what their witnesses gain there
extends those of their leaves. A task holds one block, however large a group.

Null values and groups count as such: a null has a digest of its own, and the
null group comes first. Leaves that are equal in the order columns are ordered
by their digest; exact repeats of a row get neighbouring leaves. A group of one
leaf has that leaf as its node. Extra columns travel along, whatever their
names. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millgain.sources.store import materialize

#: Nodes that become one on the next level.
ARITY = 3
#: Levels built within one task, and the leaves below them.
BLOCK_LEVELS = 7
BLOCK = ARITY ** BLOCK_LEVELS

_BUILT = (T.StructType().add("node", T.StringType())
          .add("witness", T.ArrayType(T.StructType().add("left", T.StringType()).add("right", T.StringType()))))


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value with its length in bytes, so that no two rows share an input; nulls are ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf digest and its witness."""
    return F.aggregate(witness, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def witness_digest(witness: Column) -> Column:
    """One digest of all digests in a witness, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(witness, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


class OpenTree:
    """A tree under construction: its open subtrees, and the partial witnesses of all leaves appended so far."""

    def __init__(self):
        self.witnesses: list[list[tuple[str, str]]] = []
        self._open: list[list[tuple[str, int]]] = [[]]  # per level: digest and first leaf of each subtree

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._place(0, leaf, len(self.witnesses) - 1)

    def _place(self, level: int, digest: str, first: int) -> None:
        if level == len(self._open):
            self._open.append([])
        self._open[level].append((digest, first))
        if len(self._open[level]) == ARITY:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        ends = [first for _, first in siblings[1:]]
        # Lower levels have nothing open here, so the last sibling reaches to the newest leaf.
        for i, ((_, first), end) in enumerate(zip(siblings, [*ends, len(self.witnesses)])):
            beside = "".join(d for d, _ in siblings[:i]), "".join(d for d, _ in siblings[i + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf].append(beside)
        self._place(level + 1, hashlib.sha256("".join(d for d, _ in siblings).encode()).hexdigest(), siblings[0][1])

    def close(self, levels: int) -> str:
        """Complete what is open below ``levels``, and return the one node left there."""
        for level in range(levels):
            if level < len(self._open) and self._open[level]:
                self._complete(level)
        return self._open[levels][0][0]


def _levels(size: int, most: int) -> int:
    """Levels from ``size`` nodes to one, but for ``most`` at the root of a block."""
    levels = 0
    while levels < most and ARITY ** levels < size:
        levels += 1
    return levels


def _append_blocks(block_levels: int):
    """Build the block of every run of rows with one tree and block number; rows arrive in order."""
    def built(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        held = pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
        tree, levels = OpenTree(), _levels(held.column("size")[0].as_py(), block_levels)
        for leaf in held.column("digest").to_pylist():
            tree.append(leaf)
        node = tree.close(levels)
        beside = [b for witness in tree.witnesses for b in witness]
        pairs = pa.StructArray.from_arrays([pa.array([b[i] for b in beside], pa.string()) for i in (0, 1)], ["left", "right"])
        offsets = pa.array([levels * i for i in range(len(held) + 1)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [*held.columns, pa.array([node] * len(held)), pa.ListArray.from_arrays(offsets, pairs)],
            [*held.schema.names, "node", "witness"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            names = list(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist()))
            first = 0
            for i in range(1, len(names) + 1):
                if i == len(names) or names[i] != names[first]:
                    if names[first] != current and rows:
                        yield built(rows)
                        rows = []
                    current = names[first]
                    rows.append(batch.slice(first, i - first))
                    first = i
        if rows:
            yield built(rows)
    return run


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, place, digest, ...) with their ``position`` in the tree and its ``size``.

    The rows are sorted across the cluster and counted per sorted part, so a
    tree of any size is numbered without passing through one task.
    """
    ordered = materialize(
        leaves.repartitionByRange("tree", "place", "digest").sortWithinPartitions("tree", "place", "digest")
        .withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "manifest-order")
    parts = ordered.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select(F.col("tree").alias("of_tree"), F.col("part").alias("of_part"),
                          (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    return ordered.join(shifts, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("part") == F.col("of_part"))).select(
        *leaves.columns, (F.col("at") + F.col("shift")).alias("position"), "size")


def witnessed(leaves: DataFrame) -> DataFrame:
    """Build the trees of ``leaves`` (tree, place, digest, row), one for each value of ``tree``.

    Returns tree, row, ``node`` (the tree's last node) and ``witness``.
    """
    rounds = []
    nodes = _numbered(leaves)
    while True:
        blocks = nodes.withColumn("block", F.expr(f"position div {BLOCK}"))
        built = materialize(
            blocks.repartition("tree", "block").sortWithinPartitions("tree", "block", "position")
            .mapInArrow(_append_blocks(BLOCK_LEVELS), T.StructType([*blocks.schema, *_BUILT])), "manifest-blocks")
        rounds.append(built)
        if built.filter(f"size > {BLOCK}").isEmpty():
            break
        nodes = built.filter(f"position % {BLOCK} = 0").select(
            "tree", F.col("node").alias("digest"), F.col("block").alias("position"),
            F.expr(f"(size + {BLOCK - 1}) div {BLOCK}").alias("size"))
    found = rounds.pop()
    while rounds:
        above = found.select(F.col("tree").alias("of_tree"), F.col("position").alias("of_block"),
                             F.col("node").alias("last"), F.col("witness").alias("more"))
        below = rounds.pop()
        found = below.join(above, F.col("tree").eqNullSafe(F.col("of_tree")) & (F.col("block") == F.col("of_block"))).select(
            *[c for c in below.columns if c not in ("node", "witness")], F.col("last").alias("node"),
            F.concat("witness", "more").alias("witness"))
    return found.select("tree", "row", "node", "witness")


def manifest(docs: DataFrame, leaf: Column, id_col: str = "doc_id", group_col: str = "source",
             extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``row`` (id, leaf and the ``extra`` columns), subroot, root and witness.

    ``leaf`` is the digest column, such as :func:`leaf_digest` of the columns to protect. Rows are sorted and
    written with their digests and the extra columns only, so texts stay where they are.
    """
    row = F.struct(docs[id_col].alias("id"), leaf.alias("leaf"), *(c.alias(name) for name, c in (extra or {}).items()))
    packed = docs.select(docs[group_col].alias("tree"), row.alias("row"))
    groups = witnessed(packed.select("tree", F.col("row.id").alias("place"), F.col("row.leaf").alias("digest"), "row"))
    subroots = groups.groupBy("tree").agg(F.min("node").alias("digest"))
    top = witnessed(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), "digest",
                                    F.col("tree").alias("row"))).select(
        F.col("row").alias("group"), F.col("node").alias("root"), F.col("witness").alias("more"))
    return groups.join(top, F.col("tree").eqNullSafe(F.col("group"))).select(
        "row", F.col("node").alias("subroot"), "root", F.concat("witness", "more").alias("witness"))


def check_received(docs: DataFrame, fields: Sequence[str], received: dict[str, str], id_col: str = "doc_id",
                   group_col: str = "source") -> DataFrame:
    """Check received rows against the manifest of the rows as sent.

    ``fields`` are the protected columns of ``docs``; ``received`` names the column that holds what has arrived for
    those that were transferred. Returns id, leaf, subroot, root, witness, folded_root and verified.
    """
    built = manifest(docs, leaf_digest(*[docs[c] for c in fields]), id_col, group_col,
                     {"received": leaf_digest(*[docs[received.get(c, c)] for c in fields])})
    return built.select("row.id", "row.leaf", "subroot", "root", "witness",
                        folded(F.col("row.received"), F.col("witness")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
