"""Benchmark items that leaked into training documents.

The items form a BM25 inverted index, and every passage of every document is a
query against it. A passage's score for an item is the BM25 sum over their
common terms, as a share of what the item scores against itself, so one
threshold suits items of any length. As in block-max WAND, items lie in small
blocks, and the postings of a term name the blocks that have it, with the
largest weight there. The weakest terms of a passage, which together cannot bring a
set share of the threshold, are not followed. Blocks that the other terms lead to
are scored only if the summed maxima, with what the weakest could add, reach the
threshold.

Every item at or above the threshold is then verified: the five-word shingles of its
question and of its answer must both occur in the passage and its surroundings
to the given share. The last line of an item is its answer; an item of one
line has a question only. A part of fewer than five words is one shingle.

Case and punctuation do not count. Passages are as long as two items of the
item's length class and overlap by half, so a leaked item lies within one.
Null and empty texts hold no leaks, and items without words are ignored. Exact
repeats of a document or an item are searched and reported each on their own.
Other columns are ignored or kept, whatever their names. An empty table gives an
empty result.

Items are indexed in passes of bounded size, however many there are. Each pass
reads the documents anew, so a task holds one index at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from millgain.llm.buffers import RollingHash, doc_blocks, flat_bytes, scrambled
from millgain.sources.store import materialize

SHINGLE = 5
#: Items per block of the index.
BLOCK = 8
#: Text of the items that one pass indexes and sends to the tasks, at most, but for one longer item.
PASS_BYTES = 1 << 22
#: Postings followed at once, but for one passage with more.
POSTINGS = 1 << 18
#: Share of the threshold that the terms which are not followed could bring together, at most.
WEAK = 0.1
#: Words of the shortest passage's half.
LEAST_STEP = 64

_SPLITS = np.ones(256, bool)
_SPLITS[128:] = False
for _low, _high in (b"09", b"az", b"AZ"):
    _SPLITS[_low: _high + 1] = False


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of lower-cased texts, and the index of each text's first word (with a final count)."""
    apart = np.concatenate([_SPLITS[data], [True]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~apart[:-1] & (np.concatenate([[True], apart[:-2]]) | edge[:-1])) if len(data) else offsets[:0]
    ends = np.flatnonzero(~apart[:-1] & (apart[1:] | edge[1:])) + 1 if len(data) else offsets[:0]
    return RollingHash(data).of(starts, ends), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of every run of five words; of all words where there are fewer."""
    size = min(SHINGLE, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = scrambled(out + words[i: i + len(out)])
    return out


class ItemIndex:
    """BM25 weights of items of one length class, as shares of each item's own score."""

    def __init__(self, numbers: list[int], words: list[np.ndarray], parts: list[list[np.ndarray]], step: int,
                 k1: float = 1.2, b: float = 0.75):
        self.numbers, self.step = np.array(numbers), step
        self.parts = parts
        self.terms = np.unique(np.concatenate(words))
        self.blocks = -(-len(words) // BLOCK)
        lengths = np.array([len(w) for w in words])
        pairs = np.repeat(np.arange(len(words)), lengths) * len(self.terms) + np.searchsorted(self.terms, np.concatenate(words))
        pairs, tf = np.unique(pairs, return_counts=True)
        item, term = pairs // len(self.terms), pairs % len(self.terms)
        df = np.bincount(term, minlength=len(self.terms))
        weights = (tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / lengths.mean()))
                   * np.log1p((len(words) - df + 0.5) / (df + 0.5))[term])
        weights /= np.maximum(np.bincount(item, weights), 1e-9)[item]
        # One posting per term and block of items, in order of both, with the weights of the block's items.
        self.postings, at = np.unique(term * self.blocks + item // BLOCK, return_inverse=True)
        self.weights = np.zeros((len(self.postings), BLOCK), np.float32)
        self.weights[at, item % BLOCK] = weights
        self.maxima = self.weights.max(axis=1)
        self.block_of = self.postings % self.blocks
        self.first = np.searchsorted(self.postings, np.arange(len(self.terms) + 1) * self.blocks)
        self.most = np.maximum.reduceat(self.maxima, self.first[:-1])
        self.slots = np.full(1 << (4 * len(self.terms)).bit_length(), -1, np.int32)
        self.slots[(self.terms & np.uint64(len(self.slots) - 1)).astype(np.int64)] = np.arange(len(self.terms))
        self.crowded = self.slots[(self.terms & np.uint64(len(self.slots) - 1)).astype(np.int64)] != np.arange(len(self.terms))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Term number of each word, or -1."""
        slot = self.slots[(words & np.uint64(len(self.slots) - 1)).astype(np.int64)]
        out = np.where((slot >= 0) & (self.terms[slot] == words), slot, -1)
        rest = self.terms[self.crowded]  # terms whose slot another term took
        if len(rest):
            found = np.flatnonzero((slot >= 0) & (out < 0))
            at = np.minimum(np.searchsorted(rest, words[found]), len(rest) - 1)
            hit = rest[at] == words[found]
            out[found[hit]] = np.flatnonzero(self.crowded)[at[hit]]
        return out

    def search(self, words: np.ndarray, firsts: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """Text, first word of the passage, item and score, for every passage and item at or above the threshold."""
        terms = self.lookup(words)
        at = np.flatnonzero(terms >= 0)
        if not len(at):
            return
        text = np.searchsorted(firsts, at, side="right") - 1
        stripe = (at - firsts[text]) // self.step
        # Number the stripes of all texts; a passage is a stripe with the one after it.
        stripes = np.diff(firsts) // self.step + 2
        base = np.concatenate([[0], np.cumsum(stripes)])
        passage = base[text] + stripe
        width = np.int64(len(self.terms))
        pairs = np.unique(np.concatenate([passage + 1, passage]) * width + np.concatenate([terms[at], terms[at]]))
        passage, term = pairs // width, pairs % width
        for number, found in self._scored(passage, term, threshold):
            t = int(np.searchsorted(base, number, side="right")) - 1
            for i, score in found:
                yield t, int(firsts[t] + max(0, number - base[t] - 1) * self.step), i, score

    def _scored(self, passage: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[int, list[tuple[int, float]]]]:
        """Passages with the items that reach the threshold; ``passage`` and ``term`` are the distinct terms of each, in order."""
        threshold -= 1e-6  # sums of rounded weights
        order = np.lexsort((self.most[term], passage))
        passage, term = passage[order], term[order]
        begins = np.flatnonzero(np.concatenate([[True], np.diff(passage) != 0]))
        sizes = np.diff(np.append(begins, len(passage)))
        most = np.cumsum(self.most[term], dtype=np.float64)
        most -= np.repeat(most[begins] - self.most[term[begins]], sizes)
        followed = most >= WEAK * threshold
        weak = np.zeros(len(begins))
        np.maximum.at(weak, np.repeat(np.arange(len(begins)), sizes)[~followed], most[~followed])
        lengths = np.where(followed, self.first[term + 1] - self.first[term], 0)
        # A group of passages takes its postings, and a sum for each of its passages and blocks.
        total = np.concatenate([[0], np.cumsum(np.add.reduceat(lengths, begins) + self.blocks)])
        low = 0
        while low < len(begins):
            high = max(low + 1, int(np.searchsorted(total, total[low] + POSTINGS, side="right")) - 1)
            a, b = begins[low], begins[high] if high < len(begins) else len(passage)
            if lengths[a:b].any():
                yield from self._score_group(passage[a:b], term[a:b], lengths[a:b], begins[low:high] - a, weak[low:high], threshold)
            low = high

    def _score_group(self, passage, term, lengths, begins, weak, threshold):
        ends = np.append(begins[1:], len(passage))
        at = np.arange(lengths.sum()) + np.repeat(self.first[term] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        owner = np.repeat(np.repeat(np.arange(len(begins)), ends - begins), lengths)
        bound = np.bincount(owner * self.blocks + self.block_of[at], self.maxima[at], len(begins) * self.blocks)
        bound = bound.reshape(-1, self.blocks) + weak[:, None]
        for p, block in zip(*np.nonzero(bound >= threshold)):
            wanted = term[begins[p]: ends[p]] * self.blocks + block
            place = np.minimum(np.searchsorted(self.postings, wanted), len(self.postings) - 1)
            scores = self.weights[place[self.postings[place] == wanted]].sum(axis=0)
            found = np.flatnonzero(scores >= threshold)
            if len(found):
                yield int(passage[begins[p]]), [(int(block * BLOCK + i), float(scores[i])) for i in found]


def build_indexes(texts: list[str]) -> list[ItemIndex]:
    """One index per length class of the items."""
    classes: dict[int, list[tuple[int, np.ndarray, list[np.ndarray]]]] = {}
    for number, text in enumerate(texts):
        lines = [w for w in (_words_of(line) for line in (text or "").split("\n")) if len(w)]
        if lines:
            parts = [np.concatenate(lines[:-1]), lines[-1]] if len(lines) > 1 else lines
            words = np.concatenate(lines)
            step = max(LEAST_STEP, 1 << (len(words) - 1).bit_length())
            classes.setdefault(step, []).append((number, words, [np.unique(shingle_hashes(p)) for p in parts]))
    return [ItemIndex(*map(list, zip(*items)), step) for step, items in sorted(classes.items())]


def _words_of(text: str) -> np.ndarray:
    data = np.frombuffer(text.lower().encode(), np.uint8)
    return hashed_words(data, np.array([0, len(data)]))[0]


def find_leaks(texts: pa.Array, indexes: list[ItemIndex], threshold: float, overlap: float) -> list[dict]:
    """Per text, each leaked item's number with its best score and the overlaps of question and answer."""
    data, offsets = flat_bytes(texts)
    found: list[dict] = [{} for _ in range(len(texts))]
    for lo, hi in doc_blocks(offsets, 1 << 18):
        words, firsts = hashed_words(data[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
        for index in indexes:
            for text, start, item, score in index.search(words, firsts, threshold):
                near = words[max(firsts[text], start - index.step): min(firsts[text + 1], start + 3 * index.step)]
                shares = [np.isin(part, _shingles_for(near, part, index.parts[item])).mean() for part in index.parts[item]]
                number = int(index.numbers[item])
                if min(shares) >= overlap and score > found[lo + text].get(number, (0.0,))[0]:
                    found[lo + text][number] = (score, float(shares[0]), float(shares[1]) if len(shares) > 1 else None)
    return found


def _shingles_for(near: np.ndarray, part: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    """Shingles of ``near`` of the sizes that a part can have; only a short part has one shingle of under five words."""
    if len(part) > 1:
        return shingle_hashes(near)
    runs = [np.zeros(len(near), np.uint64)]
    for i in range(min(SHINGLE, len(near))):
        n = len(near) - i
        runs.append(scrambled(runs[-1][:n] + near[i:]))
    return np.concatenate(runs[1:]) if len(near) else near


def _searcher(held: Broadcast, item_type: pa.DataType, threshold: float, overlap: float):
    def search(texts: pa.Array) -> pa.Array:
        names, indexes = held.value
        found = find_leaks(texts, indexes, threshold, overlap)
        flat = [(names[number], *leak) for leaks in found for number, leak in sorted(leaks.items())]
        types = (item_type, pa.float64(), pa.float64(), pa.float64())
        leaks = pa.StructArray.from_arrays([pa.array([row[i] for row in flat], t) for i, t in enumerate(types)],
                                           ["item", "score", "question_overlap", "answer_overlap"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), leaks)
    return search


def leak_searches(items: DataFrame, item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.6,
                  overlap: float = 0.8) -> Iterator[Callable[[Column], Column]]:
    """One function per pass over the items: from a text to its leaks, as array of (item, score, overlaps)."""
    item_type = items.schema[item_col].dataType
    leak = (T.StructType().add("item", item_type).add("score", T.DoubleType())
            .add("question_overlap", T.DoubleType()).add("answer_overlap", T.DoubleType()))
    arrow_item = to_arrow_type(item_type)
    spark = items.sparkSession
    size = items.agg(F.sum(F.octet_length(item_text_col))).first()[0] or 0
    passes = -(-size // PASS_BYTES)
    for n in range(passes):
        chosen = items.filter(F.pmod(F.xxhash64(item_col, item_text_col), F.lit(passes)) == n)
        rows = chosen.select(item_col, item_text_col).collect()
        held = spark.sparkContext.broadcast(([r[0] for r in rows], build_indexes([r[1] for r in rows])))
        search = F.arrow_udf(_searcher(held, arrow_item, threshold, overlap), T.ArrayType(leak))
        yield lambda text, search=search: search(F.lower(F.coalesce(text, F.lit(""))))


def leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
          **rules) -> DataFrame:
    """One row per document and leaked item: id, item, score, question_overlap, answer_overlap."""
    found = [docs.select(docs[id_col].alias("id"), F.explode(search(docs[text_col])).alias("leak")).select("id", "leak.*")
             for search in leak_searches(items, item_col, **rules)]
    if not found:  # no items
        leak = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("item", items.schema[item_col].dataType)])
        return docs.sparkSession.createDataFrame([], leak.add("score", "double").add("question_overlap", "double")
                                                 .add("answer_overlap", "double"))
    return reduce(DataFrame.union, found)


def without_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` in which no item leaked, unchanged."""
    for n, search in enumerate(leak_searches(items, **rules)):
        if n:
            docs = materialize(docs, "without-leaks")
        docs = docs.filter(F.size(search(docs[text_col])) == 0)
    return docs
