"""Shared helpers: row identity in Spark, and texts as flat byte arrays inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd multiplier of the polynomial hashes below; they work modulo 2^64, where every odd number has an inverse.
_RADIX = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def packed_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``df`` as one struct column ``row``, with ``id`` and an identity ``row_key``.

    Packing keeps the caller's columns apart from an operator's own, whatever
    they are called. ``row_key`` hashes id and text, so rows with the same id
    but different texts stay apart, and exact repeats of a row share all that
    an operator finds out about them.
    """
    return df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), df[id_col].alias("id"),
                     F.xxhash64(df[id_col], df[text_col]).alias("row_key"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition of two tables that carry ``id`` and ``row_key``; ids may be null."""
    return (left["row_key"] == right["row_key"]) & left["id"].eqNullSafe(right["id"])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """An Arrow string or binary array as its UTF-8 bytes and the offsets of its values (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    at = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def doc_blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of values with about ``size`` bytes together; a longer value is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def scrambled(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * _MIX
    return h ^ (h >> np.uint64(29))


class RollingHash:
    """64-bit hashes of any substring, from one pass over the bytes.

    ``prefix`` sums byte times radix power; a difference of two prefix sums,
    divided by the power at its start, depends on the substring alone.
    """

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(self._powers) < n:
            size = 1 << (n - 1).bit_length()
            cls = type(self)
            cls._powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, _RADIX, np.uint64)]))
            inverse = np.uint64(pow(_RADIX, -1, 1 << 64))
            cls._inverses = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, inverse, np.uint64)]))
        self.prefix = np.zeros(n, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[: n - 1], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self.prefix[ends] - self.prefix[starts]) * self._inverses[starts])

    def of_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from every position on."""
        n = max(0, len(self.prefix) - length)
        return scrambled((self.prefix[length:] - self.prefix[:n]) * self._inverses[:n])
