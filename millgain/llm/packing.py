"""Packing of token ids into sequences of fixed length, in one pass and bounded space.

Each partition keeps a fixed number of open windows. A document's ids go whole
into the window they fit best. If they fit in none and no new window may be
opened, they fill up the fullest one, which is emitted, and the rest is placed
anew. At the end of the partition the open windows are merged, so every
sequence is full but for one at most per partition, which needs padding.

Nothing is shuffled, and a task holds the open windows and one batch of rows.
Sequences are numbered by partition and order, so a repeated task gives the
same numbers. Each document ends with ``end_id``, so a null or empty text still
has one id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.llm.buffers import doc_blocks, flat_bytes
from millgain.llm.tokens import encoder

#: Bits of a sequence number that count sequences within a partition.
_COUNTER_BITS = 36


class Packer:
    """Places runs of ids into windows of ``size``; windows are lists of (document, start, ids)."""

    def __init__(self, size: int, windows: int):
        self.size, self.windows = size, windows
        self.open: list[tuple[int, list]] = []  # free places and content, fullest first

    def place(self, document: tuple, ids: np.ndarray, start: int = 0) -> Iterator[list]:
        """Add a document's ids; yields the windows that became full."""
        while len(ids):
            if len(ids) >= self.size:
                free, content = self.size, []
            else:
                fit = next((i for i, (free, _) in enumerate(self.open) if free >= len(ids)), None)
                if fit is not None:
                    free, content = self.open.pop(fit)
                elif len(self.open) < self.windows:
                    free, content = self.size, []
                else:
                    free, content = self.open.pop(0)
            part, ids = ids[:free], ids[free:]
            content.append((document, start, part))
            start += len(part)
            if len(part) == free:
                yield content
            else:
                self.open.append((free - len(part), content))
                self.open.sort(key=lambda window: window[0])

    def finish(self) -> Iterator[list]:
        """Merge what is left; only the last window may stay short."""
        left, self.open, self.windows = self.open, [], 1
        for _, content in left:
            for document, start, ids in content:
                yield from self.place(document, ids, start)
        yield from (content for _, content in self.open)


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = 2048,
         end_id: int = 1, windows: int = 32) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: id, start (the document's ids before the piece), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset (the
    piece's place in the sequence). Sequences shorter than ``size`` are to be
    padded by the reader.
    """
    if size < 1 or windows < 1:
        raise ValueError("size and windows must be at least 1")

    def rows(sequence: int, content: list) -> list[tuple]:
        out, offset = [], 0
        for (name, total), start, ids in content:
            out.append((name, start, len(ids), ids.tobytes(), total, sequence, offset))
            offset += len(ids)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encode = Packer(size, windows), encoder(tokenizer_file).encode
        number, out, id_type = TaskContext.get().partitionId() << _COUNTER_BITS, [], None

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            names = ("id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            id_type, names = batch.column("id").type, batch.column("id").to_pylist()
            data, offsets = flat_bytes(batch.column("text"))
            for lo, hi in doc_blocks(offsets, 1 << 18):
                ids, at = encode(data[offsets[lo]: offsets[hi]], offsets[lo: hi + 1] - offsets[lo])
                for i in range(hi - lo):
                    own = np.append(ids[at[i]: at[i + 1]], np.uint32(end_id)).astype("<u4")
                    for content in packer.place((names[lo + i], len(own)), own):
                        out += rows(number, content)
                        number += 1
                if out:
                    yield batch_of(out)
                    out = []
        for content in packer.finish():
            out += rows(number, content)
            number += 1
        if out:
            yield batch_of(out)

    columns = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return columns.mapInArrow(run, f"id {dict(columns.dtypes)['id']}, start long, length long, ids binary, "
                                   "doc_tokens long, sequence_id long, offset long")
