"""Token ids, packing and the token store against the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millgain.llm import packing, tokens, tokenstore
from millgain.llm.buffers import flat_bytes
from millgain.llm.tokens import Encoder, tokenizer_path
from millgain.sources.store import new_run_dir


def _texts():
    rnd = random.Random(3)
    letters = "aAbéÉ×÷ß'’.,!?-—#12٣\x00\x1c\u0301 \n\t\xa0\x85Σς😀İ"
    odd = ["It's a TEST... don't!! <|endoftext|> x", "\x1ca\x1d b\xa0c d\x85e", "a.b. A.,;x", "can't've 's 'S it'S.", "", " \n"]
    return odd + ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 12))) for _ in range(1500)]


@pytest.mark.parametrize("name, chunk", [("word_bpe_49k.json", tokens.CHUNK), ("word_bpe_49k.json", 40), ("byte_bpe_50k.json", 40)])
def test_ids_are_those_of_the_library(monkeypatch, name, chunk):
    monkeypatch.setattr(tokens, "CHUNK", chunk)
    path, texts = tokenizer_path(name=name), _texts()
    ids, at = Encoder(path).encode(*flat_bytes(pa.array(texts)))
    library = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def _docs(spark):
    texts = [None, "", "word " * 5000, *(" ".join(["some", "words", "here"] * n) for n in range(1, 120))]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), texts


def test_packing_covers_every_id_once(spark):
    docs, texts = _docs(spark)
    library = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack(docs.coalesce(1), tokenizer_path(), size=256, windows=4).collect()
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p["id"] == i), key=lambda p: p["start"])
        expected = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p["ids"] for p in own) == expected
        assert {p["doc_tokens"] for p in own} == {len(expected) // 4}
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == lengths.get(p["sequence_id"], 0)
        lengths[p["sequence_id"]] = p["offset"] + p["length"]
    assert sum(n != 256 for n in lengths.values()) <= 1
    assert packing.pack(docs.limit(0), tokenizer_path()).count() == 0


def test_store_round_trip(spark):
    docs, texts = _docs(spark)
    docs = docs.union(spark.createDataFrame([(None, "no id"), (7, "again")], docs.schema))
    path = new_run_dir(spark, "store-test")
    tokenstore.write(docs, path, tokenizer_path())
    found = tokenstore.read(spark, path).select("id", "start", "n_tokens", F.crc32("ids").alias("crc")).orderBy("start").collect()
    assert [r["id"] for r in found] == [None, *sorted([*range(len(texts)), 7])]
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    library = Tokenizer.from_file(tokenizer_path())
    expected = [zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for t in texts]
    assert [r["crc"] for r in found if r["id"] not in (None, 7)] == [c for i, c in enumerate(expected) if i != 7]
    assert sorted(r["id"] for r in tokenstore.read(spark, path, [7, 30, 999]).collect()) == [7, 7, 30]
    empty = new_run_dir(spark, "store-test")
    tokenstore.write(docs.limit(0), empty, tokenizer_path())
    assert tokenstore.read(spark, empty).count() == 0
