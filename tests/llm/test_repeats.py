"""Repeated passages against a brute-force search on small invented texts."""

import hashlib
import random
from collections import Counter

import pytest

from millgain.llm import repeats

LENGTH = 128


def _expected(texts, length=LENGTH):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(hash(t[i: i + length]) for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[hash(t[i: i + length])] > 1:
                gone[i: i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def _texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(300)]
    some = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passages = [some(90) for _ in range(5)]
    texts = ["", None, "a" * 2000, "ab" * 600, some(1500)]
    for _ in range(60):
        text = some(rnd.randint(0, 100))
        for _ in range(rnd.randint(0, 3)):
            at = rnd.randint(0, 60)
            text += rnd.choice(passages)[at: at + rnd.choice([127, 128, 129, 300])] + some(rnd.randint(0, 40))
        texts.append(text)
    return texts + texts[5:12]


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3])
def test_same_as_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.report_repeats(docs, length=LENGTH).select("row.doc_id", "result.*").collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _expected(texts)


@pytest.mark.parametrize("length, copies", [(400, 999), (400, 1001), (1500, 500), (1500, 700)])
def test_one_anchor_in_many_documents(spark, length, copies):
    """A passage just too short to go, in ever other surroundings, on both sides of what one index holds."""
    rnd = random.Random(1)
    some = lambda n: rnd.randbytes(n // 2).hex()
    passage = some(length - 10)
    texts = [some(length // 2) + "x" + passage + "y" + some(length // 2) for _ in range(copies)]
    texts += ["z" + passage + "w" * 12, "v" + passage + "w" * 12]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.report_repeats(docs, length=length).select("row.doc_id", "result.*").collect()
    expected = _expected(texts, length)
    assert sum(e[2] for e in expected) >= 2
    assert [tuple(r)[1:] for r in sorted(found)] == expected


def test_very_long_document(spark):
    """Repeats within one document that is read in parts, one of them across the seam of two."""
    rnd = random.Random(9)
    parts = [rnd.randbytes(n).hex() for n in (90_000, 200, 41_000, 30_000)]
    texts = [parts[0] + parts[1] + parts[2] + parts[1] + parts[3] + parts[2][-300:],
             "é" + parts[2][82_000 - 600:] + "é", "x" * 20 + parts[0][-500:] + parts[1][:90]]
    seam = repeats.BLOCK - 100
    texts.append(texts[0][seam: seam + 200])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.report_repeats(docs, length=LENGTH).select("row.doc_id", "result.*").collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _expected(texts)


def test_cleaned_documents_keep_columns_and_odd_rows(spark):
    """A column named like an internal one stays; repeated rows go as a whole; null ids and texts stay."""
    passage = "".join(chr(0xC0 + i * i % 60) for i in range(300))
    rows = [(1, "x" + passage, "p"), (2, passage + "y", "q"), (None, None, None), (3, "short", "r"), (3, passage, "s")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, row_key string")
    out = repeats.clean_documents(docs)
    assert out.columns == docs.columns
    assert sorted(map(str, (tuple(r) for r in out.collect()))) == sorted(map(str, [
        (1, "x", "p"), (2, "y", "q"), (None, None, None), (3, "short", "r")]))
    assert repeats.clean_documents(docs.limit(0)).count() == 0
