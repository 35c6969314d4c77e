"""Counts against plain Python, the binomial test against exact sums, and the bound on held-out documents."""

import random
import re
from collections import Counter
from math import ceil, comb, log2

import pytest
from pyspark.sql import functions as F

from millgain.llm import quality


def _counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i: i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i: i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts(spark):
    texts = [None, "", " \n \n a b", "x", "\x0b a\x0cb\r\n\na\n", "a " * 50, "\xa0 é ü 😀 #|$", "a b c\n" * 9 + "d e\na b c",
             " ".join(str(i % 11) for i in range(60)), " ".join(map(str, range(100)))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = sorted(quality.text_counts(docs, F.col("text")).drop("text").collect())
    assert [tuple(r)[1:] for r in found] == [_counts(t) for t in texts]


def test_binomial_tail(spark):
    cases = [(0, 100, 0.05), (2, 100, 0.05), (40, 2000, 0.03), (9, 100, 0.05)]
    rows = spark.createDataFrame(cases, "k long, n long, rate double")
    found = [r[0] for r in rows.select(quality.binomial_tail(F.col("k"), F.col("n"), F.col("rate"))).collect()]
    exact = [1.0 if k >= n * p else sum(comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)) for k, n, p in cases]
    assert found == pytest.approx(exact)


def test_cutoffs_same_as_trying_each(spark):
    """Every cutoff of every stratum and measure is tried on made-up counts, with its exact binomial tail."""
    rnd = random.Random(12)
    rows = []
    for stratum, n in (("a", 700), ("b", 400), ("few", 60)):
        for _ in range(n):
            good, words = rnd.random() < 0.7, rnd.randint(20, 300)
            high = 1 if good and rnd.random() < 0.98 else rnd.choice((1, 4, 12))
            rows.append((stratum, good, words, words * rnd.randint(3, 7), *(rnd.randint(0, 5) * high for _ in range(3))))
    names = {"symbols": 4, "repeated_lines": 5, "repeated_words": 6, "long_words": 3}
    labelled = spark.createDataFrame(
        rows, "stratum string, good boolean, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long")

    rate, confidence, cost = 0.2 / 4, 0.9, 2.0
    expected = {}
    for stratum in ("a", "b", "few"):
        for name, column in names.items():
            own = [(r[1], ceil(4 * log2(r[column] / r[2])) if r[column] else -1000) for r in rows if r[0] == stratum]
            n, best = sum(good for good, _ in own), None
            for cutoff in {level for _, level in own} - {-1000}:
                lost = sum(good and level > cutoff for good, level in own)
                caught = sum(not good and level > cutoff for good, level in own)
                tail = sum(comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(lost + 1)) if lost < n * rate else 1
                if tail <= (1 - confidence) / (4 * 3) and caught - cost * lost > 0:
                    best = max(best or (0, 0), (caught - cost * lost, cutoff))
            if best:
                expected.setdefault(stratum, {})[name] = best[1]
    found = quality.certified_cutoffs(labelled, 0.2, confidence, cost).collect()
    assert {r["stratum"]: r["limits"] for r in found} == expected
    assert len(expected) >= 2 and "few" not in expected


def test_fitted_cutoffs_reject_symbols_and_keep_good_documents(spark):
    """Invented documents: bad ones are full of symbols; every tenth document has no label and tests the cutoffs."""
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), (F.col("id") % 6 == 0).alias("bad"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat(
            F.hex(F.xxhash64("id", i)), F.when(F.col("id") % 6 == 0, "$$$").otherwise(""))), " ").alias("text"))
    labels = docs.filter("doc_id % 10 > 0").select("doc_id", F.when(F.col("bad"), 0).otherwise(1).alias("quality"))
    kept = quality.keep_good(docs, labels).filter("doc_id % 10 = 0")
    assert kept.filter("bad").count() == 0
    assert kept.count() >= 0.98 * docs.filter("doc_id % 10 = 0 and not bad").count()


def test_no_labels_and_odd_rows(spark):
    good = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, good, None), (None, good + "x", "en"), (2, None, "en")], "doc_id int, text string, lang string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    assert sorted(str(r["doc_id"]) for r in quality.keep_good(docs, labels).collect()) == ["1", "None"]
    assert quality.keep_good(docs.limit(0), labels).count() == 0
