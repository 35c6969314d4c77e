"""Licence notices and benchmark leaks planted in invented documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from millgain.llm import leakage, licenses


def _prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 8))) for _ in range(n))


def test_notices(spark):
    rnd = random.Random(2)
    mit = licenses.NOTICES["MIT"][1]
    texts = [_prose(rnd, 300) + " released under THE mit license! " + _prose(rnd, 50),
             "This work is licensed under the GNU General Public License, version 3.\n" + _prose(rnd, 9),
             _prose(rnd, 40) + "\n" + mit.replace("without restriction", "without limits") + " " + _prose(rnd, 70),
             _prose(rnd, 500), None, "", "Released under the", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sorted((r["id"], r["license"], r["first_word"]) for r in licenses.find_licenses(docs).collect())
    assert found == [(0, "MIT", 300), (1, "GPL-3.0", 0), (2, "MIT", 40), (7, "CC-BY-NC-4.0", 0)]
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_each_notice_names_its_licence(spark):
    """Every notice, in made-up text of its own, is found as its licence and as no other."""
    rnd = random.Random(3)
    cases = [(name, f"{_prose(rnd, rnd.randint(0, 90))} {text} {_prose(rnd, rnd.randint(0, 90))}")
             for name, texts in licenses.NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id int, text string")
    found = sorted((r["id"], r["license"]) for r in licenses.find_licenses(docs).collect())
    assert set(found) ^ {(i, name) for i, (name, _) in enumerate(cases)} == set()


def test_notices_same_as_brute_force(spark):
    """Damaged and whole notices in made-up text, against a count of shared shingles without windows or bands."""
    rnd = random.Random(7)
    notices = {name: (_prose(rnd, n),) for name, n in (("a", 5), ("b", 12), ("c", 40), ("d", 150))}

    def shingles(text):
        words = text.split()
        return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))}

    texts = []
    for _ in range(80):
        parts = [_prose(rnd, rnd.randint(0, 300))]
        for (notice,) in rnd.sample(list(notices.values()), rnd.randint(0, 3)):
            words = notice.split()
            for _ in range(rnd.randint(0, 2)):
                words[rnd.randrange(len(words))] = "changed"
            parts += [" ".join(words), _prose(rnd, rnd.randint(160, 300))]
        texts.append(" ".join(parts))
    expected = set()
    for i, text in enumerate(texts):
        for name, (notice,) in notices.items():
            wanted = shingles(notice)
            share = len(wanted & shingles(text)) / len(wanted)
            if share >= 0.8:
                expected.add((i, name, round(share, 9)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {(r["id"], r["license"], round(r["containment"], 9)) for r in licenses.find_licenses(docs, notices).collect()}
    assert found == expected


def test_leaks(spark):
    rnd = random.Random(4)
    items = [f"{_prose(rnd, rnd.randint(12, 90))}?\n{_prose(rnd, 3)}." for _ in range(60)] + [_prose(rnd, 700), None, " "]
    question, answer = items[5].split("\n")
    texts = [_prose(rnd, 200) + " " + items[5].upper() + " " + _prose(rnd, 300), items[60], _prose(rnd, 400), None, "",
             question + " " + _prose(rnd, 200), _prose(rnd, 3000) + items[7].replace("\n", " -- ") + items[8]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    known = spark.createDataFrame([(f"i{n}", t) for n, t in enumerate(items)], "item_id string, text string")
    found = sorted((r["id"], r["item"]) for r in leakage.leaks(docs, known).collect())
    # Document 5 has the question without its answer.
    assert found == [(0, "i5"), (1, "i60"), (6, "i7"), (6, "i8")]
    assert [r["doc_id"] for r in leakage.without_leaks(docs, known).orderBy("doc_id").collect()] == [2, 3, 4, 5]
    assert leakage.without_leaks(docs, known.limit(0)).count() == len(texts)
    assert leakage.leaks(docs.limit(0), known).count() == leakage.leaks(docs, known.limit(0)).count() == 0


def test_items_in_several_passes(spark, monkeypatch):
    rnd = random.Random(6)
    items = [_prose(rnd, 40) for _ in range(30)]
    texts = [_prose(rnd, 100) + " " + items[i % 30] if i % 2 else _prose(rnd, 150) for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    known = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    monkeypatch.setattr(leakage, "PASS_BYTES", 3000)
    found = sorted((r["id"], r["item"]) for r in leakage.leaks(docs, known).collect())
    assert found == [(i, i % 30) for i in range(40) if i % 2]
    assert [r["doc_id"] for r in leakage.without_leaks(docs, known).orderBy("doc_id").collect()] == list(range(0, 40, 2))


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
@pytest.mark.parametrize("postings", [1, 1 << 18])
def test_search_equals_full_scoring(monkeypatch, threshold, postings):
    """Skipping loses no item: every passage is also scored against every item, term by term."""
    monkeypatch.setattr(leakage, "POSTINGS", postings)
    rnd = random.Random(8)
    common = [_prose(rnd, 1) for _ in range(300)]

    def text(n):
        return " ".join(rnd.choice(common[: rnd.choice((5, 50, 300))]) for _ in range(n))

    items = [text(rnd.randint(20, 60)) for _ in range(45)]
    (index,) = leakage.build_indexes(items)
    texts = [text(400), "", text(30), text(90) + " " + items[3], items[7], text(700)]
    words = [t.split() for t in texts]
    hashes = [leakage._words_of(t) for t in texts]
    firsts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    found = {(t, start, i): score for t, start, i, score in index.search(np.concatenate(hashes), firsts, threshold)}

    split = [i.split() for i in items]
    mean = sum(map(len, split)) / len(split)
    df = Counter(w for i in split for w in set(i))
    weights = [{w: math.log1p((45 - df[w] + 0.5) / (df[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(i) / mean))
                for w, n in Counter(i).items()} for i in split]
    expected = {}
    for t, ws in enumerate(words):
        for stripe in range(-1, len(ws) // index.step + 1):
            passage = set(ws[max(0, stripe * index.step): (stripe + 2) * index.step])
            for i, own in enumerate(weights):
                score = sum(v for w, v in own.items() if w in passage) / sum(own.values())
                if score >= threshold:
                    key = t, int(firsts[t]) + max(0, stripe * index.step), i
                    expected[key] = max(score, expected.get(key, 0))
    assert {k for k, v in expected.items() if v > threshold + 1e-5} <= set(found) <= set(expected) | {
        k for k, v in found.items() if v < threshold + 1e-5}
