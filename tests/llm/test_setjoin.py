"""Groups of similar documents against a comparison of all pairs on small invented texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from millgain.llm import setjoin


def _set(text, shingle=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()


def _texts():
    rnd = random.Random(11)
    words = ["".join(rnd.choice("abcdeÉ") for _ in range(rnd.randint(1, 7))) for _ in range(3000)]
    notice = [rnd.choice(words) for _ in range(60)]
    texts = ["", None, " \t", "a", "A", "a b", "A  b\n", "a b c d e", "a b c d e f", "\xa0 x", "\xa0\nX"]
    for _ in range(30):
        base = [rnd.choice(words) for _ in range(rnd.randint(3, 200))]
        if rnd.random() < 0.5:
            base += notice
        for _ in range(rnd.randint(1, 8)):
            copy = list(base)
            for _ in range(rnd.randint(0, 1 + len(base) // 40)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    long = [rnd.choice(words) for _ in range(70_000)]
    return [*texts, " ".join(long), " ".join(long[:60_000]), " ".join(long[:50_000])]


def _groups(sets, percent=80):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return group


@pytest.mark.parametrize("change", [{}, {"few": 5}, {"MEETING": 2, "GROUP_TOKENS": 100}, {"MARKS": 1, "UNPACKED": 3}])
def test_same_groups_as_all_pairs(spark, monkeypatch, change):
    """The groups decide how much is compared, not what is found."""
    similar = setjoin._similar
    for name, value in change.items():
        if name == "few":
            monkeypatch.setattr(setjoin, "_similar", lambda sets, percent: similar(sets, percent).limit(value))
        else:
            monkeypatch.setattr(setjoin, name, value)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    found = sorted(setjoin.similar_documents(docs.repartition(4)).collect())
    sets = [_set(t) for t in texts]
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert [r["component_id"] for r in found] == _groups(sets)


def test_tokens_of_unlike_texts_are_not_stored(spark, monkeypatch):
    """What is stored grows with the documents and with the tokens that different ones share."""
    stored, materialize = {}, setjoin.materialize

    def counted(df, purpose):
        table = materialize(df, purpose)
        stored[purpose] = table.count()
        return table

    monkeypatch.setattr(setjoin, "materialize", counted)
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) for i in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), (100, texts[7] + " more")], "doc_id long, text string").coalesce(1)
    found = {r["id"]: r["component_id"] for r in setjoin.similar_documents(docs).collect()}
    assert found == {i: i for i in range(100)} | {100: 7}
    assert max(stored.values()) < 300, stored


def test_tokens_of_long_texts_do_not_depend_on_blocks(monkeypatch):
    texts = pa.array(_texts())
    whole = [set(s.tolist()) for s in setjoin.token_sets(texts, 5)]
    assert [len(s) for s in whole] == [len(_set(t)) for t in texts.to_pylist()]
    monkeypatch.setattr(setjoin, "BLOCK", 100)
    assert whole == [set(s.tolist()) for s in setjoin.token_sets(texts, 5)]


def test_a_group_is_opened_only_if_its_union_suffices():
    group = setjoin.Group([(7, np.arange(10, dtype=np.uint64)), (8, np.arange(5, 15, dtype=np.uint64))])
    assert group.links(np.arange(1, 11, dtype=np.uint64), 80) == [7]
    assert group.links(np.arange(0, 15, dtype=np.uint64), 80) == []
    assert group.links(np.arange(20, 30, dtype=np.uint64), 80) == []


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (4, "A b c d e f"), (None, "other"), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = [(r["id"], r["n_shingles"], r["component_id"]) for r in setjoin.similar_documents(docs).collect()]
    assert sorted(found, key=str) == [(4, 2, 4), (5, 2, 4), (5, 2, 4), (6, 0, 6), (6, 0, 6), (None, 1, None)]
    assert setjoin.similar_documents(docs.limit(0)).collect() == []
