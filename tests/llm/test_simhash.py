"""Near-duplicate groups against a comparison of all pairs on small invented texts."""

import random
import re

import pytest
import xxhash

from millgain.llm import simhash


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeÉ") for _ in range(rnd.randint(1, 7))) for _ in range(3000)]
    texts = ["", None, "a", "A b", "  a  b\tc d\x0be\n", "\xa0 x"]
    for _ in range(25):
        base = [rnd.choice(words) for _ in range(rnd.randint(3, 300))]
        for _ in range(rnd.randint(1, 8)):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(rnd.choice([" ", "\n", "  "]).join(copy))
    return texts


@pytest.mark.parametrize("bucket, part", [(32, 1 << 14), (1e-6, 1 << 14), (32, 2)])
def test_same_groups_as_all_pairs(spark, monkeypatch, bucket, part):
    """The finer buckets of large corpora and the parts of crowded buckets give the same groups."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    monkeypatch.setattr(simhash, "PART", part)
    texts = _texts()
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(simhash.near_duplicates(docs).collect())
    assert [(r["fp"] % 2**64, r["component_id"]) for r in found] == list(zip(prints, group))


def test_chain_rule_misses_no_close_pair():
    rnd = random.Random(1)
    ring = simhash.Ring(4)
    for rows in (10, 10**7, 10**11):
        masks = ring.bucket_masks(rows)
        for _ in range(2000):
            differing = sum(1 << b for b in rnd.sample(range(64), 4))
            assert any(not differing & mask and all((differing & c).bit_count() <= n for c, n in ring.chain(start))
                       for start, mask in masks)


def test_every_two_values_of_a_crowded_bucket_share_a_small_cell(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 10)
    rows = [(0, 7, fp) for fp in range(100)] + [(0, 8, fp) for fp in range(20)]
    cells = {}
    for r in simhash.with_cells(spark.createDataFrame(rows, "table int, bucket long, fp long")).collect():
        cells.setdefault((r["bucket"], r["cell"]), set()).add(r["fp"])
    met = {(a, b) for (bucket, _), fps in cells.items() if bucket == 7 for a in fps for b in fps}
    assert len(met) == 100 * 100
    assert max(len(fps) for fps in cells.values()) < 50
    assert cells[8, 0] == set(range(20))


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", 1), (2, "A b c d e", 2), (2, "A b c d e", 2), (5, "other words stay here now", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, fp int")
    assert sorted(r["fp"] for r in simhash.one_per_group(docs).collect()) == [2, 3, 4]
    assert simhash.one_per_group(docs.limit(0)).count() == 0
