"""Merkle manifests against a tree built level by level in plain Python."""

import hashlib

import pytest

from millgain.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, node string, position int"
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes):
    """Root and, per leaf, the digests before and after its node on each level."""
    beside = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    beside[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, below = ([_hash(*[nodes[i] for i in run]) for run in runs],
                        [[leaf for i in run for leaf in below[i]] for run in runs])
    return nodes[0], beside


def _expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:5])))
        trees[name] = _tree([_leaf(r[:5]) for r in groups[name]])
    root, above = _tree([trees[n][0] for n in names])
    return sorted((str(r[0]), _leaf(r[:5]), trees[n][0], root, [*own, *above[i]])
                  for i, n in enumerate(names) for r, own in zip(groups[n], trees[n][1]))


def _rows():
    rows = [(i, "hot", "en", i % 7, f"text {i}\nline") for i in range(200)]
    rows += [(500 + i, f"s{n}", None, 1, "é" * i) for n in (1, 2, 3, 4, 9, 10, 27, 28) for i in range(n)]
    rows += [(9, None, "en", None, None), (10, None, None, None, ""), (11, "", "-", 0, "-"), (12, "É", "x", 1, "long " * 50_000)]
    return rows + [(None, "odd", "en", 1, "a"), (3, "odd", "en", 1, "b"), (3, "odd", "en", 1, "b"), (3, "odd", "en", 1, "a")]


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_same_trees_as_level_by_level(spark, monkeypatch, levels):
    """Small blocks need several rounds of block roots, and give the same trees."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rows = _rows()
    docs = spark.createDataFrame([(*r, (r[4] or "").replace("\n", "") if r[4] else r[4], "x", 1) for r in rows], SCHEMA)
    found = manifest.check_received(docs.repartition(5), FIELDS, {"text": "received"}).collect()
    assert sorted((str(r["id"]), r["leaf"], r["subroot"], r["root"], [tuple(b) for b in r["witness"]])
                  for r in found) == _expected(rows)
    # Only the texts that lost their line break differ from what was sent.
    assert all(r["verified"] == (r["subroot"] != next(f["subroot"] for f in found if f["id"] == 100)) for r in found)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_digest_of_a_witness(spark):
    docs = spark.createDataFrame([(i, "a", f"t{i}") for i in range(5)], "doc_id int, source string, text string")
    built = manifest.manifest(docs, manifest.leaf_digest(docs["text"]))
    digests = built.select("row.id", "witness", manifest.witness_digest(built["witness"]).alias("digest")).collect()
    assert all(r["digest"] == _hash(*[left + right for left, right in r["witness"]]) for r in digests)


def test_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "t", "t", "x", 1)], SCHEMA)
    (row,) = manifest.check_received(docs, FIELDS, {"text": "received"}).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["witness"] == [] and row["verified"]
    assert manifest.check_received(docs.limit(0), FIELDS, {"text": "received"}).collect() == []
