"""Vector codes and hard negatives against brute force on small tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridflex.llm import hard_negatives, vector_codes
from gridflex.llm.whole_vectors import whole_vectors

SCHEMA = "vec_id long, label int, embedding array<double>, vector string, size int, low int"
ODD = [(900, 1, None), (901, 1, []), (902, 1, [1.0, None]), (903, 1, [float("nan")] * 8), (904, 1, [float("-inf")] * 8)]


@pytest.fixture(scope="module")
def vectors(spark):
    """Makes an embeddings table from (id, label, vector), with more columns that operators use inside."""

    def make(rows):
        return whole_vectors(spark.createDataFrame([(*x, "x", 1, 2) for x in rows], SCHEMA), 256)

    return make


def made(n, size, seed):
    """Groups of vectors around a few centres, every seventh one a copy of the same vector."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(5, size))
    rows = [(i, None if i % 11 == 3 else i % 4, centres[i % 5] + r.normal(size=size) / 5) for i in range(n)]
    return [(i, label, (centres[0] if i % 7 == 0 else x).tolist()) for i, label, x in rows]


def whole(rows):
    return {i: np.floor(256 * np.array(x)).astype(int) for i, _, x in rows}


def test_only_finite_vectors_take_part(vectors):
    got = vectors([*ODD, (None, 1, [1.0]), (1, None, [-0.001, 0.5])]).collect()
    assert [(x["vec_id"], x["label"], x["vector"]) for x in got] == [(1, None, [-1, 128])]
    with pytest.raises(Exception, match="component reaches"):
        vectors([(1, 1, [1e9])]).collect()


@pytest.mark.parametrize("size", [1, 3, 4, 6])
def test_closest_entry(size):
    r = np.random.default_rng(size)
    parts, entries = r.integers(-9, 9, (300, size)), r.integers(-9, 9, (20, size))
    distance = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, error = vector_codes.closest(parts, entries)
    assert entry.tolist() == distance.argmin(axis=1).tolist()
    assert error.tolist() == distance.min(axis=1).tolist()


@pytest.mark.parametrize("n, size", [(150, 8), (3, 7)])
def test_codes_match_plain_rounds(vectors, n, size):
    rows = made(n, size, 1)
    table = vectors([*rows, *ODD, (999, 2, [1.0])])
    books = vector_codes.fit(table, parts=4, entries=10)
    filled = np.array([np.pad(x, (0, -size % 4)) for x in whole(rows).values()]).reshape(n, 4, -1)
    want = [filled[:10, part].copy() for part in range(4)]
    for turn in range(3):
        codes = np.array([((filled[:, p, None] - want[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(4)]).T
        if turn < 2:
            for p in range(4):
                for e in set(codes[:, p]):
                    want[p][e] = filled[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    assert books.tolist() == [x.tolist() for x in want]
    got = {x["vec_id"]: x for x in vector_codes.encode(table, books).collect()}
    assert [list(got[i]["code"]) for i in range(n)] == codes.tolist()
    errors = sum(((filled[:, p] - want[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(4))
    assert [got[i]["error"] for i in range(n)] == errors.tolist()
    assert got[999]["code"] is None and len(got) == n + 1


def test_no_vectors(vectors):
    none = vectors(ODD)
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0
    assert hard_negatives.mine(none, F.lit(True)).count() == 0


@pytest.mark.parametrize("candidates", [400, 1 << 20])
def test_hard_negatives_match_brute_force(vectors, monkeypatch, candidates):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", candidates)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 9)
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    rows = made(300, 6, 2)
    found = hard_negatives.mine(vectors([*rows, *ODD, rows[20]]), F.col("vec_id") % 20 == 0, 3, 4, 70)
    whole_rows, labels = whole(rows), {i: label for i, label, _ in rows if label is not None}
    want = []
    for anchor in range(0, 300, 20):
        if anchor in labels:
            scores = sorted((-int(whole_rows[anchor] @ whole_rows[i]), i) for i in labels if i != anchor)
            near = [x for x in scores if labels[x[1]] == labels[anchor]][:3]
            for p, positive in near:
                fits = [x for x in scores if labels[x[1]] != labels[anchor] and 70 * -p <= 100 * -x[0] <= 100 * -p][:4]
                want += [(anchor, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fits)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert want


def test_cover_tree_prunes():
    r = np.random.default_rng(5)
    groups = r.integers(-999, 999, (20, 8)).repeat(100, axis=0) + r.integers(-9, 9, (2_000, 8))
    tree = hard_negatives.CoverTree(np.arange(2_000), np.zeros(2_000), groups.astype(float))
    assert len(tree.nodes) > 20
    leaves = np.sort(np.concatenate([x.rows for x in tree.nodes if not x.children]))
    assert leaves.tolist() == list(range(2_000))
