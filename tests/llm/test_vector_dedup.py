"""Links and components of vectors against all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from paddock.llm import vector_dedup as D


def _expected(rows, threshold=0.93):
    fit = [(i, np.array(v, np.float32).astype(float), c) for i, v, c in rows
           if v and c is not None and i is not None and None not in v
           and np.isfinite(v).all() and np.any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v, _ in fit])
    labels = np.array([c for *_, c in fit])
    near = (x @ x.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, True)
    names, before = np.array([i for i, *_ in fit]), None
    root = names.copy()
    while before is None or (root != before).any():
        before, root = root, np.array([root[row].min() for row in near])
    out = {int(i): (int(n) - 1, int(r)) for i, n, r in zip(names, near.sum(1), root, strict=True)}
    return {i: out.get(i, (0, i)) for i, *_ in rows}


def test_links(spark, monkeypatch):
    monkeypatch.setattr(D, "BLOCK", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 24))
    tight = np.repeat(centres[:20], 6, 0) + rng.normal(0, 0.08, (120, 24))
    crowd = centres[20] + rng.normal(0, 0.1, (150, 24))
    # A chain whose ends aren't linked with each other.
    chain = [np.cos(a) * centres[21] / np.linalg.norm(centres[21])
             + np.sin(a) * np.eye(24)[0] * 1.0 for a in np.linspace(0, 1.2, 40)]
    x = np.concatenate([tight, crowd, chain, rng.normal(size=(100, 24)), np.repeat(centres[30:31], 50, 0)])
    rows = [(int(i), v.tolist(), int(c)) for i, v, c in zip(
        rng.permutation(len(x)), x, [*[1] * 310, *rng.integers(1, 3, 100), *[2] * 50], strict=True)]
    rows += [(1001, None, 1), (1002, [0.0] * 24, 1), (1003, [float("nan")] * 24, 1),
             (1004, rows[0][1], None), (1005, [*rows[0][1][:-1], None], 1), (1006, [], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.id: (r.n_links, r.component) for r in D.near_duplicates(table).collect()}
    assert got == _expected(rows)
    assert D.near_duplicates(table.limit(0)).count() == 0


def test_no_pair_is_missed_in_a_large_label(spark):
    rng = np.random.default_rng(7)
    # Vectors with a common direction, as text embeddings have; every second one has a near copy.
    x = rng.normal(size=(8000, 64)) + 1
    x = np.concatenate([x, x[::2] + rng.normal(0, 0.4, (4000, 64))]).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.93).sum(1) - 1
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x),
                                            "label": np.ones(len(x), np.int32)}))
    got = {r.id: r.n_links for r in D.near_duplicates(table).collect()}
    assert expected.sum() > 4000 and got == dict(enumerate(expected.tolist()))


@pytest.mark.parametrize("size", [500, 5000, 40000])
@pytest.mark.parametrize("common", [0, 1])
def test_pairs_at_the_threshold_are_found(size, common):
    """A simulation of the passes alone: sparse pairs right at the threshold, no crowds."""
    rng = np.random.default_rng(size + common)
    x = rng.normal(size=(size, 64)) + common
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    pairs = min(size // 4, 2000)
    across = rng.normal(size=(pairs, 64))
    across -= (across * unit[:pairs]).sum(1, keepdims=True) * unit[:pairs]
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    unit[-pairs:] = 0.931 * unit[:pairs] + np.sqrt(1 - 0.931 ** 2) * across
    mean = unit.mean(0)
    found = np.zeros(pairs, bool)
    for number in range(D.passes_needed(size, float(np.linalg.norm(mean)), 0.93)):
        place = np.empty(size, int)
        place[np.argsort(D._keys(number, unit - mean), kind="stable")] = np.arange(size)
        found |= np.abs(place[:pairs] - place[-pairs:]) <= D.WINDOW
    assert found.mean() > 0.98
