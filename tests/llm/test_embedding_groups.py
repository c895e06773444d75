"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from retailspark.llm import embedding_groups


def plain_groups(vectors):
    """Links and components by comparing every pair."""
    known = {i: np.array(v, np.float32).astype(float) for i, v in vectors if v and None not in v}
    known = {i: v / np.linalg.norm(v) for i, v in known.items() if np.isfinite(v).all() and v.any()}
    ids = np.array(sorted(known))
    units = np.stack([known[i] for i in ids])
    near = units @ units.T >= 0.9
    root = ids.copy()
    while True:
        low = np.where(near, root, ids.max() + 1).min(1)
        if (low == root).all():
            break
        root = low
    found = {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, near.sum(1), root)}
    return {i: found.get(i, (0, i)) for i, _ in vectors}


def near(draw, point, cosine):
    other = draw.normal(size=len(point))
    other -= (other @ point) * point / (point @ point)
    return cosine * point / np.linalg.norm(point) + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)


@pytest.mark.parametrize("block", [4096, 64])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_groups, "BLOCK", block)  # small blocks, so that groups span several
    draw = np.random.default_rng(5)
    points = draw.normal(size=(300, 32))
    rows = list(points)
    rows += [near(draw, points[0], 0.97) for _ in range(400)]  # a large group of near copies
    rows += [points[1] * 3.0] * 200  # copies at another length
    for _ in range(60):  # chains in which neighbours link
        rows.append(near(draw, rows[-1], 0.93))
    vectors = [(3 * i + 7, [float(x) for x in r]) for i, r in enumerate(rows)]
    vectors += [(1, None), (2, []), (3, [0.0] * 32), (4, [float("nan")] * 32), (5, [None] * 32), (8, [1.0, 0.0]), (9, [2.0, -0.0])]
    got = embedding_groups.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4))
    got = {r.vec_id: r for r in got.collect()}
    want = plain_groups([v for v in vectors if v[0] not in (8, 9)]) | {8: (1, 8), 9: (1, 8)}
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_hashing_finds_pairs_at_the_threshold():
    draw = np.random.default_rng(6)
    points = draw.normal(size=(2000, 64))
    others = np.stack([near(draw, p, 0.9) for p in points])
    ours = embedding_groups.buckets(points / np.linalg.norm(points, axis=1, keepdims=True))
    met = (ours[:, :, None] == embedding_groups.buckets(others)[:, None, :]).any((1, 2))
    assert met.mean() > 0.99


def test_no_vectors(spark):
    assert embedding_groups.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
