import hashlib

import numpy as np
import pytest

from tests.conftest import write_tables
from venuespread.llm.clusters import assign, cluster, clustered_embeddings, loosening


def by_full_scans(vectors, k, rounds):
    """``vectors``: (key, whole numbers).  The same grouping with every distance computed in every round."""
    start = sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids, x = np.array([v for _, v in start]), np.array([v for _, v in vectors])
    for step in range(rounds + 1):
        d = ((x[:, None] - centroids[None]) ** 2).sum(2)
        nearest = d.argmin(1)
        if step < rounds:
            for c in set(nearest.tolist()):
                own = x[nearest == c]
                centroids[c] = own.sum(0) // len(own)
    return nearest, d.min(1), centroids


@pytest.mark.parametrize("spread", [2, 30])
def test_equals_full_scans(spark, tables_dir, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-60, 60, (9, 64))
    whole = [(i, (centres[i * i % 9] + rng.integers(-spread, spread + 1, 64)).tolist()) for i in range(900)]
    whole += [(900 + i, whole[5][1]) for i in range(400)]  # many equal vectors
    rows = [(i, [(x + rng.random() * 0.9) / 64 for x in v], 1, 2) for i, v in whole]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [float("nan")] * 64, [float("inf")] * 64]
    rows += [(5000 + i, v, 1, 2) for i, v in enumerate(odd)]
    write_tables(spark, tables_dir, embeddings=(rows, "vec_id long, embedding array<double>, cluster int, distance int"))
    out = {r.vec_id: r for r in clustered_embeddings(spark, tables_dir).collect()}
    nearest, distance, centroids = by_full_scans(whole, 16, 3)
    assert len(out) == len(whole)
    for (i, _), c, d in zip(whole, nearest.tolist(), distance.tolist(), strict=True):
        assert (out[i].cluster, out[i].distance, out[i].inertia) == (c, d, distance.sum())
        assert out[i].cluster_inertia == distance[nearest == c].sum()
        assert out[i].centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()


def test_bounds_hold_and_save_scans():
    rng = np.random.default_rng(1)
    centres = rng.integers(-400, 400, (8, 12))
    x = centres[rng.integers(0, 8, 4000)] + rng.integers(-80, 81, (4000, 12))
    old = centres + rng.integers(-40, 41, centres.shape)
    near, distance, lower, scanned = assign(x, np.zeros(len(x), int), np.full(len(x), -np.inf), old)
    assert scanned.all()
    new = old + rng.integers(-15, 16, old.shape)
    radius = np.sqrt([distance[near == c].max(initial=0) for c in range(8)])
    loosened = loosening(old, new, radius)
    others = np.sqrt(((x[:, None] - new[None]) ** 2).sum(2))
    others[np.arange(len(x)), near] = np.inf
    assert (lower - loosened[near] <= others.min(1) + 1e-6).all()
    longest = np.linalg.norm(new - old, axis=1).max()
    assert (loosened <= longest + 1e-9).all() and loosened.mean() < 0.9 * longest
    again = assign(x, near, lower - loosened[near], new)
    assert again[3].sum() < len(x) / 2
    assert (again[1] == ((x[:, None] - new[None]) ** 2).sum(2).min(1)).all()
