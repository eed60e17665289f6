import numpy as np

from venuespread.llm.similar_vectors import BEAM, Shard, similar_vectors
from venuespread.llm.small_world import SmallWorld


def unit(x):
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_graph_recall():
    rng = np.random.default_rng(0)
    x = unit(np.concatenate([rng.normal(size=(3000, 24)), rng.normal(size=(1, 24)) + 0.05 * rng.normal(size=(300, 24))]))
    graph = SmallWorld(x)
    q = unit(x[::50] + 0.02 * rng.normal(size=x[::50].shape))
    ids, _ = graph.search(q, 64)
    truth = np.argsort(-(q @ x.T), 1)[:, :10]
    assert np.mean([len(set(a[:64]) & set(b)) / 10 for a, b in zip(ids, truth, strict=True)]) > 0.9


def test_dense_groups_have_few_nodes_and_all_links():
    rng = np.random.default_rng(1)
    x = unit(np.concatenate([rng.normal(size=(2000, 32)), rng.normal(size=(1, 32)) + 0.05 * rng.normal(size=(1500, 32))]))
    shard = Shard(x, 0.9)
    assert len(np.unique(shard.graph.node[2000:])) < 5
    found, beam = shard.audited_links(x[::14], BEAM)
    assert beam == BEAM
    assert [sorted(f) for f in found] == [np.flatnonzero(row).tolist() for row in x[::14] @ x.T >= 0.9]


def test_links_and_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(260, 16))
    x = [*base, *(base[0] + 0.05 * rng.normal(size=(300, 16))), *(base[1:40] * 3), *(base[5] + 0.3 * rng.normal(size=(40, 16)))]
    rows = [(7 * i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [float("inf")], [None] * 16]
    df = spark.createDataFrame([(*r, "x") for r in rows + [(-1 - i, v) for i, v in enumerate(odd)]], "vec_id long, embedding array<double>, kept string")
    got = {r.vec_id: r for r in similar_vectors(df, shards=3).collect()}
    assert len(got) == len(rows) + len(odd)
    near = unit(np.array(x)) @ unit(np.array(x)).T >= 0.9
    np.fill_diagonal(near, False)
    root = np.arange(len(x))
    while True:
        new = np.minimum(root, np.where(near, root[None, :], len(x)).min(1))
        if (new == root).all():
            break
        root = new
    assert sum(got[7 * i].n_links for i in range(len(x))) >= 0.98 * near.sum()
    assert all(got[7 * i].n_links <= n for i, n in enumerate(near.sum(1)))
    assert np.mean([got[7 * i].component_id == 7 * r for i, r in enumerate(root)]) > 0.98
    assert all((r.kept, r.n_links) == (True, 0) for k, r in got.items() if k < 0)
    assert similar_vectors(df.limit(0)).count() == 0
