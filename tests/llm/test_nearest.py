import numpy as np
import pytest

from venuespread.llm.nearest import top_k

ODD = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [5.0])]


@pytest.mark.parametrize("spread", [1, 60])
def test_equals_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-50, 50, (5, 6)) * spread
    rows = [(i, (centres[i % 5] + rng.integers(-3, 4, 6)).astype(float).tolist()) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 600)] + ODD  # many equal vectors
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")
    queries = df.where("vec_id % 10 = 0 or vec_id = 905")
    got = {}
    for r in top_k(queries, df, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    vectors = {i: np.pad(v, (0, 6 - len(v))) for i, v in rows[:600] + ODD[-1:]}
    for q in [i for i in vectors if i % 10 == 0 or i == 905]:
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:5]
        assert got.pop(q) == [(i, -s) for s, i in best]
    assert not got


def test_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k(df, df, 5).collect())) == [(1, 1, 2, 3), (2, 1, 1, 3)]
    assert top_k(df.limit(1), df.limit(1), 5).count() == 0
    assert top_k(df.limit(0), df.limit(0), 5).count() == 0
