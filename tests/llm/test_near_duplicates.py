import random

import numpy as np
import pytest

from venuespread.llm.components import components
from venuespread.llm.near_duplicates import _common_first, near_duplicates, rarest, shingles, signatures


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    for n, top in ((3, 1), (40, 1), (400, 1), (60, 9), (2000, 3)):
        items = rng.integers(0, 1 << 63, n).astype(np.uint64)
        a, b = rng.uniform(0, top, n) * (rng.random(n) < 0.9), rng.uniform(0, top, n)
        if top == 1:
            a, b = (a > 0.3) * 1.0, (b > 0.1) * 1.0
            a[0] = b[0] = 1
        sets, weights = [items[a > 0], items[b > 0]], [a[a > 0], b[b > 0]]
        x, y = signatures(sets, weights, 2000)
        assert abs((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05
    assert np.isinf(signatures([np.zeros(0, np.uint64)])).all()


def brute_force(rows):
    sets = {k: frozenset(s.tolist()) for k, s in zip([r[0] for r in rows], shingles([r[1] for r in rows]), strict=True)}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in sets}


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n", "x"), (3, "two words", "x"), (4, "Two  words", "x"), (5, "word " * 3000, "x"), (6, "word " * 200, "x")]
    passage = rng.choices(vocabulary, k=80)
    for g in range(25):
        base = rng.choices(vocabulary, k=rng.randrange(60, 200)) + (passage if g % 3 == 0 else [])
        for _ in range(rng.choice([1, 1, 2, 6, 25])):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 8])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(copy), "x"))
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()
    expected = brute_force(rows)
    assert len(out) == len(rows)
    assert {r.doc_id: r.class_id for r in out} == expected


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(7, "a b c d e f"), (7, "a b c d e f"), (None, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(df).collect()] == [(7, 7), (7, 7)]
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, tmp_path, seed):
    rng = random.Random(seed)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i + 1000, i + 1001) for i in range(40)]
    root = {n: n for e in edges for n in e}
    for _ in range(300):
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "c")).collect()}
    assert got == {n: root[n] for a, b in edges if a != b for n in (a, b)}


def test_copies_that_resemble_only_their_original(spark):
    # Made-up texts: every copy has eight words of its own, so that two copies are less than 0.8 alike.
    rng = random.Random(5)
    original = [f"w{i}" for i in range(400)]
    texts = [" ".join(original)]
    for copy in range(200):
        words = list(original)
        for at in rng.sample(range(5, 395, 6), 8):
            words[at] = f"c{copy}x{at}"
        texts.append(" ".join(words))
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.class_id for r in rows} == {0}


def own_words(*name, n):
    return [f"{'x'.join(map(str, name))}w{i}" for i in range(n)]


def test_similar_pairs_among_texts_with_a_common_passage(spark):
    # Made-up texts: one passage fills most of each, and two by two they share a few words more, which makes them similar.
    passage = own_words("p", n=450)
    texts = [" ".join(passage + own_words("pair", i // 2, n=8) + own_words("own", i, n=52)) for i in range(1000)]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(1000)}


def test_chains_of_texts_with_a_common_passage(spark):
    # Made-up texts: each is similar to the one before and the one after it alone, and all share a passage.
    passage = own_words("p", n=450)
    texts = [
        " ".join(own_words("link", chain, i, n=10) + passage + own_words("own", chain, i, n=40) + own_words("link", chain, i + 1, n=10))
        for chain in range(30) for i in range(12)
    ]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 12 for i in range(360)}


def test_similar_sets_meet_at_their_first_common_shingle():
    rng = np.random.default_rng(3)
    sets = []
    for _ in range(150):
        base = rng.choice(60, rng.integers(1, 60), replace=False)
        sets += [np.unique(base), np.unique(np.concatenate([base[: rng.integers(len(base) // 2, len(base)) + 1], rng.choice(90, rng.integers(0, 8))]))]
    sets = [s.astype(np.int32) for s in sets]
    common, counts = np.unique(np.concatenate(sets), return_counts=True)
    first, most = rarest(sets, common, counts, 0.8)
    places = [dict(zip(f.tolist(), m.tolist(), strict=True)) for f, m in zip(first, most, strict=True)]
    similar = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if shared >= 0.8 * (len(a) + len(b) - shared):
                similar += 1
                assert any(places[i][s] >= len(b) and places[j][s] >= len(a) for s in places[i].keys() & places[j].keys())
    assert similar > 100


def test_texts_too_far_from_a_group_are_not_compared_with_all_of_it(spark, tmp_path):
    # Made-up shingles: 20 texts of one group and 20 others share a passage, but the others have too much of their own to be similar.
    rows = []
    for i in range(40):
        own = 10 if i < 20 else 30
        shared = np.arange(200 - own, dtype=np.int32)
        rows.append((i, 0 if i < 20 else i, [0, 0, 0, 0], np.concatenate([shared, np.arange(own, dtype=np.int32) + 1000 * (i + 1)]).tobytes()))
    texts = spark.createDataFrame(rows, "id long, class long, bits array<long>, shingles binary")
    assert _common_first(texts, str(tmp_path), 0.8).count() == 0
