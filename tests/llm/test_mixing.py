import re

import pytest

from venuespread.llm.mixing import mix, source_targets


def targets_by_rounds(sizes, weights, most):
    """Share out, cut at the limit, and share the excess again, until nothing is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        share = {s: (total - sum(full.values())) * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = {s: most * sizes[s] for s in rest if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 5, None: 70}, {"a": 10}, {"é": 1, "z": 1, "Z": 1000, "": 3}, {"a": 0, "b": 7, "c": 0}, {f"s{i}": i**3 for i in range(1, 20)},
])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(targets_by_rounds(sizes, (5, 2, 1), 3))


def test_taken_words_meet_targets(spark):
    words = [("w " * (i % 40)).replace(" ", "\n\u00a0 " if i % 3 else " ") for i in range(3000)]
    rows = [(i, words[i], ["hot", "hot", "b", "c", None][i % 5], i) for i in range(3000)]
    rows += [(9000, None, "b", 1), (9001, "", "empty", 1), (9002, "long " * 5000, "c", 1), (9002, "long " * 5000, "c", 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    out = mix(df).collect()
    assert len(out) == len(rows)
    by = {}
    for r in out:
        by.setdefault(r.source, []).append(r)
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
    text = {r[0]: r[1] for r in rows}
    for group in by.values():
        assert all(r.size == len(re.findall("[^\x20\x09-\x0d]+", text[r.doc_id] or "")) for r in group)
        assert sum(r.size for r in group) == group[0].source_size
        largest = sum(r.size for r in group if r.doc_id == 9002) or 80
        assert abs(sum(r.taken for r in group) - group[0].target) <= largest / 2 + 1
    assert sorted(mix(df).collect(), key=str) == sorted(out, key=str)


def test_empty_and_wordless_tables(spark):
    df = spark.createDataFrame([(1, None, None), (2, " ", "a")], "doc_id long, text string, source string")
    assert sorted((r.doc_id, r.taken) for r in mix(df).collect()) == [(1, 0), (2, 0)]
    assert mix(df.limit(0)).count() == 0
