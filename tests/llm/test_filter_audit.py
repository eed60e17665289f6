import re
from itertools import permutations

from tests.conftest import write_tables
from venuespread.llm.filter_audit import document_filter_orders, order_effects


def by_hand(docs, labels):
    """Apply the filters one after the other in each of the 120 orders."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    rows = []
    for i, text, source in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": i is not None and first[text] < i,
        }
        rows.append((source or "", {f for f in fails if fails[f]}, *labels.get(i, (0, 0))))
    out, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = own = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                removed, gone = [r for r in left if f in r[1]], len(own) - len(left)
                left = [r for r in left if f not in r[1]]
                late = sum(f in r[1] for r in own) - len(removed)
                assert late <= gone
                out[part, "".join(order), step] = [
                    len(left), len(removed), late, sum(r[1] == {f} for r in own), sum(r[2] == 1 for r in removed), sum(r[3] == 1 for r in removed),
                ]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_filters_applied_in_turn(spark, tables_dir):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", "Word " * 300, "word " * 300, "w\n" * 199, "w\x0b" * 200, long.upper(), "", None, " \t ", long + " É" * 9, "a|b", "X" + "y" * 49, "X" + "y" * 48, "\n" + long]
    docs = [(i, texts[i * 7 % len(texts)], ["hot", "hot", "b", None, ""][i * i % 5]) for i in range(200)]
    docs += [(7, texts[1], "hot"), (7, texts[1], "hot"), (None, long, "b"), (None, long, "b"), (-5, texts[3], "late")]
    labels = {i: (i % 2, i % 3 - 1 if i % 5 else None) for i in range(0, 200, 3)}
    write_tables(
        spark, tables_dir, documents=([(*d, 1, True) for d in docs], "doc_id long, text string, source string, quality int, good boolean"),
        labels=([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"),
    )
    out = document_filter_orders(spark, tables_dir)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in out.collect()}
    assert got == by_hand(docs, labels)
    assert out.count() == len(got) == 600 * 4


def test_general_interface(spark):
    df = spark.createDataFrame([("x", True, None, 2), ("x", True, True, 3), (None, False, True, 5)], "part string, f boolean, g boolean, n int")
    got = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.lost_n, r.shapley) for r in order_effects(df, {"F": "f", "G": "g"}, "part", ["n"]).collect()}
    assert got == {
        ("x", "FG", 1): (0, 2, 0, 5, 3), ("x", "FG", 2): (0, 0, 1, 0, 1), ("x", "GF", 1): (1, 1, 0, 3, 1), ("x", "GF", 2): (0, 1, 1, 2, 3),
        ("", "FG", 1): (1, 0, 0, 0, 0), ("", "FG", 2): (0, 1, 0, 5, 2), ("", "GF", 1): (0, 1, 0, 5, 2), ("", "GF", 2): (0, 0, 0, 0, 0),
    }
    assert order_effects(df.limit(0), {"F": "f", "G": "g"}, "part").count() == 0
