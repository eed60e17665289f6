import pyarrow as pa

from venuespread.llm.batches import add_columns, slices


def test_long_texts_are_cut_by_size():
    texts = ["a" * n for n in (10, 10, 10, 95, 10, 0, 250, 3, 3)] + [None, "é" * 49, "b"]
    batch = pa.RecordBatch.from_pydict({"n": list(range(12)), "text": texts, "blob": [b""] * 12})
    parts = [p.column("n").to_pylist() for p in slices(batch, rows=4, size=100)]
    assert parts == [[0, 1, 2], [3], [4, 5], [6], [7, 8, 9], [10, 11]]
    assert list(slices(batch.slice(0, 0))) == []


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(3000, numPartitions=1).selectExpr("id", "repeat('made-up text ', 800) text")
    lengths = add_columns(docs, lambda: lambda texts: [[len(t) for t in texts]], ["text"], "n int", ["id"])
    assert lengths.where("n = 10400").count() == 3000

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    assert max(r.size for r in docs.mapInArrow(sizes, "size long").collect()) < 8 << 20
