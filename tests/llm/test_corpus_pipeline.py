import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from venuespread.llm.batches import table


def test_stages_keep_columns_and_take_effect(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs, counts = table(spark, folder, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        assert name == "tokens" or docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] > 0.5 * table(spark, folder, "documents").count()
    assert counts[3] == counts[4]
    assert all(len(np.frombuffer(r.ids, "<u4")) == r.n_tokens > 0 for r in docs.collect())


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "two words", "en", None, 9), (3, "two words", "en", None, 9), (4, "zwei Worte hier", "de", "b", 15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumnRenamed("n_chars", "score")
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "score"]
    assert {r.doc_id for r in docs.collect()} <= {3, 4}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_documents_without_a_stated_language_stay(spark, tmp_path):
    rows = [(1, "two words", None), (2, "zwei Worte", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2]


def test_null_and_repeated_ids(spark, tmp_path):
    rows = [(None, "a text without an id", "a"), (None, "another one", "a"), (5, "the same text", "a"), (5, "the same text", "a"), (5, "something else", "b"), (None, "the same text", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    expected = {(None, "a text without an id"), (None, "another one"), (5, "the same text"), (5, "something else")}
    assert kept.count() == 4 and {(r.doc_id, r.text) for r in kept.collect()} == expected
    alone = spark.createDataFrame([(None, "a text without an id", None)], docs.schema)
    assert corpus_pipeline.mix_sources(spark, alone, str(tmp_path)).count() == 1


def test_languages_are_filled_in(spark, tmp_path):
    rows = [(i, "two words", "en" if i else None) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {"en"}


def test_any_column_names(spark, tmp_path):
    names = ["row", "row_", "key_", "of_", "copy_", "text_hash", "Least_ID", "mix_key", "mix_source", "mix_copy", "class_id", "id", "copies", "first"]
    rows = [(i, f"text {i // 2} of its own", "en", "ab"[i % 2], *[f"{i}{n}" for n in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    docs.select("doc_id").withColumns({"quality": F.lit(1), "toxic": F.lit(0)}).write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", *names]
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    found = docs.collect()
    assert found and all(r[n] == f"{r.doc_id}{n}" for r in found for n in names)
    assert {r.doc_id % 2 for r in found} == {0}


def test_texts_travel_once(spark):
    docs = spark.createDataFrame([(1, "a text", "x", "en")], "doc_id long, text string, source string, lang string")
    sent = corpus_pipeline.packed(docs)
    assert sent.columns == ["row", "text"] and sent.select("row.*").columns == ["doc_id", "source", "lang"]
