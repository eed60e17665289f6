"""A training corpus in five stages: toxic texts out, texts without a language out, one text of each near-duplicate
group, sources mixed to target weights, token ids.

Each stage takes the documents that its predecessor kept, and returns documents
with the same columns; the last one returns their token ids.  All but the last
can run on any table with the columns ``doc_id``, ``text``, ``source``, ``lang``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm import bpe, languages, mixing, near_duplicates, toxicity
from venuespread.llm.batches import table, tokenizer_path
from venuespread.session import fresh_folder

TOXIC = 0.7  # scores from which a document goes


def unused(docs: DataFrame, name: str) -> str:
    """``name``, longer if the table has such a column already; capital letters make no difference to Spark."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    return name


def packed(docs: DataFrame) -> DataFrame:
    """``text`` and ``row``, which holds all other columns: names do not clash, and texts travel to Python once."""
    return docs.select(F.struct(*[c for c in docs.columns if c.lower() != "text"]).alias("row"), F.col("text").alias("text"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity lexicon, learned from the labelled ones among them, rejects."""
    weights = toxicity.learned_from(docs, table(spark, sf_dir, "labels"))
    scored = toxicity.rate(packed(docs), weights, keep=["row", "text"])
    return scored.where(F.col("score") < TOXIC).select(*[(F.col("text") if c.lower() == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents in no language, null texts and texts without a letter, and fill in languages that are not stated."""
    found = languages.identify(packed(docs), languages.trained_on(docs), keep=["row", "text"])
    # Without any stated language there is nothing to learn from, and all predictions are "und".
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit("und"))).alias("lang")
    columns = {"text": F.col("text"), "lang": lang}
    return found.where(F.col("text").rlike(r"\p{L}")).select(*[columns.get(c.lower(), F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; rows without an id come last.

    Rows with the same text, or without one, are copies of each other.  Of rows
    that are the same in id and text, any one may stay.
    """
    # Ids may be null or repeated; hashes name the texts that are compared and the row that stays.
    key, row = unused(docs, "text_hash"), unused(docs, "row_hash")
    rows = docs.withColumns({key: F.xxhash64("text"), row: F.xxhash64("text", "doc_id")})
    classes = near_duplicates.near_duplicates(rows, key=key).distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = rows.groupBy(key).agg(F.min(order).alias("first")).join(classes, key).groupBy("class_id").agg(F.min("first").alias("first"))
    return rows.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").dropDuplicates([row]).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target shares of words.

    Rows that share an id and a source share their fate.
    """
    # The text stands in for a missing id; a repeated id may have another fate in each source.
    key, of, copy = (unused(docs, n) for n in ("mix_key", "mix_source", "mix_copy"))
    keyed = docs.withColumn(key, F.coalesce("doc_id", F.xxhash64("text")))
    copies = mixing.mix(keyed, key=key).where("copies > 0").select(F.col(key).alias(f"{key}_of"), F.col("source").alias(of), F.col("copies").alias(copy)).distinct()
    mixed = keyed.join(copies, (F.col(key) == F.col(f"{key}_of")) & F.col("source").eqNullSafe(F.col(of)))
    repeated = mixed.withColumn(copy, F.explode(F.sequence(F.lit(1), copy)))
    return repeated.select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document: its id, source, number of tokens, and ids as packed 32-bit numbers."""
    return bpe.encode(docs, tokenizer_path("byte_bpe_50k.json"), keep=["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
