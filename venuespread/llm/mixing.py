"""Mixing sources to target weights with nested hash thresholds.

A source's target is met by taking each of its documents a whole number of
times, and once more if the document's hash lies below the source's threshold.
The threshold comes from histograms: word counts by source and hash bucket
show which bucket the remaining budget ends in, and only that bucket is looked
into more finely.  Nothing is sorted, and a larger budget always takes a
superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuespread.llm.batches import table
from venuespread.session import fresh_folder

WORDS = r"[^\x20\x09-\x0D]+"
BITS, LEVELS = 12, 4  # hash bits that each histogram resolves, and how many histograms there are


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Targets by weight, at most ``most`` times a source's size; what is cut off goes to the others by weight.

    ``sizes`` has a row for each source.  Sources are ordered by how soon
    they reach their limit.  The rate at which those left share what is left
    rises as long as the next source is cut off, then falls: its peak holds for all.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    soonest = Window.orderBy("reach", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    cap = F.col("source_size") * most
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    rate = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("reach", cap / F.col("weight"))
        .withColumn("rate", rate)
        .withColumn("rate", F.max("rate").over(everything))
        .select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * F.col("rate")).alias("target"))
    )


def _bucket(level: int) -> Column:
    """The hash's next ``BITS`` bits."""
    return F.shiftrightunsigned("hash", 64 - BITS * (level + 1)).bitwiseAND((1 << BITS) - 1)


def mix(
    df: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, key: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """Choose how often each document is taken, so that the sources' word counts meet their targets.

    Returns, for each row, ``key``, ``source``, its ``size`` in words, its
    source's size and target, ``copies`` and the words ``taken``.  Null texts
    have no words; a null source is a source like others, last in order.  Rows
    with the same key share one fate.  Sources get ``weights`` in turn, in order
    of their names.  Results depend on keys and texts alone, so that reruns agree.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, "mix")
    df.select(
        F.col(key).alias("key"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit("mix"), F.col(key)).alias("hash"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")
    first = sizes.groupBy("source", _bucket(0).alias("bucket")).agg(F.sum("size").alias("words"))
    targets = source_targets(first.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    targets = targets.withColumn("whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
    # What is still to be taken, and the hash prefix below which documents count so far.
    plan = targets.withColumns({"budget": F.col("target") - F.col("whole") * F.col("source_size"), "prefix": F.lit(0).cast("long")})
    for level in range(LEVELS):
        plan.write.parquet(f"{folder}/plan{level}")
        plan = spark.read.parquet(f"{folder}/plan{level}")
        inside = F.shiftrightunsigned("hash", 64 - BITS * level) == F.col("prefix") if level else F.lit(True)
        counts = (
            sizes.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source"))).where(inside)
            .groupBy("source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("words"))
        )
        # The bucket in which the budget ends: all buckets before it fit.
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = (
            counts.withColumn("upto", upto).withColumnRenamed("source", "of")
            .join(plan.select("source", "budget"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("source").agg(F.min(F.when(F.col("upto") > F.col("budget"), F.struct("bucket", "words", "upto"))).alias("end"))
            .withColumnRenamed("source", "of")
        )
        here = F.coalesce(F.col("end.bucket"), F.lit((1 << BITS) - 1))
        spent = F.coalesce(F.col("end.upto") - F.col("end.words"), F.lit(0))
        plan = plan.join(ends, F.col("of").eqNullSafe(F.col("source")), "left").select(
            *[c for c in plan.columns if c not in ("budget", "prefix", "last")],
            (F.col("budget") - spent).alias("budget"),
            (F.col("prefix") * (1 << BITS) + here).alias("prefix"),
            F.coalesce(F.col("end.words"), F.lit(0)).alias("last"),
        )
    # The last bucket holds one document; it is taken if that brings the source nearer to its target.
    plan = plan.select(
        F.col("source").alias("of"), "source_size", "target", "whole",
        (F.col("prefix") + F.when(F.col("last") < 2 * F.col("budget"), 1).otherwise(0)).alias("threshold"),
    )
    plan.write.parquet(f"{folder}/thresholds")
    plan = spark.read.parquet(f"{folder}/thresholds")
    below = F.shiftrightunsigned("hash", 64 - BITS * LEVELS) < F.col("threshold")
    copies = F.col("whole") + F.when(below, 1).otherwise(0)
    return sizes.join(plan, F.col("of").eqNullSafe(F.col("source"))).select(
        F.col("key").alias(key), "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")
