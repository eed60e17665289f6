"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``: long, in any order), the smallest node it is connected with.

    Alternates two steps until nothing changes: every node points its larger
    neighbours, then its smaller ones and itself, to the smallest node it knows.
    Edges never grow in number, and each step is written under ``folder``.
    Returns ``node`` and ``component``; isolated nodes do not occur in edges.
    """
    spark, last, step = edges.sparkSession, None, 0
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges.write.parquet(f"{folder}/edges0")
    while True:
        edges = spark.read.parquet(f"{folder}/edges{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == last:
            break
        last, step = now, step + 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large.write.parquet(f"{folder}/large{step}")
        large = spark.read.parquet(f"{folder}/large{step}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small.union(least).distinct().write.parquet(f"{folder}/edges{step}")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
