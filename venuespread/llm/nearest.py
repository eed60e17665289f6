"""Exact top-k search by inner product as a Voronoi join.

Queries and data are grouped by their nearest pivot.  A summary of each group (its
radius, and the distances of its innermost rows) bounds the products between
groups: what a group of queries is sure to find, and what a data row can reach at
best.  A row is copied to a group of queries only if it may reach a top k there;
each group then finds its best rows on its own.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuespread.llm.batches import table
from venuespread.llm.vectors import held_against, matrix, valid_vectors
from venuespread.session import fresh_folder

PIVOTS = 8
BLOCK = 2000  # queries that one task holds
CHUNKS = 4  # tasks that share the data for one block of queries


def _grouped(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each row's nearest pivot and its distance."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                v = matrix(batch.column("v"), pivots.shape[1])
                near = np.sqrt(np.maximum(0, (v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1)))
                cell = near.argmin(1)
                exact = np.linalg.norm(v - pivots[cell], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(exact)], names=["id", "v", "cell", "d"])

    return rows.select("id", "v").mapInArrow(run, "id bigint, v array<double>, cell int, d double")


def sure_and_possible(pivots: np.ndarray, radius: np.ndarray, inner: dict[int, list[float]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds on products of a query in cell i with a row at distance d from pivot j.

    Returns the least k-th best product that any query of i is sure to find, and
    the two terms of what a row can reach: ``base[i, j] + slope[i] * d``.
    """
    norms = np.linalg.norm(pivots, axis=1)
    products, slope = pivots @ pivots.T, norms + radius
    spread = radius[:, None] * norms[None, :]
    sure = np.full(len(pivots), -np.inf)
    for i in range(len(pivots)):
        least = [products[i, j] - spread[i, j] - slope[i] * d for j, ds in inner.items() for d in ds]
        if len(least) >= k:
            sure[i] = heapq.nlargest(k, least)[-1]
    return sure, products + spread, slope


def top_k(queries: DataFrame, data: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``data`` with the largest inner product for each query, exactly; ties go to smaller keys.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score`` (long if both
    vectors hold whole numbers only, as is expected).  A row is no result of a
    query with its own key.  Null vectors and ones with null or non-finite
    components take no part; missing components count as zero.  Other columns
    are not read.  Queries without any other row give no result.
    """
    spark, folder = data.sparkSession, fresh_folder(data.sparkSession, "nearest")
    data, queries = valid_vectors(data, key, vector), valid_vectors(queries, key, vector)
    # The pivots are the few rows with the least hashes.
    pivots = data.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    width = data.agg(F.max(F.size("v"))).first()[0] or 1
    centres = np.zeros((max(1, len(pivots)), width))
    for row, p in zip(centres, pivots, strict=False):
        row[: len(p.v)] = p.v
    _grouped(data, centres).write.parquet(f"{folder}/data")
    _grouped(queries, centres).write.parquet(f"{folder}/queries")
    data, queries = spark.read.parquet(f"{folder}/data"), spark.read.parquet(f"{folder}/queries")
    groups = {r.cell: r for r in queries.groupBy("cell").agg(F.max("d").alias("r"), F.count("*").alias("n")).collect()}
    # A query may find itself among the innermost rows, hence one more.
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("d", "id"))
    inner: dict[int, list[float]] = {}
    for r in data.select("cell", "d", "id").withColumn("n", nearest).where(F.col("n") <= k + 1).collect():
        inner.setdefault(r.cell, []).append(r.d)
    radius = np.array([groups[i].r if i in groups else 0.0 for i in range(len(centres))])
    sure, base, slope = sure_and_possible(centres, radius, inner, k + 1)
    blocks, at = {}, 0
    for i, r in groups.items():
        blocks[i] = (at, -(-r.n // BLOCK))
        at += blocks[i][1]
    parts = max(1, at) * CHUNKS

    def block_of(first: int, n: int):
        return F.lit(first) + F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "id"), F.lit(CHUNKS)).cast("int")
    home, wanted = F.lit(0), F.array().cast("array<int>")
    for i, (first, n) in blocks.items():
        home = F.when(F.col("cell") == i, block_of(first, n)).otherwise(home)
        reach = F.element_at(F.array(*[F.lit(float(b)) for b in base[i]]), F.col("cell") + 1) + F.col("d") * float(slope[i])
        # A hair's breadth for rounding.
        needed = reach >= float(sure[i]) - 1e-6 * (1 + abs(float(sure[i]))) if np.isfinite(sure[i]) else F.lit(True)
        wanted = F.concat(wanted, F.when(needed, F.sequence(F.lit(first), F.lit(first + n - 1))).otherwise(F.array().cast("array<int>")))
    held = queries.select(F.explode(F.sequence(F.lit(0), F.lit(CHUNKS - 1))).alias("c"), home.alias("b"), "id", "v")
    held = held.select((F.col("b") * CHUNKS + F.col("c")).alias("part"), "id", "v")
    stream = data.select(F.explode(wanted).alias("b"), chunk.alias("c"), "id", "v").select((F.col("b") * CHUNKS + F.col("c")).alias("part"), "id", "v")

    def solve(first, rest):
        if not first:
            return
        ids = np.concatenate([b.column("id").to_numpy() for b in first])
        q = np.concatenate([matrix(b.column("v"), width) for b in first])
        own: dict[int, list[int]] = {}
        for n, i in enumerate(ids.tolist()):
            own.setdefault(i, []).append(n)
        best: list[list[tuple[float, int]]] = [[] for _ in ids]
        for batch in rest:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                keys = part.column("id").to_numpy()
                scores = q @ matrix(part.column("v"), width).T
                for n, i in enumerate(keys.tolist()):
                    if i in own:
                        scores[own[i], n] = -np.inf
                least = np.partition(scores, -k, 1)[:, -k] if len(keys) > k else np.full(len(ids), -np.inf)
                for n, row in enumerate(scores):
                    bar = max(least[n], best[n][-1][0]) if len(best[n]) == k else least[n]
                    new = np.flatnonzero(row >= bar)
                    if len(new):
                        found = [(s, i) for s, i in zip(row[new].tolist(), keys[new].tolist(), strict=True) if s > -np.inf]
                        best[n] = heapq.nsmallest(k, best[n] + found, key=lambda x: (-x[0], x[1]))
        out = [(i, j, s) for i, found in zip(ids.tolist(), best, strict=True) for s, j in found]
        if out:
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2], pa.float64())], names=["query_id", "id", "score"]
            )

    found = held_against(held, stream, parts, solve, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), F.col("score").cast("long").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, by products of components in steps of 1/256."""
    rows = table(spark, folder, "embeddings").select(
        "vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), None).otherwise(F.floor(x * 256))).alias("embedding")
    )
    return top_k(rows.where("vec_id % 50 = 0"), rows, 5)
