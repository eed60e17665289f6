"""Centroid clustering with distance bounds that moved centroids loosen as little as geometry allows.

Every vector keeps a lower bound on its distance to all centroids but its own.
When centroids move, the usual correction takes the longest move off that bound.
Here a cluster is seen as a ball around its old centroid.  In the plane through
that centre and a move's two ends, the ball spans a range of angles around the
move's midpoint, and no vector in it comes closer to the moved centroid than by
the move's length times the cosine of the least of these angles.  Vectors whose
own centroid is nearer than their bound stay where they are; all others are
compared with every centroid.  Distances are exact whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import table
from venuespread.session import fresh_folder
from venuespread.sources.fs import delete_own_folder

CLUSTERS, ROUNDS, WIDTH, SCALE = 16, 3, 64, 64
LARGEST = 1 << 26  # components up to here keep squared distances within 64 bits
ROWS = 2048  # vectors compared at a time
STATE = "id bigint, v binary, cluster int, distance bigint, lower double"
SUMS = "cluster int, n bigint, distance bigint, furthest bigint, sums array<bigint>"


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster, how much nearer to one of its vectors any other centroid may have come.

    ``radius`` is the distance of each cluster's furthest vector from its ``old`` centroid.
    """
    old, new = old.astype(float), new.astype(float)
    move, middle = new - old, (old + new) / 2
    length = np.linalg.norm(move, axis=1)
    to_ball = old[:, None] - middle[None]  # from the middle of move j to the centre of ball i
    far = np.linalg.norm(to_ball, axis=2)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.einsum("ijd,jd->ij", to_ball, move) / (far * length)
        angle = np.arccos(np.clip(cosine, -1, 1)) - np.arcsin(np.clip(radius[:, None] / far, 0, 1))
    nearer = length * np.clip(np.cos(np.maximum(angle, 0)), 0, 1)
    nearer = np.where((radius[:, None] >= far) | (length == 0), length, nearer)
    np.fill_diagonal(nearer, 0)
    return nearer.max(1)


def assign(x: np.ndarray, cluster: np.ndarray, lower: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid of each row of ``x``, its squared distance, the new lower bounds, and which rows met all centroids."""
    distance = ((x - centroids[cluster]) ** 2).sum(1)
    scanned = np.sqrt(distance) * (1 + 1e-9) + 1e-6 >= lower  # a hair's breadth for rounding; ties are scanned
    if scanned.any():
        every = np.stack([((x[scanned] - c) ** 2).sum(1) for c in centroids], 1)
        best = every.argmin(1)
        cluster, distance, lower = cluster.copy(), distance.copy(), lower.copy()
        cluster[scanned], distance[scanned] = best, every[np.arange(len(best)), best]
        lower[scanned] = np.sqrt(np.partition(every, 1, 1)[:, 1]) if len(centroids) > 1 else np.inf
    return cluster, distance, lower, scanned


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("v").to_pylist()), np.int32).reshape(-1, width).astype(np.int64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as packed 32-bit numbers, in no certain cluster yet."""
    for batch in batches:
        n = batch.num_rows
        rows = batch.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(n, -1)
        columns = [batch.column("id"), pa.array([r.tobytes() for r in rows], pa.binary()), np.zeros(n, np.int32), np.zeros(n, np.int64), np.full(n, -np.inf)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "v", "cluster", "distance", "lower"])


def _assigned(centroids: np.ndarray, loosened: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                cluster, lower = (part.column(c).to_numpy() for c in ("cluster", "lower"))
                cluster, distance, lower, _ = assign(_vectors(part, centroids.shape[1]), cluster, lower - loosened[cluster], centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("v"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(lower)],
                    names=["id", "v", "cluster", "distance", "lower"],
                )

    return run


def _summed(k: int, width: int):
    """One row for each cluster that a task has met, whatever the number of its vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, furthest, sums = np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x, cluster, distance = _vectors(part, width), part.column("cluster").to_numpy(), part.column("distance").to_numpy()
                np.add.at(n, cluster, 1)
                np.add.at(total, cluster, distance)
                np.maximum.at(furthest, cluster, distance)
                np.add.at(sums, cluster, x)
        met = np.flatnonzero(n)
        columns = [pa.array(met, pa.int32()), pa.array(n[met]), pa.array(total[met]), pa.array(furthest[met]), pa.array(sums[met].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["cluster", "n", "distance", "furthest", "sums"])

    return run


def _summary(state: DataFrame, k: int, width: int) -> list:
    parts = state.select("v", "cluster", "distance").mapInArrow(_summed(k, width), SUMS)
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")
    return parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.sum("distance").alias("distance"), F.max("furthest").alias("furthest"), sums).collect()


def cluster(
    df: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, scale: int = SCALE
) -> DataFrame:
    """Group vectors around ``k`` centroids that move ``rounds`` times to the mean of their vectors.

    Components ``x`` count as the whole number ``floor(scale * x)``, and means
    are rounded down.  Centroids start as the ``k`` vectors whose keys have the
    least hashes (fewer, if there are fewer vectors).  Ties go to the centroid
    with the smaller number; one without vectors stays where it is.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all), and ``centroid``.
    Left out are vectors that are null, have not ``width`` components, or hold
    null or non-finite ones or such as pass 2^26 when scaled.  Rows with null or
    repeated keys count like others; null keys are never chosen as a start.
    Other columns are not read.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, "clusters")
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(F.when(F.abs(x * scale) < LARGEST, x) * scale))
    rows = df.select(F.col(key).alias("id"), scaled.alias("v")).where((F.size("v") == width) & F.forall("v", lambda x: x.isNotNull()))
    starts = rows.where("id is not null").orderBy(F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256), "v").limit(k).collect()
    if not starts:
        result = f"{key} bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return spark.createDataFrame([], result)
    centroids = np.array([r.v for r in starts], np.int64)
    rows.mapInArrow(_pack, STATE).write.parquet(f"{folder}/round0")
    loosened = np.zeros(len(centroids))
    for step in range(1, rounds + 2):
        state = spark.read.schema(STATE).parquet(f"{folder}/round{step - 1}")
        state.mapInArrow(_assigned(centroids, loosened), STATE).write.parquet(f"{folder}/round{step}")
        delete_own_folder(spark, f"{folder}/round{step - 1}")
        state = spark.read.schema(STATE).parquet(f"{folder}/round{step}")
        found = _summary(state, len(centroids), width)
        if step <= rounds:
            old, radius = centroids, np.zeros(len(centroids))
            centroids = old.copy()
            for r in found:
                centroids[r.cluster], radius[r.cluster] = [s // r.n for s in r.sums], np.sqrt(r.furthest)
            loosened = loosening(old, centroids, radius * (1 + 1e-9))
    inertia = sum(r.distance for r in found)
    # A row for each cluster, however many vectors there are.
    known = pa.table({
        "cluster": pa.array([r.cluster for r in found], pa.int32()), "cluster_inertia": pa.array([r.distance for r in found], pa.int64()),
        "inertia": pa.array([inertia] * len(found), pa.int64()), "centroid": pa.array([centroids[r.cluster].tolist() for r in found], pa.list_(pa.int64())),
    })
    result = state.join(F.broadcast(spark.createDataFrame(known)), "cluster")
    return result.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    return cluster(table(spark, folder, "embeddings")).withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
