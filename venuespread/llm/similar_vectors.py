"""Near-duplicate embeddings: small-world graphs by shard, searched by every vector.

Vectors are dealt out to shards by a hash.  Each shard builds its graph once; of
vectors that link with each other one becomes a node, and the rest hang on it.
Of two shards, the vectors of one pass by the graph of the other in a stream.
Beams widen where all results may still lead to links, and as long as an audit
against all vectors of the shard finds links missing.  Links are checked in double
precision and counted for both ends; of each cluster of links only those go on
that hold it together.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import table
from venuespread.llm.components import components
from venuespread.llm.small_world import SmallWorld
from venuespread.llm.vectors import held_against, matrix, valid_vectors
from venuespread.session import fresh_folder

THRESHOLD = 0.9
SHARDS = 9  # choose it so that a shard's vectors and graph fit into a worker's memory; odd numbers share the work evenly
STREAMS = 4  # tasks that share the queries to one shard
BEAM, WIDEST = 24, 96  # beyond the widest beam, comparing with the whole shard takes less time
AUDITED = 4  # queries of each 256 that are compared with the whole shard
RECALL = 0.98


def _unit(v: np.ndarray) -> np.ndarray:
    v = v.astype(np.float64)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


class Shard:
    """Unit vectors and their graph."""

    def __init__(self, data: np.ndarray, threshold: float):
        self.data, self.threshold, self.graph = data, threshold, SmallWorld(data, cover=threshold)
        node = self.graph.node
        # Vectors in the order of their nodes, and where those of each node start.
        self.order, self.start = np.argsort(node, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(node, minlength=len(data)))])
        # A query links with vectors of a node only if its angle to the node is at most the sum of both links' angles.
        least = np.ones(len(data))
        np.minimum.at(least, node, np.einsum("nd,nd->n", data, data[node]))
        self.reach = np.cos(np.minimum(np.pi, np.arccos(threshold) + np.arccos(np.clip(least, -1, 1)))) - 1e-4

    def links(self, q: np.ndarray, beam: int) -> list[np.ndarray]:
        """Positions of each query's links."""
        found, width, open_rows = [[] for _ in q], beam, np.arange(len(q))
        while len(open_rows) and width <= WIDEST and width * 2 < len(self.data):
            ids, sims = self.graph.search(q[open_rows], width)
            near = (ids >= 0) & (sims >= self.reach[ids])
            done = ~near.all(1)
            rows, nodes = np.repeat(open_rows[done], near[done].sum(1)), ids[done][near[done]]
            by_node = np.argsort(nodes, kind="stable")
            for some in np.split(by_node, np.flatnonzero(np.diff(nodes[by_node])) + 1) if len(nodes) else []:
                at = nodes[some[0]]
                self._compare(q, rows[some], self.order[self.start[at] : self.start[at + 1]], found)
            open_rows, width = open_rows[~done], width * 4
        for start in range(0, len(open_rows), 32):
            self._compare(q, open_rows[start : start + 32], None, found)
        return [np.concatenate([np.zeros(0, int), *f]) for f in found]

    def _compare(self, q: np.ndarray, rows: np.ndarray, some: np.ndarray | None, found: list[list[np.ndarray]]) -> None:
        """Add the links between queries and some vectors, or all, to what was found."""
        hits = q[rows] @ (self.data if some is None else self.data[some]).T >= self.threshold
        for i in np.flatnonzero(hits.any(1)).tolist():
            at = np.flatnonzero(hits[i])
            found[rows[i]].append(at if some is None else some[at])

    def audited_links(self, q: np.ndarray, beam: int) -> tuple[list[np.ndarray], int]:
        """Positions of each query's links, and the beam that the audit was content with."""
        sample = np.linspace(0, len(q) - 1, min(AUDITED, len(q))).astype(int)
        truth = self.data @ q[sample].T >= self.threshold
        while True:
            found = self.links(q, beam)
            hits = sum(truth[found[i], n].sum() for n, i in enumerate(sample))
            if hits >= RECALL * truth.sum() or beam > WIDEST or beam * 2 >= len(self.data):
                return found, beam
            beam *= 2


def _build(threshold: float):
    def work(first, rest):
        ids = [b.column("id").to_numpy() for b in first]
        if ids:
            data = _unit(np.concatenate([matrix(b.column("v")) for b in first]))
            blob = pickle.dumps((np.concatenate(ids), Shard(data, threshold)))
            yield pa.RecordBatch.from_arrays([pa.array([first[0].column("part")[0].as_py()], pa.int32()), pa.array([blob], pa.binary())], names=["shard", "graph"])

    return work


def _link(first, rest):
    if not first:
        return
    ids, shard = pickle.loads(first[0].column("graph")[0].as_py())
    own, group, beam = set(ids.tolist()), np.arange(len(ids)), BEAM  # group: which vectors of the shard the links so far hold together
    others = np.zeros(len(ids), np.int64)  # links of the shard's vectors with those of other shards
    for batch in rest:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            keys, rows = part.column("id").to_numpy(), []
            found, beam = shard.audited_links(_unit(matrix(part.column("v"), shard.data.shape[1])), beam)
            for key, near in zip(keys.tolist(), found, strict=True):
                if key in own:
                    near = near[ids[near] != key]
                else:
                    others[near] += 1
                if len(near):
                    joined, where = np.unique(group[near], return_index=True)
                    if len(joined) > 1:
                        group[np.isin(group, joined)] = joined[0]
                    rows += [(key, int(ids[near[w]]), len(near) if n == 0 else 0) for n, w in enumerate(where)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names=["a", "b", "n"])
    linked = np.flatnonzero(others)
    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[linked]), pa.array(others[linked])], names=["a", "b", "n"])


def similar_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD, shards: int = SHARDS) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more, and group them.

    Returns, for each row with a key, ``key``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest key that links lead to) and
    ``kept`` (whether that is its own).  Vectors that are null, zero, or hold null
    or non-finite components link with nothing.  All vectors are to have the same
    length.  Keys are to be unique; rows with one key count as one vector.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, "similar-vectors")
    usable = valid_vectors(df, key, vector).where(F.exists("v", lambda x: x != 0)).dropDuplicates(["id"])
    # Numbers stay as wide as they came.
    usable = usable.withColumn("v", F.col("v").cast(f"array<{df.schema[vector].dataType.elementType.simpleString()}>"))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    usable.withColumn("part", shard).write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors")
    held_against(usable, usable.limit(0), shards, _build(threshold), "shard int, graph binary").write.parquet(f"{folder}/graphs")
    graphs = spark.read.parquet(f"{folder}/graphs")
    each = F.explode(F.sequence(F.lit(0), F.lit(STREAMS - 1)))
    held = graphs.select("graph", "shard", each.alias("s")).select((F.col("shard") * STREAMS + F.col("s")).alias("part"), "graph")
    stream = F.pmod(F.xxhash64(F.lit("stream"), "id"), F.lit(STREAMS)).cast("int")
    # Each vector visits its own shard and the half of the others that follow it; those before it come to it.
    own, ahead = F.col("part"), F.sequence(F.lit(0), F.lit(shards // 2))
    ahead = F.filter(ahead, lambda d: (d * 2 != shards) | (own * 2 < shards))
    queries = usable.select(own, F.explode(ahead).alias("d"), "id", "v").select(((own + F.col("d")) % shards).alias("shard"), "id", "v")
    queries = queries.select((F.col("shard") * STREAMS + stream).alias("part"), "id", "v")
    held_against(held, queries, shards * STREAMS, _link, "a bigint, b bigint, n bigint").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    groups = components(links.select("a", "b"), folder).withColumnRenamed("node", "id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    rows = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"))
    component = F.coalesce("component", "id")
    return rows.join(counts, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return similar_vectors(table(spark, folder, "embeddings"))
