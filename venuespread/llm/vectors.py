"""Vectors as packed rows, and tasks that hold one part's rows against a stream of others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``v`` (array of double) of the rows whose vector has components, all of them finite numbers."""
    v = F.col(vector).cast("array<double>")
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(v) > 0)
    return df.where(F.col(key).isNotNull() & usable).select(F.col(key).cast("long").alias("id"), v.alias("v"))


def matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of an Arrow list column; shorter ones are filled with zeros, which change no product."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    width = max([width or 0, *sizes.tolist()])
    if len(sizes) and (sizes == width).all():
        return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    out = np.zeros((len(sizes), width))
    for row, values in zip(out, column.to_pylist(), strict=True):
        row[: len(values)] = values
    return out


def held_against(held: DataFrame, stream: DataFrame, parts: int, work: Callable, schema: str) -> DataFrame:
    """For each ``part``, call ``work`` with the batches of ``held`` rows and an iterator over the ``stream`` batches.

    Both tables are dealt out by their ``part`` column; columns that only one of
    them has are null in the other's rows.  Only the held rows of one part are in
    memory at once.
    """
    names = list(dict.fromkeys([*held.columns, *stream.columns]))

    def null(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.select(*[F.col(n) if n in df.columns else F.lit(None).cast(other.schema[n].dataType).alias(n) for n in names])

    rows = null(held, stream).withColumn("kind", F.lit(0)).union(null(stream, held).withColumn("kind", F.lit(1)))
    rows = rows.repartitionById(parts, "part").sortWithinPartitions("part", "kind")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches)
        piece = next(pieces, None)
        while piece:
            part, first = piece[0], []
            while piece and piece[:2] == (part, 0):
                first.append(piece[2])
                piece = next(pieces, None)

            def rest():
                nonlocal piece
                while piece and piece[:2] == (part, 1):
                    yield piece[2]
                    piece = next(pieces, None)

            later = rest()
            yield from work(first, later)
            for _ in later:
                pass

    return rows.mapInArrow(run, schema)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Runs of rows of one part and kind."""
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "kind")], 1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1).tolist(), len(keys)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield int(keys[a, 0]), int(keys[a, 1]), batch.slice(a, b - a)
