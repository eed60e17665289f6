"""A write log on plain Parquet that can be folded into clean parts while writers and readers go on.

Batches are appended to the open *generation* of the log.  Folding first opens
the next generation, so that batches from then on are left alone, then rewrites
the closed ones and what was folded before, part by part (a date, say), and
last writes the list of parts that count.  That list becomes current with its
commit marker, in one step; until then readers use the old one.  A writer whose
generation was closed meanwhile appends its batch again to the open one, as it
can't know whether the fold saw it.

    log/g=7/w=<writer>/<part>=.../b=<batch>/   appended batches
    parts/g=7/<part>=.../                      folded parts
    current/g=7/                               where each part is; generations below 7 are in them
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import fs

_COMMITTED = "_SUCCESS"


class PartedLog:
    """A log under ``root`` with the columns of ``schema``, split by the column ``part``.

    Several writers may append at once; one maintainer at a time may fold.
    """

    def __init__(self, spark: SparkSession, root: str, part: str, schema: StructType):
        self.spark, self.root, self.part, self.schema = spark, root.rstrip("/"), part, schema
        self.writer = uuid.uuid4().hex[:12]
        self._made: set[str] = set()  # folders that only this object has written to

    def _generations(self, kind: str) -> list[int]:
        return sorted(int(d[2:]) for d in fs.child_dirs(self.spark, f"{self.root}/{kind}") if d.startswith("g="))

    def _open(self) -> int:
        return max(self._generations("log"), default=1)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add one batch; writing it again from the same object replaces it."""
        rows = rows.select(*self.schema.fieldNames(), F.lit(batch_id).cast("bigint").alias("b"))
        while True:
            generation = self._open()
            folder = f"{self.root}/log/g={generation}/w={self.writer}"
            self._made.add(folder)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.part, "b").parquet(folder))
            if self._open() == generation:
                return

    def _current(self) -> tuple[int, dict[str, tuple[int, int]]]:
        """The first generation that isn't folded, and for each part's folder name the generation that holds it and its rows."""
        for generation in reversed(self._generations("current")):
            path = f"{self.root}/current/g={generation}"
            if fs.exists(self.spark, f"{path}/{_COMMITTED}"):
                # One row for each part, as many as the folders that any scan has to list.
                return generation, {r.part: (r.generation, r.rows) for r in self.spark.read.parquet(path).collect()}
        return 1, {}

    def _read(self, parts: dict[str, tuple[int, int]], generations: Iterable[int]) -> DataFrame:
        found = []
        for kind, paths in (("parts", [f"g={g}/{p}" for p, (g, _) in parts.items()]), ("log", [f"g={g}" for g in generations])):
            if paths:
                base = f"{self.root}/{kind}"
                reader = self.spark.read.schema(self.schema).option("basePath", base)
                found.append(reader.parquet(*[f"{base}/{p}" for p in paths]).select(*self.schema.fieldNames()))
        if not found:
            return self.spark.createDataFrame([], self.schema)
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def read(self) -> DataFrame:
        """Every stored row: folded parts, and all batches appended since."""
        first, parts = self._current()
        return self._read(parts, [g for g in self._generations("log") if g >= first])

    def _counts(self, rows: DataFrame) -> dict[str, int]:
        name = F.concat(F.lit(f"{self.part}="), F.coalesce(F.col(self.part).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        return {r.name: r["count"] for r in rows.groupBy(name.alias("name")).count().collect()}

    def fold(self, resolve: Callable[[DataFrame], DataFrame], across_parts: bool = False) -> dict[str, tuple[int, int]]:
        """Replace stored rows by ``resolve(rows)``; returns the number of rows before and after, by folder name of the part.

        Only parts with new batches are read and rewritten.  With
        ``across_parts``, ``resolve`` sees the rows of all parts, and parts that
        lose rows are rewritten as well; those that lose all simply go.
        """
        closed = self._open()
        fs.make_folder(self.spark, f"{self.root}/log/g={closed + 1}")
        first, parts = self._current()
        logs = [g for g in self._generations("log") if first <= g <= closed]
        fresh = {
            part for g in logs for writer in fs.child_dirs(self.spark, f"{self.root}/log/g={g}")
            for part in fs.child_dirs(self.spark, f"{self.root}/log/g={g}/{writer}") if part.startswith(f"{self.part}=")
        }
        stored = self._read({p: at for p, at in parts.items() if across_parts or p in fresh}, logs)
        before = {p: rows for p, (_, rows) in parts.items()} | self._counts(stored)
        result = resolve(stored).select(*self.schema.fieldNames())
        if across_parts:
            result = result.persist(StorageLevel.MEMORY_AND_DISK)
            left = self._counts(result)
            stale = {p for p in before if left.get(p, 0) != before[p]} | fresh
            values = [p.split("=", 1)[1] for p in stale if p in left]
            written = result.where(F.col(self.part).cast("string").isin(values))
        else:
            stale, written = fresh, result
        folder = f"{self.root}/parts/g={closed + 1}"
        self._made.add(folder)
        written.write.partitionBy(self.part).parquet(folder)
        result.unpersist()
        now = self._counts(self._read({p: (closed + 1, 0) for p in fs.child_dirs(self.spark, folder)}, []))
        parts = {p: at for p, at in parts.items() if p not in stale} | {p: (closed + 1, rows) for p, rows in now.items()}
        listed = self.spark.createDataFrame([(p, *at) for p, at in parts.items()], "part string, generation bigint, rows bigint")
        listed.coalesce(1).write.parquet(f"{self.root}/current/g={closed + 1}")
        return {p: (rows, parts[p][1] if p in parts else 0) for p, rows in before.items()}

    def remove_superseded(self) -> None:
        """Delete rows that no longer count, as far as this object wrote them.

        Folders of other writers stay until the storage's owner removes them;
        nothing reads log generations below the current one.
        """
        first, parts = self._current()
        used = {f"{self.root}/parts/g={g}/{p}" for p, (g, _) in parts.items()}
        for folder in sorted(self._made):
            kind, generation = folder[len(self.root) + 1:].split("/")[:2]
            if kind == "log" and int(generation[2:]) < first:
                fs.delete_own_folder(self.spark, folder)
                self._made.discard(folder)
            elif kind == "parts":
                for part in fs.child_dirs(self.spark, folder):
                    if f"{folder}/{part}" not in used:
                        fs.delete_own_folder(self.spark, f"{folder}/{part}")
