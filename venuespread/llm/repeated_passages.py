"""Remove passages that occurred before, found by anchors at the positions of a difference cover.

From any two places in texts, the same few steps lead to positions that both
belong to the cover, modulo its period.  Two equal windows of words therefore
share an anchor: a shorter run of words that begins at a cover position in both.
So only runs at these positions, less than a third of all, are hashed and dealt
out to find those that occur twice.  From there the match is extended: whole
windows around such anchors are compared, and all but the first of each go.

Of texts that are the same as a whole, only the first takes part in this.  What
a task can tell by itself, it doesn't send: of equal runs in a few hundred texts
one meets those of other tasks, however often a passage occurs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from venuespread.llm.batches import slices, table
from venuespread.llm.words import scramble

LENGTH = 20  # words of a window
PERIOD, COVER = 13, (0, 1, 3, 9)  # two of these positions differ by any given number, modulo the period
ROWS = 512  # texts compared with each other before their runs are sent
BYTES = 1 << 20  # text hashed at a time
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
MIX, OTHER = np.uint64(0xD1B54A32D192ED03), np.uint64(0x8CB92BA72F3D8DD7)
SPACE = b" \t\n\x0b\f\r"


def _powers(base: int) -> np.ndarray:
    factors = np.full(2 * BYTES + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class WordHashes:
    """Maps a text in UTF-8 to a hash of each word, a run of anything but ASCII white space."""

    def __init__(self):
        self.power, self.inverse = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))

    def _piece(self, data: bytes) -> np.ndarray:
        codes = np.frombuffer(data, np.uint8)
        space = np.concatenate([[True], (codes == 32) | ((codes >= 9) & (codes <= 13)), [True]])
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[0::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * self.power[: len(codes)], dtype=np.uint64)])
        return scramble((sums[ends] - sums[starts]) * self.inverse[starts])

    def __call__(self, data: bytes) -> np.ndarray:
        out, start = [], 0
        while start < len(data):
            end = start + BYTES
            if end < len(data):  # on to the end of the word that stands here
                first = max(data.rfind(c, start, end) for c in SPACE) + 1 or start
                gap = re.compile(b"[ \t-\r]").search(data, end)
                end = gap.start() if gap else len(data)
                if end - first > BYTES:
                    out += [self._piece(data[start:first]), np.frombuffer(hashlib.blake2b(data[first:end], digest_size=8).digest(), np.uint64)]
                    start = end
                    continue
            out.append(self._piece(data[start:end]))
            start = end
        return np.concatenate(out) if out else np.zeros(0, np.uint64)


def runs(words: np.ndarray, n: int, mix: np.uint64 = MIX) -> np.ndarray:
    """A hash of the ``n`` words from each place on, where there are so many."""
    double, width, out, done = words, 1, None, 0
    while True:
        if n & width:
            out = double if out is None else scramble(out[: max(0, len(double) - done)] * mix + double[done : done + len(out)])
            done += width
        if done == n:
            return out[: max(0, len(words) - n + 1)]
        double = scramble(double[:-width] * mix + double[width:]) if len(double) > width else double[:0]
        width *= 2


class _Texts:
    """The words of several texts in one array, and where each text begins."""

    def __init__(self, hashes: WordHashes, texts: list[bytes]):
        words = [hashes(t) for t in texts]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.words = np.concatenate([np.zeros(0, np.uint64), *words])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.at = np.arange(len(self.words)) - self.begins[self.text]

    def starts(self, n: int) -> np.ndarray:
        """Whether ``n`` words of the same text stand from each place on."""
        return self.at <= self.sizes[self.text] - n


def _first_of_equal(hashes: np.ndarray) -> np.ndarray:
    """For each entry, the place of the first one that equals it."""
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    return first[which]


def _spread(hashes: np.ndarray) -> np.ndarray:
    """Numbers of their own for entries that need not meet their equals."""
    return scramble(hashes + np.arange(1, len(hashes) + 1, dtype=np.uint64) * OTHER)


def _anchors(length: int):
    """``hash``, ``id`` and place ``at`` of each anchor; ``n`` is 2 if it is known to occur twice, else 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n = WordHashes(), length - PERIOD + 1
        for batch in batches:
            for part in slices(batch, ROWS):
                texts = _Texts(hashes, [(t or "").encode() for t in part.column("text").to_pylist()])
                ids = part.column("id").to_numpy()
                places = np.flatnonzero(np.isin(texts.at % PERIOD, COVER) & texts.starts(n) & (texts.sizes >= length)[texts.text])
                if len(places):
                    found = runs(texts.words, n)[places]
                    first = _first_of_equal(found)
                    again = first != np.arange(len(found))
                    count = np.ones(len(found), np.int32)
                    count[again] = count[first[again]] = 2
                    columns = [np.where(again, _spread(found), found).view(np.int64), ids[texts.text[places]], texts.at[places].astype(np.int32), count]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "id", "at", "n"])

    return run


def _windows(length: int):
    """Windows that hold an anchor known to occur twice.

    ``n`` is 1, or for windows that repeat one before them in the same few texts
    the number of such windows in a row, and these are ``known``.  ``place`` is
    the first word, after 32 bits that tell apart texts with the same id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for part in slices(batch, ROWS):
                rows = {}
                for i, text, places in zip(part.column("id").to_pylist(), part.column("text").to_pylist(), part.column("places"), strict=True):
                    text = (text or "").encode()
                    rows[i, _version(text)] = text, places.values.to_numpy(zero_copy_only=False)
                keys = sorted(rows)
                texts = _Texts(hashes, [rows[k][0] for k in keys])
                anchors = np.zeros(len(texts.words) + PERIOD, np.int64)
                for k, begin, size in zip(keys, texts.begins, texts.sizes, strict=True):
                    places = rows[k][1]
                    anchors[begin + places[places < size]] = 1
                sums = np.concatenate([[0], np.cumsum(anchors)])
                near = sums[PERIOD:][: len(texts.words)] > sums[: len(texts.words)]
                places = np.flatnonzero(near & texts.starts(length))
                if len(places):
                    found, check = runs(texts.words, length)[places], runs(texts.words, length, OTHER)[places] >> np.uint64(49)
                    first = _first_of_equal(found)
                    known = (first != np.arange(len(found))) & (check == check[first])
                    goes_on = np.concatenate([[False], known[1:] & known[:-1] & (np.diff(places) == 1)])
                    heads = np.flatnonzero(~goes_on)
                    n = np.diff(np.append(heads, len(found)))
                    own = np.array(keys, np.int64)[texts.text[places[heads]]]
                    columns = [
                        np.where(known, _spread(found), found)[heads].view(np.int64), check[heads].astype(np.int16), own[:, 0],
                        own[:, 1] << 32 | texts.at[places[heads]], n.astype(np.int32), known[heads],
                    ]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["hash", "check", "id", "place", "n", "known"])

    return run


def _version(text: bytes) -> int:
    return zlib.crc32(text) >> 17


def _kept(length: int, key: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for text, repeats in zip(part.column("text").to_pylist(), part.column("repeats").to_pylist(), strict=True):
                    text = (text or "").encode()
                    words, version = text.split(), _version(text) if repeats else 0  # bytes are split at ASCII white space only
                    keep = bytearray(b"\1") * len(words)
                    if repeats is None and len(words) >= length:  # the whole text occurred before
                        keep = bytearray(len(words))
                    for r in repeats or ():
                        if r["place"] >> 32 == version:
                            at, n = r["place"] & 0xFFFFFFFF, r["n"] + length - 1
                            keep[at : at + n] = bytes(n)
                    out.append((b" ".join(compress(words, keep)).decode(), len(words), keep.count(0)))
                kept, sizes, removed = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(kept), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())], names=names)

    return run


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts earlier: in a row with a smaller key, or before it in the same text.

    Returns a row for each row of ``df``: ``key``, ``kept`` (the other words,
    joined by single spaces), ``n_words`` and ``n_removed``.  Words are separated
    by ASCII white space and compared unchanged; what is removed does not depend
    on other removals.  A null text has no words.  Rows with one key and one text
    leave each other alone, and so does a row its exact repetition; texts that share
    a key are ordered by a checksum.  Rows without a key are ordered by a hash of
    their text instead.  ``length`` is 14 or more.  Other columns are not read.
    """
    if length <= PERIOD:
        raise ValueError(f"length must be more than {PERIOD}")
    docs = df.select(F.coalesce(F.col(key).cast("long"), F.xxhash64(text)).alias("id"), F.col(key).alias("key"), F.col(text).alias("text"))
    firsts = docs.groupBy(F.sha2(F.coalesce("text", F.lit("")), 256)).agg(F.min("id").alias("id")).select("id")
    anchors = docs.join(firsts, "id", "left_semi").mapInArrow(_anchors(length), "hash bigint, id bigint, at int, n int")
    twice = F.sum("n").over(Window.partitionBy("hash")) > 1
    places = anchors.withColumn("twice", twice).where("twice").groupBy("id").agg(F.collect_list("at").alias("places"))
    windows = docs.join(places, "id").mapInArrow(_windows(length), "hash bigint, check smallint, id bigint, place bigint, n int, known boolean")
    place = F.struct("id", "place")
    later = F.col("known") | (place != F.min(place).over(Window.partitionBy("hash", "check")))
    later = windows.withColumn("later", later).where("later").select("id", F.struct("place", "n").alias("repeat"))
    # Texts that are not the first of their kind have no list of repeats.
    repeats = later.unionByName(firsts, allowMissingColumns=True).groupBy("id").agg(F.collect_list("repeat").alias("repeats"))
    names = [key, "kept", "n_words", "n_removed"]
    kind = df.schema[key].dataType.simpleString()
    return docs.join(repeats, "id", "left").mapInArrow(_kept(length, key, names), f"`{key}` {kind}, kept string, n_words bigint, n_removed bigint")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are repeated passages, with a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
