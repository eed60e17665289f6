"""Token ids as binary record files for training, with an offset index for shuffled reads.

A file is a series of records.  Each is framed as: payload length (unsigned
64-bit), masked CRC-32 of the length, payload, masked CRC-32 of the payload, all
little-endian.  The payload is the document id (signed 64-bit) and its token ids,
in 16 bits each if the vocabulary allows, else in 32.  Files hold ascending
ranges of document ids.  The index is a Parquet table with a row for each
record.  It names the files that count: a file left by a lost or repeated task
is in no index row, so that nobody reads it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuespread.llm.batches import ROWS, table, tokenizer_path
from venuespread.session import fresh_folder

INDEX = "file string, offset bigint, doc_id bigint, n_tokens bigint, width int"
RECORDS = "file string, doc_id bigint, start bigint, n_tokens bigint, ids binary"
HEAD = struct.Struct("<QI")
MARKS = ".,;:!?)*$%#&|"
CACHED = 1_000_000  # words, about 200 MB


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted by a constant, so that a checksum of data with checksums stays safe."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked_crc(length)) + payload + struct.pack("<I", masked_crc(payload))


def records(stream) -> Iterator[bytes]:
    """The payloads of an open file, one at a time; a damaged frame raises ValueError."""
    while head := stream.read(HEAD.size):
        if len(head) < HEAD.size or masked_crc(head[:8]) != HEAD.unpack(head)[1]:
            raise ValueError("damaged record length")
        payload = stream.read(HEAD.unpack(head)[0])
        if stream.read(4) != struct.pack("<I", masked_crc(payload)):
            raise ValueError("damaged record")
        yield payload


class WordIds:
    """Ids of words between white space, which the vocabulary drops: a text's ids are those of its words in turn."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.known: dict[str, bytes] = {}
        self.library = Tokenizer.from_str(spec)
        normalizer = self.library.normalizer
        self.normal = normalizer.normalize_str if normalizer else str
        self.library.no_padding()
        self.library.no_truncation()
        tokens = self.library.get_vocab(True)
        self.type = "<u2" if max(tokens.values()) < 1 << 16 else "<u4"
        self.ends = np.zeros(1 + max(tokens.values()), bool)  # which tokens end a word
        self.ends[[i for t, i in tokens.items() if t.endswith("</w>")]] = True

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.type) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Add new words.

        Letters and marks never share a token, so that marks at a word's end are
        added to the ids of its letters.  Words of letters alone are encoded in one
        go and told apart by their last tokens.  What counts are the letters that
        the vocabulary sees: some become a letter and a mark in lower case.
        """
        cores = {w: w.rstrip(MARKS) for w in words}
        plain = {w for w in set(cores.values()) if w.isalpha() and (w.isascii() or self.normal(w).isalpha())}
        letters = list(plain.difference(self.known))
        ids = self._ids([" ".join(letters)])[0]
        ends = (np.flatnonzero(self.ends[ids]) + 1) * ids.itemsize
        if len(ends) == len(letters):
            data, starts = ids.tobytes(), [0, *ends.tolist()]
            self.known.update(zip(letters, [data[a:b] for a, b in zip(starts, starts[1:])], strict=True))
        marks = {w: w[len(core) :] for w, core in cores.items() if w != core and core in plain and core in self.known}
        new = list(set(marks.values()).difference(self.known))
        self.known.update(zip(new, [i.tobytes() for i in self._ids(new)], strict=True))
        self.known.update({w: self.known[cores[w]] + self.known[end] for w, end in marks.items()})
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, [i.tobytes() for i in self._ids(rest)], strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > CACHED:
            self.known.clear()
        if new := set().union(*split).difference(self.known):
            self.learn(list(new))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _word_ids(spec: str) -> WordIds:
    return WordIds(spec)


def _uri(folder: str) -> str:
    """Spark also takes ``/path`` and ``file:/path``; the workers' file systems need ``file:///path``."""
    path = folder.removeprefix("file:")
    return f"file://{path}" if path.startswith("/") and not path.startswith("//") else folder


def write_token_files(
    df: DataFrame, path: str, folder: str, end_id: int, doc_id: str = "doc_id", text: str = "text", parts: int | None = None
) -> DataFrame:
    """Write every document's ids and ``end_id`` under ``folder`` in ascending ``doc_id`` order; return the index.

    ``path`` is a vocabulary that drops white space.  A null text has the end id
    alone.  A null id is stored as the smallest 64-bit number, before all
    others; rows with equal ids are ordered by their texts' hashes.  Other
    columns are not read.  An empty table gives an empty index.
    """
    spark = df.sparkSession
    with open(path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())  # a vocabulary file has one or two MB
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = _uri(folder)
    files = f"{folder}/records"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, out, name, offset = _word_ids(spec.value), None, f"{files}/{uuid.uuid4().hex}.bin", 0
        end = np.array([end_id], words.type).tobytes()
        width = len(end)
        try:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS):
                    rows = []
                    part = batch.slice(start, ROWS)
                    texts = words.encode(part.column(1).to_pylist())
                    for key, ids in zip(part.column(0).to_pylist(), texts, strict=True):
                        if out is None:
                            store, base = fs.FileSystem.from_uri(files)
                            store.create_dir(base, recursive=True)
                            out = store.open_output_stream(f"{base}/{name.rpartition('/')[2]}", buffer_size=1 << 20)
                        ids += end
                        record = frame(struct.pack("<q", key) + ids)
                        out.write(record)
                        rows.append((name, offset, key, len(ids) // width, width))
                        offset += len(record)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 3, pa.int32()))],
                        names=["file", "offset", "doc_id", "n_tokens", "width"],
                    )
        finally:
            if out is not None:
                out.close()

    ordered = (
        df.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("doc_id"), F.col(text).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(parts, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """Read the files that an index names: each document's ids (packed, 32-bit) and how many ids stand before it.

    Files are read in parallel, record by record, with their checksums verified.
    """
    files = index.groupBy("file", "width").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("n"))
    # One row for each file, not for each document.
    before = F.sum("n").over(Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", "width", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows):
            types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            names = ["file", "doc_id", "start", "n_tokens", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for files in batches:
            for name, width, start in zip(*(c.to_pylist() for c in files.columns), strict=True):
                store, base = fs.FileSystem.from_uri(name)
                rows = []
                with store.open_input_stream(base, buffer_size=1 << 20) as stream:
                    for payload in records(stream):
                        ids = np.frombuffer(payload, f"<u{width}", offset=8)
                        rows.append((name, struct.unpack_from("<q", payload)[0], start, len(ids), ids.astype("<u4").tobytes()))
                        start += len(ids)
                        if len(rows) == ROWS:
                            yield batch(rows)
                            rows = []
                if rows:
                    yield batch(rows)

    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(parts, "file").mapInArrow(read, RECORDS)


def token_positions(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place in the token stream."""
    path = tokenizer_path("word_bpe_49k.json", tokenizers)
    index = write_token_files(table(spark, folder, "documents"), path, fresh_folder(spark, "token-files"), end_id=2)
    return read_token_files(index).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
