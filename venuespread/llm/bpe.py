"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

A merge can only be undone by text to its right through a chain of earlier
merges, each reaching further right than the one before.  The longest such
chain in the merge list bounds how far ahead the encoder must see: tokens that
end further than that from the end of the text seen so far are final.  The
encoder emits them and forgets them, so that its memory does not grow with the
text, however long a run of letters without a break may be.
"""

from __future__ import annotations

import codecs
import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table, tokenizer_path

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CHUNK = 1 << 16  # characters that the encoder takes in at a time
CACHED = 400_000  # words of each cache generation, about 80 MB
SHORT = 48  # bytes up to which a scan for the next merge beats a heap


def byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use for bytes: themselves, or 256 and up in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Recent(dict):
    """A cache of two generations: when the young one is full it becomes the old one, which is dropped next time."""

    def __init__(self, make):
        self.make, self.old = make, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= CACHED:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class NeedsContext(Exception):
    """The ids of this word depend on its neighbours."""


class Vocabulary:
    """Tokens and merges of a byte-level BPE file, with the lookahead that its merge list needs."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(letters[c] for c in token)
        self.merges = {}  # pair of ids -> rank and merged id, packed so that the least rank is the least number
        reach: dict[bytes, int] = {}  # left part of a merge -> bytes that merges of a lower rank can reach past it
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left] << 32 | ids[right]] = rank << 32 | ids[left + right]
            a, b = self.tokens[ids[left]], self.tokens[ids[right]]
            further = max(reach.get(b[i:], 0) for i in range(len(b)))
            reach[a] = max(reach.get(a, 0), len(b) + further)
        self.lookahead = max(reach.values(), default=0)
        self.bytes = {t[0]: i for i, t in enumerate(self.tokens) if len(t) == 1}
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        self.break_at = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.pieces = Recent(self._piece)
        self.words = Recent(lambda word: self._word(" " + word))
        self.starts = Recent(self._word)

    def merge(self, data: bytes) -> list[int]:
        """The ids of one piece: the pair of least rank merges first, the leftmost of equals."""
        ids, get, none = [self.bytes[b] for b in data], self.merges.get, 1 << 62
        if len(ids) > SHORT:
            return self._merge_long(ids)
        ranks = [get(a << 32 | b, none) for a, b in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) != none:
            i = ranks.index(least)
            ids[i : i + 2] = (new := least & 0xFFFFFFFF,)
            del ranks[i]
            if i:
                ranks[i - 1] = get(ids[i - 1] << 32 | new, none)
            if i < len(ranks):
                ranks[i] = get(new << 32 | ids[i + 1], none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        get, n = self.merges.get, len(ids)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(m, i, ids[i], ids[i + 1]) for i in range(n - 1) if (m := get(ids[i] << 32 | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = merged & 0xFFFFFFFF, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := get(ids[left] << 32 | ids[right])) is not None:
                    heapq.heappush(heap, (m, left, ids[left], ids[right]))
        return [i for i in ids if i >= 0]

    def _piece(self, piece: str) -> bytes:
        return pack(self.merge(piece.encode()))

    def _word(self, word: str) -> bytes:
        """A word, mostly with the space before it: the break there is certain only between other characters."""
        if word.isspace() or not word or word[1:2].isspace() or word[-1].isspace() or len(word) > 400:
            raise NeedsContext
        return b"".join([self.pieces[p] for p in PIECES.findall(word)])


def pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_stream(v: Vocabulary, text: str) -> Iterator[bytes]:
    """The packed ids of a text, emitted block by block as soon as they are final."""
    at = 0
    for special in v.break_at.finditer(text):
        yield from _plain(v, text, at, special.start())
        yield pack([v.special[special[0]]])
        at = special.end()
    yield from _plain(v, text, at, len(text))


def _plain(v: Vocabulary, text: str, at: int, end: int) -> Iterator[bytes]:
    """Ids of a stretch without special tokens, cut where a space stands alone: no piece crosses that."""
    while at < end:
        cut = end if end - at <= CHUNK else text.rfind(" ", at + 1, at + CHUNK)
        if cut != end and (cut < 0 or text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = end  # no break in sight: take the rest piece by piece
        elif (ids := _words(v, text[at:cut])) is not None:
            yield ids
            at = cut
            continue
        for piece in PIECES.finditer(text, at, cut) if cut == len(text) else PIECES.finditer(text[at:cut]):
            yield v.pieces[piece[0]] if len(piece[0]) < 100 else b"".join(_long(v, piece[0]))
        at = cut


def _words(v: Vocabulary, text: str) -> bytes | None:
    first, *words = text.split(" ")
    try:
        return b"".join([v.starts[first] if first else b"", *map(v.words.__getitem__, words)])
    except NeedsContext:
        return None


def _long(v: Vocabulary, piece: str) -> Iterator[bytes]:
    """Merge a long piece window by window; tokens within the lookahead of a window's end go into the next one."""
    data, at, step = piece.encode(), 0, 3 * v.lookahead + 64
    while at < len(data):
        window, ids = data[at : at + step], []
        stable = len(window) if at + step >= len(data) else len(window) - v.lookahead
        end = 0
        for i in v.merge(window):
            if end + len(v.tokens[i]) > stable:
                break
            end += len(v.tokens[i])
            ids.append(i)
        yield pack(ids)
        at += end


def encode_text(vocabulary: Vocabulary, text: str | None) -> bytes:
    """Packed ids (little-endian unsigned 32-bit) of one whole text; a null text has none."""
    return b"".join(encode_stream(vocabulary, text or ""))


def decode_ids(vocabulary: Vocabulary, ids: bytes | None) -> str:
    """Text of packed ids: token bytes go through an incremental UTF-8 decoder, which replaces malformed ones."""
    ids, state, out = np.frombuffer(ids or b"", "<u4"), codecs.getincrementaldecoder("utf-8")("replace"), []
    for i in range(0, len(ids), CHUNK):
        part = ids[i : i + CHUNK]
        part = part[part < len(vocabulary.tokens)]
        out.append(state.decode(b"".join([vocabulary.tokens[t] for t in part.tolist()])))
    return "".join([*out, state.decode(b"", True)])


@lru_cache(maxsize=4)
def _vocabulary(spec: str) -> Vocabulary:
    return Vocabulary(spec)


def _shared(spark: SparkSession, path: str):
    """The vocabulary file, sent to each executor once; it has a fixed size of one or two MB."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(df: DataFrame, path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` (packed 32-bit ids) of every whole text.

    Null and empty texts have no ids; equal texts have equal ids.  Other
    columns pass through, but for ones named ``n_tokens`` or ``ids``, which the
    results replace.  An empty table stays empty.
    """
    spec = _shared(df.sparkSession, path)

    def make():
        vocabulary = _vocabulary(spec.value)

        def work(texts):
            ids = [encode_text(vocabulary, t) for t in texts]
            return [len(i) // 4 for i in ids], ids

        return work

    return add_columns(df, make, [text], "n_tokens bigint, ids binary", keep)


def decode(df: DataFrame, path: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of packed ids; null ids give an empty text, unknown ids none."""
    spec = _shared(df.sparkSession, path)

    def make():
        vocabulary = _vocabulary(spec.value)
        return lambda packed: [[decode_ids(vocabulary, i) for i in packed]]

    return add_columns(df, make, [ids], "decoded string", keep)


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; return token counts and digests of the ids and of the decoded text."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizers)
    encoded = encode(table(spark, folder, "documents"), path, keep=["doc_id"])
    return decode(encoded, path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
