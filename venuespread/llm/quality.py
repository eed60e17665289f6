"""Text quality by a factorisation machine over hashed words, structure statistics and metadata.

Each feature has a weight and a short vector; a pair of features counts with
the product of their vectors.  The sum over all pairs equals half of the squared
sum less the sum of squares, so that scoring takes time linear in the features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table
from venuespread.llm.samples import by_label, held_out
from venuespread.llm.words import codes_of, word_hashes

BUCKETS = 1024
FACTORS = 8
SAMPLE = 4000  # labelled rows of each class that the model is fitted on, at most
KINDS = [str.isupper, str.islower, str.isdigit, str.isspace, lambda c: c in ".,;:!?'\"()-", lambda c: c in "!?", lambda c: not c.isalnum() and not c.isspace()]
KIND = np.array([[float(k(chr(c))) for k in KINDS] for c in range(256)])


def features(texts: list[str | None], n_chars: list[int | None]) -> np.ndarray:
    """A row for each whole text: word buckets of unit length, shares of character kinds, repetition, lengths."""
    out = np.zeros((len(texts), BUCKETS + len(KINDS) + 7), np.float32)
    for row, text, words, stated in zip(out, texts, word_hashes(texts), n_chars, strict=True):
        text, n = text or "", max(1, len(words))
        counts = np.log1p(np.bincount((words >> np.uint64(54)).astype(np.int64), minlength=BUCKETS))
        row[:BUCKETS] = counts / max(1.0, np.linalg.norm(counts))
        codes = codes_of(text)
        kinds = np.sqrt(np.bincount(np.minimum(codes, 255), minlength=256) @ KIND / max(1, len(text)))
        same = np.sqrt(np.count_nonzero(words[1:] == words[:-1]) / n)
        stated = len(text) if stated is None else max(0, stated)
        row[BUCKETS:] = [
            *kinds, len(np.unique(words)) / n, same, min(2.0, len(text) / n / 10), np.log1p(len(text)) / 12,
            np.count_nonzero(codes == 10) / n, np.log1p(stated) / 12, not text.strip(),
        ]
    return out


def raw_score(x: np.ndarray, bias: float, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return bias + x @ weights + 0.5 * ((x @ vectors) ** 2 - (x**2) @ vectors**2).sum(1)


def fit(x: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.03, decay: float = 1e-4) -> tuple:
    """Adam on the log loss with both classes of equal weight; a sample of one class or none gives its constant."""
    rng = np.random.default_rng(0)
    p = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), rng.normal(0, 0.05, (x.shape[1], FACTORS)).astype(np.float32)]
    if len(set(y.tolist())) < 2:
        return (4.0 if len(y) and y[0] else -4.0 if len(y) else 0.0), p[1], p[2] * 0
    share = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum()).astype(np.float32)
    squares, m, v = x**2, [0, 0, 0], [0, 0, 0]
    for t in range(1, steps + 1):
        s = x @ p[2]
        z = p[0] + x @ p[1] + 0.5 * (s**2 - squares @ p[2] ** 2).sum(1)
        g = share * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y).astype(np.float32)
        grads = [g.sum(keepdims=True), x.T @ g + decay * p[1], x.T @ (g[:, None] * s) - (squares.T @ g)[:, None] * p[2] + decay * p[2]]
        for i, grad in enumerate(grads):
            m[i], v[i] = 0.9 * m[i] + 0.1 * grad, 0.999 * v[i] + 0.001 * grad**2
            p[i] = p[i] - rate * (m[i] / (1 - 0.9**t)) / (np.sqrt(v[i] / (1 - 0.999**t)) + 1e-8)
    return float(p[0][0]), p[1], p[2]


def train(df: DataFrame, label: str, text: str = "text", n_chars: str = "n_chars") -> tuple:
    """Fit on a bounded table of labelled rows; only their features come to the driver."""
    def make():
        return lambda texts, n: [[row.tobytes() for row in features(texts, n)]]

    rows = add_columns(df.withColumn("label", F.col(label)), make, [text, n_chars], "x binary", ["label"]).collect()
    x = np.frombuffer(b"".join(r.x for r in rows), np.float32).reshape(len(rows), BUCKETS + len(KINDS) + 7)
    return fit(x, np.array([r.label for r in rows], np.float32))


def score(df: DataFrame, model: tuple, text: str = "text", n_chars: str = "n_chars", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, 0 to 1, of every whole text; a null text is scored as an empty one.

    A column named ``score`` is replaced, equal rows get equal scores.
    """
    def make():
        return lambda texts, n: [(1 / (1 + np.exp(-np.clip(raw_score(features(texts, n), *model), -30, 30)))).tolist()]

    return add_columns(df, make, [text, n_chars], "score double", keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the model learns from labelled documents outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    known = table(spark, folder, "labels").where(F.col("quality").isNotNull() & ~held_out("doc_id", 5, 0))
    # At most 2 x SAMPLE rows of two numbers are broadcast.
    sample = F.broadcast(by_label(known, "quality", "doc_id", SAMPLE).select("doc_id", "quality"))
    model = train(documents.join(sample, "doc_id"), "quality")
    scored = score(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
