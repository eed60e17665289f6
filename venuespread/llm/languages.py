"""Language identification in two steps: the language family first, then the language within it.

Families differ in many letter groups and are told apart by one linear support
vector machine each against the rest; related languages are told apart by one
machine for each pair of them, which sees those languages alone.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table
from venuespread.llm.samples import by_label, held_out
from venuespread.llm.words import codes_of

# Families of common languages; one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}
FAMILY = {lang: family for family, langs in FAMILIES.items() for lang in langs}
BUCKETS = 2048
SAMPLE = 1000  # documents of each language that the machines are fitted on, at most
LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed groups of three characters, over the whole text."""
    codes = codes_of(f" {text.lower()} ")
    groups = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    groups = (groups ^ (groups >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    counts = np.bincount((groups >> np.uint32(21)).astype(np.int64), minlength=BUCKETS)
    return np.sqrt(counts / max(1, len(groups)))


def _machine(rows: DataFrame, positive) -> tuple[np.ndarray, float]:
    model = LinearSVC(maxIter=40, regParam=1e-4, standardization=False).fit(rows.withColumn("label", positive.cast("double")))
    return model.coefficients.toArray(), float(model.intercept)


def train(df: DataFrame, lang: str = "lang", text: str = "text") -> dict:
    """Fit all machines on a bounded table of texts with known languages."""
    def make():
        return lambda texts: [[features(t).tolist() for t in texts]]

    rows = add_columns(df.where(F.col(text).isNotNull()).withColumn("name", F.col(lang)), make, [text], "x array<float>", ["name"])
    rows = rows.select("name", array_to_vector("x").alias("features")).persist()
    names = sorted(r.name for r in rows.select("name").distinct().collect())
    families: dict[str, list[str]] = {}
    for name in names:
        families.setdefault(FAMILY.get(name, name), []).append(name)
    pairs = [p for group in families.values() for p in combinations(group, 2)]
    # Two families need one machine, more need one each.
    apart = list(families)[: 1 if len(families) == 2 else len(families)] if len(families) > 1 else []
    machines = [_machine(rows, F.col("name").isin(families[f])) for f in apart]
    machines += [_machine(rows.where(F.col("name").isin(*p)), F.col("name") == p[0]) for p in pairs]
    rows.unpersist()
    weights = np.array([w for w, _ in machines]).reshape(len(machines), BUCKETS)
    return {"families": families, "apart": apart, "pairs": pairs, "weights": weights, "bias": np.array([b for _, b in machines])}


def _shares(margins: np.ndarray) -> np.ndarray:
    e = np.exp(3 * np.clip(margins, -10, 10))
    return e / e.sum()


def predict(model: dict, text: str | None) -> tuple[str, float]:
    """The likeliest language and how sure that is, from 0 to 1; ``und`` for texts without a letter."""
    families = list(model["families"])
    if not text or not families or not LETTER.search(text):
        return "und", 0.0
    margins = model["weights"] @ features(text) + model["bias"]
    first = margins[: len(model["apart"])]
    shares = _shares(np.array([first[0], -first[0]]) if len(first) == 1 else first) if len(first) else np.ones(1)
    family = int(np.argmax(shares))
    names = model["families"][families[family]]
    votes = dict.fromkeys(names, 0.0)
    for (a, b), margin in zip(model["pairs"], margins[len(model["apart"]) :], strict=True):
        if a in votes:
            votes[a] += margin
            votes[b] -= margin
    within = _shares(np.array(list(votes.values())))
    return names[int(np.argmax(within))], float(shares[family] * within.max())


def identify(df: DataFrame, model: dict, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.  Columns of
    these names are replaced; equal texts get equal results.
    """
    def make():
        return lambda texts: list(zip(*[predict(model, t) for t in texts], strict=True))

    return add_columns(df, make, [text], "lang_pred string, score double", keep)


def trained_on(documents: DataFrame) -> dict:
    """A model of the documents with a stated language outside the held-out quarter."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("doc_id", 4, 2))
    return train(by_label(known, "lang", "doc_id", SAMPLE))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language."""
    documents = table(spark, folder, "documents")
    found = identify(documents, trained_on(documents), keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
