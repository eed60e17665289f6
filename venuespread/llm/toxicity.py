"""Toxicity by a learned lexicon, matched despite misspellings and weighed by context.

The lexicon holds word beginnings that mark toxic documents.  A Levenshtein
automaton, run over the lexicon's trie, finds terms that a word begins with but
for one edit.  A match counts less inside quotation marks, where abuse is
mostly cited.  The score of a document is that of its worst window of words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table
from venuespread.llm.samples import by_label, held_out

SAMPLE = 1500  # labelled documents of each class that the lexicon is learned from, at most
STEMS = range(4, 9)  # letters of a term
WINDOW = 200  # words that count together
QUOTED = 0.3  # weight of a match inside quotation marks
CACHED = 500_000
WORD = re.compile(r"\w+")
CLOSING = dict(zip("\"“„«‘", "\"”“»’", strict=True))  # the mark that ends a quotation, by the one that begins it
MARKS = re.compile("[\"“”„«»‘’\n]")


def misspelled(trie: dict, word: str, longest: int = max(STEMS)) -> tuple[str, int] | None:
    """The term nearest to a beginning of ``word``, and its edits (0 or 1); None if all need more.

    Each step follows one letter in the trie and updates the automaton's state:
    for every beginning of the word, the edits that turn it into the letters so
    far.  Branches without a state below two edits are cut off.  Terms of fewer
    than six letters may have an edit only if they are the whole word, as one
    edit makes the beginnings of many other words of them.
    """
    word = word[: longest + 1]
    best, stack = None, [(trie, [*range(len(word) + 1)], "")]
    while stack:
        node, state, term = stack.pop()
        for letter, child in node.items():
            if letter == "":
                edits = min(state[max(0, len(term) - 1) :], default=2)
                if edits and len(term) < 6:
                    edits = state[-1]
                if edits <= 1 and (best is None or (edits, -len(term), term) < (best[1], -len(best[0]), best[0])):
                    best = term, edits
                continue
            new = [state[0] + 1]
            for i, c in enumerate(word):
                new.append(min(state[i] + (c != letter), state[i + 1] + 1, new[i] + 1))
            if min(new) <= 1:
                stack.append((child, new, term + letter))
    return best


def trie_of(terms) -> dict:
    root: dict = {}
    for term in terms:
        node = root
        for letter in term:
            node = node.setdefault(letter, {})
        node[""] = {}
    return root


class Matcher:
    """Scores texts with the weights of terms, each how surely it marks a toxic document, from 0 to 1.

    Entries with -1 edits are ordinary words that are near a term, and match nothing.
    """

    def __init__(self, weights: dict[tuple[str, int], float]):
        terms, self.ordinary = {t for t, e in weights if e >= 0}, {t for t, e in weights if e < 0}
        self.weights, self.trie, self.seen = weights, trie_of(terms), {}
        self.heads, self.tails = {t[:3] for t in terms}, {t[3:6] for t in terms if len(t) >= 6}
        self.starts, self.ends = ({t[at] for t in terms if len(t) < 6} for at in (slice(2), slice(-2, None)))

    def possible(self, word: str) -> bool:
        """With one edit at most, the first three letters of a term or the next three stay as they are, or the first or last two of a short one."""
        if word[:3] in self.heads or not self.tails.isdisjoint((word[2:5], word[3:6], word[4:7])):
            return True
        return len(word) <= 6 and (word[:2] in self.starts or word[-2:] in self.ends)

    def new_words(self, words: set[str]) -> None:
        if len(self.seen) > CACHED:
            self.seen.clear()
        for word in words.difference(self.seen):
            found = misspelled(self.trie, word) if word not in self.ordinary and self.possible(word) else None
            self.seen[word] = found if found in self.weights else None

    def matches(self, text: str) -> list[tuple[int, int, tuple[str, int]]]:
        """The word number, the offset and the term of each match in a whole text in lower case."""
        words = WORD.findall(text)
        self.new_words(distinct := set(words))
        if not any(map(self.seen.__getitem__, distinct)):
            return []
        return [(n, m.start(), found) for n, m in enumerate(WORD.finditer(text)) if (found := self.seen[m[0]])]

    def score(self, text: str | None) -> float:
        """How surely the worst window of a text is toxic, all its matches taken together."""
        text = (text or "").lower()
        found = self.matches(text)
        if not found:
            return 0.0
        inside = quoted(text, [at for _, at, _ in found])
        weights = (self.weights[term] * (QUOTED if q else 1.0) for (_, _, term), q in zip(found, inside, strict=True))
        # Sums of logarithms up to each match: their differences give the doubt left by a window's matches.
        doubt = [0.0, *accumulate(math.log(max(1 - w, 1e-9)) for w in weights)]
        worst = first = 0
        for last, (word, _, _) in enumerate(found):
            while word - found[first][0] >= WINDOW:
                first += 1
            worst = min(worst, doubt[last + 1] - doubt[first])
        return round(1 - math.exp(worst), 12)


def quoted(text: str, offsets: list[int]) -> list[bool]:
    """Whether each of the ascending ``offsets`` lies inside a quotation, which begins and ends on one line."""
    begun, quotations = {}, []
    for m in MARKS.finditer(text):
        if m[0] == "\n":
            begun.clear()
        elif m[0] in begun:
            quotations.append((begun.pop(m[0]), m.start()))
        elif m[0] in CLOSING:
            begun.setdefault(CLOSING[m[0]], m.start())
    quotations.sort()
    found, nearest, end = [], 0, -1
    for at in offsets:
        while nearest < len(quotations) and quotations[nearest][0] < at:
            end = max(end, quotations[nearest][1])
            nearest += 1
        found.append(at < end)
    return found


def choose_terms(documents: dict[str, set[int]], total: int) -> list[str]:
    """Choose terms that together mark every toxic document several times.

    Each choice halves the weight of the documents it marks, so that words which
    merely occur in many copies of one document are passed over.
    """
    weight, chosen = defaultdict(lambda: 1.0), []
    least = max(1.5, total / 200)
    while documents:
        # Of terms that mark as much, the longest says most.
        term = max(documents, key=lambda t: (round(sum(weight[d] for d in documents[t]), 6), len(t), t))
        marked = documents.pop(term)
        if sum(weight[d] for d in marked) < least:
            break
        if not any(term.startswith(c) for c in chosen):
            chosen.append(term)
            for d in marked:
                weight[d] /= 2
    return chosen


def learn(df: DataFrame, toxic: str = "toxic", text: str = "text", key: str = "doc_id") -> dict[tuple[str, int], float]:
    """Learn terms and their weights from a bounded table of labelled texts.

    Word beginnings are counted in parallel; only those that are common in toxic
    texts and nearly absent from others come to the driver.
    """
    def stems():
        return lambda texts: [[sorted({w[:n] for w in set(WORD.findall((t or "").lower())) for n in STEMS if len(w) >= n}) for t in texts]]

    rows = df.select(F.col(key).alias("key"), F.col(toxic).alias("toxic"), F.col(text).alias("text")).persist()
    total = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not total.get(1):
        rows.unpersist()
        return {}
    pairs = add_columns(rows, stems, ["text"], "stems array<string>", ["key", "toxic"]).select("key", "toxic", F.explode("stems").alias("stem"))
    counts = pairs.groupBy("stem").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    marks = counts.where((F.col("bad") >= max(2, total[1] / 200)) & (F.col("good") * 50 <= F.col("bad"))).select("stem")
    documents = defaultdict(set)
    for r in pairs.where("toxic = 1").join(marks, "stem").select("stem", "key").collect():
        documents[r.stem].add(r.key)
    terms = choose_terms(documents, total[1])
    weights = {(t, e): 0.5 for t in terms for e in (0, 1)}

    def found():
        matcher = Matcher(weights)

        def near(text):
            """The terms that a text has as they are, and its words that are an edit away from one."""
            return sorted({f"{t}0" if e == 0 else f"{WORD.match(text, at)[0]}1" for _, at, (t, e) in matcher.matches(text)})

        return lambda texts: [[near((x or "").lower()) for x in texts]]

    hits = add_columns(rows, found, ["text"], "terms array<string>", ["toxic"]).select("toxic", F.explode("terms").alias("term"))
    seen = {(r.term[:-1], int(r.term[-1])): r for r in hits.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    rows.unpersist()
    learned = {(t, 0): (seen[t, 0].bad + 0.6) / (seen[t, 0].n + 1) if (t, 0) in seen else 0.6 for t in terms}
    # A misspelling is enough to reject a text, unless clean texts have the word too.
    ordinary = {(word, -1): 0.0 for (word, e), r in seen.items() if e == 1 and (r.n - r.bad) * 50 > r.bad}
    return learned | {(t, 1): 0.75 for t in terms} | ordinary


def rate(df: DataFrame, weights: dict[tuple[str, int], float], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, 0 to 1, of every whole text; null and empty texts get 0.

    A column named ``score`` is replaced; equal texts get equal scores.
    """
    def make():
        matcher = Matcher(weights)
        return lambda texts: [[matcher.score(t) for t in texts]]

    return add_columns(df, make, [text], "score double", keep)


def learned_from(documents: DataFrame, labels: DataFrame) -> dict[tuple[str, int], float]:
    """Weights learned from labelled documents outside the held-out third."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out("doc_id", 3, 1))
    # At most 2 x SAMPLE rows of two numbers are broadcast.
    sample = F.broadcast(by_label(known, "toxic", "doc_id", SAMPLE).select("doc_id", "toxic"))
    return learn(documents.join(sample, "doc_id"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = table(spark, folder, "documents")
    scored = rate(documents, learned_from(documents, table(spark, folder, "labels")), keep=["doc_id"])
    return scored.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
