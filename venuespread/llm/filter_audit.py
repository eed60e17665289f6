"""What each filter of a chain removes in every order of the filters, from one pass over the texts.

A row's fate in a chain depends only on which filters it fails.  Rows are
therefore counted by that mask first.  Each counted cell is then folded across
the array of all orders with higher-order functions, which gives a struct of
counts for every order and step, and these add up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from venuespread.llm.batches import table

SPACE = "\\x20\\x09-\\x0D"
COUNTS = ["kept", "removed", "redundant", "unique_fails"]


def _folded(mask: Column, n: Column, lost: dict[str, Column], filters: int) -> Column:
    """An array with an entry for each order and step: ``filter_order``, ``step``, ``filter`` and weighted counts."""
    # Few and fixed: the orders of the filters, each a list of their places in the mask.
    orders = F.array(*[F.array(*[F.lit(i) for i in order]) for order in permutations(range(filters))])

    def fold(order: Column) -> Column:
        start = F.struct(F.lit(True).alias("alive"), F.array().cast(_steps_type(lost)).alias("steps"))

        def step(state: Column, at: Column) -> Column:
            bit = F.call_function("shiftleft", F.lit(1), at)
            fails, alive = mask.bitwiseAND(bit) != 0, state["alive"]
            here = fails & alive
            entry = F.struct(
                (F.size(state["steps"]) + 1).alias("step"), at.alias("filter"), F.when(alive & ~fails, n).otherwise(0).alias("kept"),
                F.when(here, n).otherwise(0).alias("removed"), F.when(fails & ~alive, n).otherwise(0).alias("redundant"),
                F.when(mask == bit, n).otherwise(0).alias("unique_fails"), *[F.when(here, c).otherwise(0).alias(name) for name, c in lost.items()],
            )
            return F.struct((alive & ~fails).alias("alive"), F.concat(state["steps"], F.array(entry)).alias("steps"))

        return F.aggregate(order, start, step, lambda state: state["steps"])

    return F.transform(orders, lambda order: F.struct(order.alias("order"), fold(order).alias("steps")))


def _steps_type(lost: dict[str, Column]) -> str:
    counts = ", ".join(f"{c}: bigint" for c in [*COUNTS, *lost])
    return f"array<struct<step: int, filter: int, {counts}>>"


def order_effects(df: DataFrame, filters: dict[str, str], part: str, lost: list[str] = (), weight: str | None = None) -> DataFrame:
    """Count what each filter does at each step of every order of the filters.

    ``filters`` maps a one-letter name to the boolean column that is true where a
    row fails the filter; null counts as passed.  ``part`` splits the counts, with
    null as the empty string.  ``lost`` are numeric columns that are summed over
    the removed rows.  ``weight`` is a column with the number of rows that a row
    stands for, one by default; ``lost`` is not multiplied by it.

    Returns, for each part, order (``filter_order``) and ``step`` (from 1), how many rows
    are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but went
    earlier) and ``unique_fails`` (fail only its filter), then ``lost_`` and the name for each of ``lost``,
    and ``shapley``, what the step's filter removes in all orders together.
    A table without rows gives none.  A part takes a row for each order and step, whatever its size.
    """
    mask = sum((F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(filters.values())), F.lit(0))
    n = F.col(weight) if weight else F.lit(1)
    cells = df.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), n.cast("long").alias("n"), *[F.col(c).cast("long").alias(f"lost_{c}") for c in lost])
    names = [f"lost_{c}" for c in lost]
    cells = cells.groupBy("part", "mask").agg(F.sum("n").alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    folded = cells.select("part", F.explode(_folded(F.col("mask"), F.col("n"), {c: F.col(c) for c in names}, len(filters))).alias("o"))
    letters = F.array(*[F.lit(name) for name in filters])
    order = F.array_join(F.transform("o.order", lambda i: letters[i]), "")
    steps = folded.select("part", order.alias("filter_order"), F.inline("o.steps"))
    sums = steps.groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(c).alias(c) for c in [*COUNTS, *names]])
    return sums.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def text_faults(text: Column) -> dict[str, Column]:
    """Whether a text is short (``A``), repetitive (``B``), full of capitals (``C``) or holds markup signs (``D``)."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACE}]+"))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text), "D": text.rlike("[#$%&*|]"),
    }


def with_repeats(df: DataFrame, key: str, text: str, by: list[str], lost: list[str]) -> DataFrame:
    """Count rows by the columns ``by`` and by ``repeated``: whether a row with a smaller key has the same text.

    ``text`` is a digest.  Returns ``by``, ``repeated``, ``n``, and the sums of ``lost``.  Rows with one key do not
    repeat each other; one with a null key repeats nothing and is repeated by none.
    Copies are counted before they meet, so that a large group of them is a few rows.
    """
    single = F.col(key).isNull().alias("single")
    sums = [F.sum(c).alias(c) for c in lost]
    same = df.groupBy(text, *by, single, key).agg(F.count("*").alias("n"), *sums)
    least = F.min(F.struct(key, "n", *lost)).alias("first")
    groups = same.groupBy(text, *by, "single").agg(least, F.sum("n").alias("n"), *sums)
    first = F.min(f"first.{key}").over(Window.partitionBy(text, "single"))
    groups = groups.withColumn("at_first", (F.col(f"first.{key}") == first) | F.col("single"))
    kept = {c: F.when(F.col("single"), F.col(c)).when(F.col("at_first"), F.col("first")[c]).otherwise(0) for c in ["n", *lost]}
    halves = F.array(
        F.struct(F.lit(False).alias("repeated"), *[v.alias(c) for c, v in kept.items()]),
        F.struct(F.lit(True).alias("repeated"), *[(F.col(c) - v).alias(c) for c, v in kept.items()]),
    )
    return groups.select(*by, F.inline(halves)).where("n > 0")


def document_filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Effects of five filters on all documents, by source: the four of ``text_faults`` and repeats of earlier texts (``E``)."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("source", F.lit("")).alias("source"), F.unhex(F.sha2(text, 256)).alias("digest"), *[c.alias(n) for n, c in text_faults(text).items()])
    marks = [F.max((F.col(c) == v).cast("long")).alias(n) for n, c, v in (("good", "quality", 1), ("toxic", "toxic", 1))]
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(*marks)
    docs = docs.join(labels, "doc_id", "left").fillna(0, ["good", "toxic"])
    cells = with_repeats(docs, "doc_id", "digest", ["source", "A", "B", "C", "D"], ["good", "toxic"])
    found = order_effects(cells.withColumnRenamed("repeated", "E"), {c: c for c in "ABCDE"}, "source", ["good", "toxic"], "n")
    return found.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})
