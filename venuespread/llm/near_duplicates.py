"""Near-duplicate documents by weighted MinHash with darts, banding and an exact check.

Every element of a set (a hashed shingle with a weight) owns a region as wide as
its weight.  Darts, which depend on the element alone, hit regions at random
heights; each belongs to one coordinate of the signature, which keeps its lowest
dart.  Two sets agree in a coordinate with the probability of their weighted
Jaccard similarity.  Darts are thrown only up to the height that fills the
signature, so that their number does not depend on the set's size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuespread.llm.batches import add_columns, table
from venuespread.llm.components import components
from venuespread.llm.words import scramble, word_hashes
from venuespread.session import fresh_folder
from venuespread.sources.fs import delete_own_folder

SHINGLE = 5  # words
THRESHOLD = 0.8
BANDS, ROWS = 32, 8  # texts of similarity 0.8 share a band with a probability of 0.997, those of 0.5 with 0.12
CENTRES, MORE = 64, 8  # texts of a list that all others are compared with at first, and how many times more in each later step
FEW = 4_000_000  # ids that are sent to all tasks, some tens of megabytes; more of them are shuffled
SAMPLE, COMMON = 4000, 200_000  # texts that common shingles are counted in, and how many of these are told apart


def shingles(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct hashed runs of five words of each text; a shorter text is one run, one without words has none."""
    out = []
    for words in word_hashes([t and t.lower() for t in texts]):
        n = max(1, len(words) - SHINGLE + 1) if len(words) else 0
        runs = np.zeros(n, np.uint64)
        for i in range(min(SHINGLE, len(words))):
            runs = scramble(runs + words[i : i + n])
        out.append(np.unique(runs))
    return out


def signatures(sets: list[np.ndarray], weights: list[np.ndarray] | None = None, size: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``size`` dart heights for each set; the rows of empty sets are infinite.

    ``weights`` are positive numbers, 1 by default.
    """
    lengths = np.array([len(s) for s in sets])
    owner, element = np.repeat(np.arange(len(sets)), lengths), np.concatenate([np.zeros(0, np.uint64), *sets])
    weight = np.ones(len(element)) if weights is None else np.concatenate([np.zeros(0), *weights])
    total = np.bincount(owner, weight, len(sets))
    low, height = np.zeros(len(element)), np.ones(len(element))
    # A region is made of strips: from weight 0 to 1, 1 to 2, 2 to 4, and so on, each with darts of its own.
    strips = [(owner, element, weight, low, height)]
    while (wide := weight > (low + height)).any():
        owner, element, weight, low, height = (x[wide] for x in (owner, element, weight, low + height, np.maximum(1, low + height)))
        strips.append((owner, scramble(element + np.uint64(len(strips))), weight, low, height))
    owner, element, weight, low, height = (np.concatenate(x) for x in zip(*strips, strict=True))
    out = np.full((len(sets), size), np.inf)
    reach = size * (np.log(size) + 2) / np.maximum(total, 1e-300)
    missing = total > 0
    while missing.any():
        at = np.flatnonzero(missing[owner])
        dart, rank, n = element[at], np.zeros(len(at)), 0
        while len(at):
            n += 1
            dart = scramble(dart + np.uint64(0x9E3779B97F4A7C15))
            rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / height[at]
            near = rank <= reach[owner[at]]
            at, dart, rank = at[near], dart[near], rank[near]
            place = scramble(dart ^ np.uint64(0xD1B54A32D192ED03))
            inside = low[at] + (place & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32 * height[at] < weight[at]
            coordinate = ((place >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(out.reshape(-1), (owner[at] * size + coordinate)[inside], rank[inside])
        missing &= np.isinf(out).any(1)
        reach = reach * 2
    return out


def bands(rows: np.ndarray) -> np.ndarray:
    """A hash of each band of each signature, different for different bands."""
    parts = rows.view(np.uint64).reshape(len(rows), BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), parts.shape[:2])
    for i in range(ROWS):
        out = scramble(out + parts[:, :, i])
    return out.view(np.int64)


def bits(rows: np.ndarray) -> np.ndarray:
    """One bit for each coordinate, as whole numbers: equal coordinates have equal bits, and of all others half have."""
    return np.packbits((scramble(rows.view(np.uint64)) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def most_apart(threshold: float) -> int:
    """Bits in which two texts of that similarity differ at most, but for one pair in some ten thousand."""
    n, p = BANDS * ROWS, (1 - threshold) / 2
    return int(n * p + 4 * np.sqrt(n * p * (1 - p)))


def _apart(a: str, b: str) -> str:
    return " + ".join(f"bit_count({a}[{i}] ^ {b}[{i}])" for i in range(BANDS * ROWS // 64))


def _sketches():
    def work(texts):
        sets = shingles(texts)
        short = [np.unique((s >> np.uint64(32)).astype(np.uint32)) for s in sets]
        # Texts with equal sets have equal sums of their elements.
        same = [int(np.bitwise_xor.reduce(scramble(s ^ np.uint64(len(s)))).view(np.int64)) if len(s) else None for s in sets]
        rows = signatures(sets)
        found = [b if len(s) else [] for b, s in zip(bands(rows).tolist(), sets, strict=True)]
        return same, found, bits(rows).tolist(), [s.tobytes() for s in short]

    return work


def _compared(threshold: float):
    def work(left, right):
        similar, distance = [], []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
            common = len(np.intersect1d(a, b, assume_unique=True))
            every = len(a) + len(b) - common
            similar.append(common >= threshold * every)
            distance.append(1 - common / every)
        return [similar, distance]

    return work


def _elements():
    return lambda sets: [[np.frombuffer(s, np.int32) for s in sets]]


def rarest(sets: list[np.ndarray], common: np.ndarray, counts: np.ndarray, threshold: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The first shingles of each set, from rare to common, and for each the size of the largest set that may meet this one there.

    ``common`` are sorted shingles with their ``counts``; all others are rare.
    The first shingle that two similar sets share has all their common ones
    behind it.  So it cannot stand late in either, and the later it stands, the smaller the other set must be.
    """
    first, most = [], []
    for s in sets:
        at = np.minimum(np.searchsorted(common, s), max(0, len(common) - 1))
        often = np.where(common[at] == s, counts[at], 0) if len(common) else np.zeros(len(s), np.int64)
        ranked = s[np.lexsort((s, often))]
        first.append(ranked[: len(s) - int(np.ceil(threshold * len(s) - 1e-6)) + 1])
        behind = len(s) - np.arange(len(first[-1]))
        most.append(np.floor(behind * (1 + threshold) / threshold - len(s) + 1e-6).astype(np.int64))
    return first, most


def _rarest(common: np.ndarray, counts: np.ndarray, threshold: float):
    def work(sets):
        sets = [np.frombuffer(s, np.int32) for s in sets]
        return [*rarest(sets, common, counts, threshold), [len(s) for s in sets]]

    return work


class _Links:
    """Compares pairs of texts, and keeps the groups that the similar ones make."""

    def __init__(self, sets: DataFrame, folder: str, threshold: float):
        self.folder, self.threshold = folder, threshold
        # The sets are the bulk of the data at any size: they meet the pairs in a shuffle, once they are known to be needed.
        self.sets, self.bits = sets.select("id", "shingles").hint("merge"), sets.select("id", "bits")
        self.links, self.compared, self.grouped = [], 0, 0

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Compare the texts ``a`` and ``b`` of distinct pairs: ``similar``, and their Jaccard ``distance``."""
        spark, path, self.compared, threshold = pairs.sparkSession, f"{self.folder}/pairs{self.compared}", self.compared + 1, self.threshold
        pairs = pairs.join(self.bits.toDF("a", "x"), "a").join(self.bits.toDF("b", "y"), "b")
        pairs.select("a", "b", F.expr(_apart("x", "y")).alias("apart")).write.parquet(f"{path}-apart")
        pairs = spark.read.parquet(f"{path}-apart")
        # Bits alone tell most unlike texts apart.
        unlike = pairs.where(F.col("apart") > most_apart(threshold)).select("a", "b", F.lit(False).alias("similar"), (F.col("apart") * 2 / (BANDS * ROWS)).alias("distance"))
        pairs = pairs.where(F.col("apart") <= most_apart(threshold)).select("a", "b")
        pairs = pairs.join(self.sets.toDF("a", "left"), "a").join(self.sets.toDF("b", "right"), "b")
        pairs = add_columns(pairs, lambda: _compared(threshold), ["left", "right"], "similar boolean, distance double", ["a", "b"])
        pairs.union(unlike).write.parquet(path)
        delete_own_folder(spark, f"{path}-apart")
        pairs = pairs.sparkSession.read.parquet(path)
        self.links.append(pairs.where("similar").select("a", "b"))
        return pairs

    def groups(self) -> DataFrame:
        """``id`` and ``class``, the smallest id of its group, of each linked text."""
        links = self.links[0]
        for more in self.links[1:]:
            links = links.union(more)
        path, self.grouped = f"{self.folder}/groups{self.grouped}", self.grouped + 1
        found = components(links, path).toDF("id", "class")
        self.links = [found.toDF("a", "b")]
        return found


def _undecided(lists: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """The rows of ``lists`` whose list, named by the column ``by``, holds texts of several groups, with their ``class``."""
    lists = lists.drop("class").join(groups, "id", "left").withColumn("class", F.coalesce("class", "id"))
    several = lists.groupBy(by).agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select(by)
    return lists.join(several, by)


def _common_first(texts: DataFrame, folder: str, threshold: float) -> DataFrame:
    """Lists of texts that share one of their rarest shingles: ``list``, ``id``, ``class``, ``bits``, ``size``, ``most``.

    ``texts`` has ``id``, ``class``, ``bits``, ``shingles``.  ``most`` is the size of the
    largest text that may be similar if this shingle is the first one shared.
    Texts for which all others of a list are too large are left out of it, as
    are lists of one group.  Of lists with the same texts there is the one whose shingle comes first.
    """
    spark, n = texts.sparkSession, texts.select("id").count()
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(1, n))
    counts = add_columns(sample, _elements, ["shingles"], "elements array<int>", []).select(F.explode("elements").alias("element"))
    counts = counts.groupBy("element").count().where("count > 1").orderBy(F.desc("count"), "element").limit(COMMON).toArrow()
    common, count = (counts.column(c).to_numpy() for c in ("element", "count"))
    order = np.argsort(common)
    common, count = common[order], count[order]
    first = add_columns(texts, lambda: _rarest(common, count, threshold), ["shingles"], "list array<int>, most array<int>, size int", ["id", "class", "bits"])
    first.select("id", "class", "bits", "size", F.inline(F.arrays_zip("list", "most"))).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    # The smaller text of a pair can meet texts of its own size.
    least = first.where("most >= size").groupBy("list").agg(F.min("size").alias("least"))
    first = first.join(least, "list").where("most >= least").drop("least")
    lists = first.groupBy("list").agg(
        F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"), F.sum("most").alias("most"),
        F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("texts"),
    )
    lists = lists.where("low < high").groupBy("n", "texts").agg(F.max_by("list", "most").alias("list")).select("list")
    return first.join(lists, "list")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Group texts whose sets of five-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns ``key`` and ``class_id``, the smallest key of the document's group,
    which chains of similar pairs hold together.  White space and case do not
    count.  Null texts and texts without words are alone in their groups.  Keys
    are 64-bit numbers; rows with a null key are left out, as nothing can refer to them.

    Texts with equal shingles go on as one.  In each bucket of a band all texts
    are compared with one of them, then with the text nearest to it, as the
    original is to each of its copies.  This joins most groups with a few
    comparisons for each text.  Where a bucket still holds several groups, as
    with texts that have a common passage, any two of its texts may be similar:
    they are compared if they have no group in common yet, and share one of their
    rarest shingles so early that enough others can follow.
    No pair that met in a bucket is given up without a comparison or this proof;
    pairs whose signatures differ far too much are not compared by shingles.
    """
    spark, folder = df.sparkSession, fresh_folder(df.sparkSession, "near-duplicates")
    texts = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    add_columns(texts, _sketches, ["text"], "same bigint, bands array<bigint>, bits array<bigint>, shingles binary", ["id"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    first = texts.where("same is not null").groupBy("same").agg(F.min(F.struct("id", "bands")).alias("text"))
    members = first.select("text.id", F.explode("text.bands").alias("bucket"))
    first = first.select("same", F.col("text.id").alias("first"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members.join(crowded, "bucket").withColumn("distance", F.lit(0.0)).write.parquet(f"{folder}/left0")
    ids = spark.read.parquet(f"{folder}/left0").select("id").distinct()
    texts.select("id", "bits", "shingles").join(F.broadcast(ids) if ids.count() <= FEW else ids.hint("merge"), "id", "left_semi").dropDuplicates(["id"]).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    links = _Links(sets, folder, threshold)
    for step in range(2):
        left = spark.read.parquet(f"{folder}/left{step}")
        # Buckets of even and odd numbers choose by two orders, so that a group rarely hangs on one text.
        order = F.xxhash64("id", F.pmod("bucket", F.lit(2)), F.lit(step))
        centre = left.groupBy("bucket").agg(F.min(F.struct("distance", order.alias("o"), "id")).getField("id").alias("centre"))
        rest = left.drop("distance").join(centre, "bucket").where("id != centre")
        rest = rest.select("bucket", "id", F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b"))
        rest = rest.join(links.compare(rest.select("a", "b").distinct()), ["a", "b"])
        mixed = rest.groupBy("bucket").agg(F.min("similar").alias("all")).where("not all").select("bucket")
        rest.join(mixed, "bucket").select("bucket", "id", "distance").write.parquet(f"{folder}/left{step + 1}")
    groups = links.groups()
    left = _undecided(spark.read.parquet(f"{folder}/left2"), groups, "bucket").select("id", "class").distinct()
    left.write.parquet(f"{folder}/undecided")
    left = spark.read.parquet(f"{folder}/undecided").join(sets, "id")
    _common_first(left, folder, threshold).write.parquet(f"{folder}/lists0")
    step = 0
    while (lists := spark.read.parquet(f"{folder}/lists{step}")).take(1):
        # Some texts of each list, or all of a short one, meet all others and leave.
        sizes = lists.groupBy("list").agg(F.count("*").alias("n"))
        chosen = F.pmod(F.xxhash64("id", F.lit(step)), F.lit(1_000_000)) < F.lit(1_000_000 * CENTRES * MORE**step) / F.col("n")
        lists.join(sizes, "list").withColumn("centre", chosen).drop("n").write.parquet(f"{folder}/chosen{step}")
        lists = spark.read.parquet(f"{folder}/chosen{step}")
        a, b = lists.where("centre").alias("a"), lists.alias("b")
        near = F.expr("a.size <= b.most and b.size <= a.most and (a.id < b.id or not b.centre)")
        alike = F.expr(_apart("a.bits", "b.bits")) <= most_apart(threshold)
        pairs = a.join(b, F.expr("a.list = b.list and a.class != b.class") & near & alike)
        pairs = links.compare(pairs.select(F.expr("greatest(a.id, b.id) a"), F.expr("least(a.id, b.id) b")).distinct())
        step, lists = step + 1, lists.where("not centre").drop("centre")
        groups = links.groups() if pairs.where("similar").take(1) else groups
        _undecided(lists, groups, "list").write.parquet(f"{folder}/lists{step}")
    classes = first.join(groups.toDF("first", "class"), "first", "left").select("same", F.coalesce("class", "first").alias("class"))
    found = texts.select("id", "same").join(classes, "same", "left").select(F.col("id").alias(key), F.coalesce("class", "id").alias("class_id"))
    result = fresh_folder(spark, "near-duplicate-classes")
    found.write.parquet(result)
    delete_own_folder(spark, folder)
    return spark.read.parquet(result)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, folder, "documents"))
