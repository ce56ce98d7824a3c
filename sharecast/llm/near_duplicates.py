"""Near-duplicate documents by weighted MinHash over five-word shingles.

A text is a multiset of shingles, so one that repeats a passage ten times is not taken for
one that has it once. BagMinHash signatures estimate the similarity of such multisets:
every shingle and weight level drives a Poisson process that drops points on the
signature's registers, and each register keeps its earliest. Texts that agree on a band of
registers are compared exactly, and links of at least the wanted similarity form classes.

A band's bucket may hold thousands of texts, which are never all compared with each other.
One of them, the centre, is compared with the rest. Texts that are similar to it are one
class. Any other similar pair in the bucket must have shingles in common beyond those of the
centre, so the bucket is split by such shingles, taking the rarest ones of each text, and the
parts are treated alike until all hold only a few texts, which are compared in one go. This
finds every link in a bucket with about as many comparisons as it has texts.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from sharecast.sources.tables import bounded_broadcast, checkpoint, read_table

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 6
REGISTERS = BANDS * BAND_ROWS
TEXTS_AT_ONCE = 1000
FEW = 256  # texts of a bucket that may be compared with each other
SLACK = 1e-6  # for rounding, where whole numbers are compared with products


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingle hashes of each text and how often each occurs.

    Texts of one to four words have one shingle; those without a word have none."""
    words: list[str] = []
    ends = []
    for text in texts:
        own = (text or "").split()
        if own:
            words += own + [""] * (SHINGLE_WORDS - len(own))
        ends.append(len(words))
    codes = pd.util.hash_array(np.array(words, dtype=object)) if words else np.zeros(0, "uint64")
    joined = np.zeros(max(0, len(codes) - SHINGLE_WORDS + 1), dtype="uint64")
    for i in range(SHINGLE_WORDS):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(joined)]
    joined = mixed(joined)
    starts = [0, *ends[:-1]]
    return [np.unique(joined[a:max(a, b - SHINGLE_WORDS + 1)], return_counts=True)
            for a, b in zip(starts, ends)]


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int = REGISTERS) -> np.ndarray:
    """BagMinHash signatures, one row of 64-bit integers per bag; 0 throughout for empty bags.

    Level 0 of an element covers weight 1, level k the weights from 2^(k-1) + 1 to 2^k. A
    level's process has a rate in proportion to the weights it covers and gives each point
    one of them; the point counts if the element weighs as much. So two bags share a
    register with a probability equal to the sum of their minimum weights over that of
    their maximum weights. Processes run side by side, each until it is later than all
    registers of its bag."""
    first = np.full((len(bags), registers), np.inf)
    bag = np.repeat(np.arange(len(bags)), [len(k) for k, _ in bags])
    keys = np.concatenate([k for k, _ in bags] + [np.zeros(0, "uint64")])
    weight = np.concatenate([c for _, c in bags] + [np.zeros(0, int)])
    parts = []
    level = 0
    while len(keys):
        low = 1 << level - 1 if level else 0
        parts.append((bag, mixed(keys + np.uint64(level)), weight, np.full(len(keys), low)))
        more = weight > max(1, 2 * low)
        bag, keys, weight, level = bag[more], keys[more], weight[more], level + 1
    if parts:
        bag, seed, weight, low = map(np.concatenate, zip(*parts))
        width = np.maximum(low, 1)
        time = np.zeros(len(bag))
    while len(bag):
        seed = mixed(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p(-((seed >> np.uint64(11)) * 2.0 ** -53)) / (registers * width)
        place = mixed(seed ^ np.uint64(0xD1B54A32D192ED03))
        counts = low + 1 + ((place >> np.uint64(32)) % width.astype("uint64")).astype(int) <= weight
        at = bag * registers + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(int)
        np.minimum.at(first.reshape(-1), at[counts], time[counts])
        open_bags = np.unique(bag)
        latest = np.zeros(len(bags))
        latest[open_bags] = first[open_bags].max(axis=1)
        on = time < latest[bag]
        bag, seed, weight, low, width, time = (x[on] for x in (bag, seed, weight, low, width, time))
    return np.where(np.isinf(first), 0, first).view("int64")


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags: 1 if equal, 0 if either is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


@pandas_udf(StructType([StructField("keys", ArrayType(LongType())), StructField("size", LongType())]))
def band_keys(texts: pd.Series) -> pd.DataFrame:
    """One key per band of a text's signature, none for texts without a word, and its number of shingles."""
    keys_of, sizes = [], []
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        bags = shingles(texts[at:at + TEXTS_AT_ONCE].tolist())
        rows = signatures(bags).view("uint64").reshape(len(bags), BANDS, BAND_ROWS)
        keys = np.zeros((len(bags), BANDS), "uint64") + np.arange(BANDS, dtype="uint64")
        for i in range(BAND_ROWS):
            keys = mixed(keys * np.uint64(31) + rows[:, :, i])
        keys_of += [k if len(b[0]) else [] for k, b in zip(keys.view("int64"), bags)]
        sizes += [b[1].sum() for b in bags]
    return pd.DataFrame({"keys": keys_of, "size": sizes})


def compare_with_centre(a: str, b: str, least: int, split: bool, min_similarity: float) -> tuple:
    """How text ``a`` lies to the centre ``b`` of a bucket whose smallest text has ``least`` shingles.

    linked: whether they are similar. inner: whether a similar partner of ``a`` may have nothing
    in common with it beyond the centre; such partners are smaller than the centre. missing: how
    many shingles any other partner must share beyond the centre. outside: the shingles that
    ``a`` has more often than the centre, and how much more often; left out unless ``split``."""
    (keys, n), (others, m) = shingles([a, b])
    _, i, j = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
    common = np.minimum(n[i], m[j])
    shared, size, centre = common.sum(), n.sum(), m.sum()
    linked = bool(shared / max(1, size + centre - shared) >= min_similarity)
    if not split:
        return linked, False, 0.0, []
    part = min_similarity / (1 + min_similarity)
    inner = bool(size < centre or not linked and shared >= part * (size + least) - SLACK)
    n[i] -= common
    outside = [(int(k), int(w)) for k, w in zip(keys[n > 0].view("int64"), n[n > 0])]
    return linked, inner, 0.0 if linked else float(part * (size + centre) - shared), outside


def compared(min_similarity: float):
    @pandas_udf("linked boolean, inner boolean, missing double, outside array<struct<shingle: long, weight: long>>")
    def compare(a: pd.Series, b: pd.Series, least: pd.Series, split: pd.Series) -> pd.DataFrame:
        rows = [compare_with_centre(*row, min_similarity) for row in zip(a, b, least, split)]
        return pd.DataFrame(rows, columns=["linked", "inner", "missing", "outside"])
    return compare


def links_among(min_similarity: float):
    @pandas_udf("array<struct<a: int, b: int>>")
    def link(buckets: pd.Series) -> pd.Series:
        """Places of similar texts in each list, as many pairs as it takes to connect them."""
        found = []
        for texts in buckets:
            bags, part, links = shingles(list(texts)), list(range(len(texts))), []
            for i, j in combinations(range(len(bags)), 2):
                if part[i] != part[j] and similarity(bags[i], bags[j]) >= min_similarity:
                    links.append((i, j))
                    part = [part[i] if p == part[j] else p for p in part]
            found.append(links)
        return pd.Series(found, dtype="object")
    return link


def components(links: DataFrame) -> DataFrame:
    """node and the smallest node it is linked to, directly or through others.

    Every round each node takes its label's own label and then the smallest around it, so
    long chains shrink quickly. Labels only fall: when none differs any more, all are final."""
    a, b = F.col("a"), F.col("b")
    both = checkpoint(links.select(F.explode(F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")),
                                                     F.struct(a, a.alias("b")), F.struct(b.alias("a"), b))))
                      .select("col.*").distinct())
    labels, before = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")), None
    while True:
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        jumped = labels.join(ahead, "label").select(F.col("node").alias("b"), "next")
        labels = checkpoint(both.join(jumped, "b").groupBy(F.col("a").alias("node"))
                            .agg(F.min("next").alias("label")))
        total = labels.agg(F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total


def rows_of(rows: DataFrame, ids: DataFrame, max_broadcast: int = 1_000_000) -> DataFrame:
    """The ``rows`` with one of the ``ids`` (column id).

    Others are dropped where they are read, not shuffled, as long as there are at most
    ``max_broadcast`` ids to look for."""
    return rows.join(bounded_broadcast(ids.select("id").distinct(), max_broadcast), "id", "semi")


def with_both(pairs: DataFrame, rows: DataFrame, value: str) -> DataFrame:
    """``pairs`` of ids a and b with the ``value`` that ``rows`` have for each."""
    for side in ("a", "b"):
        found = rows_of(rows, pairs.select(F.col(side).alias("id")))
        pairs = pairs.join(found.select(F.col("id").alias(side), F.col(value).alias(f"{value}_{side}")), side)
    return pairs


def split_buckets(met: DataFrame, texts: DataFrame, min_similarity: float, few: int = FEW) -> tuple[DataFrame, DataFrame]:
    """Compare the texts of each bucket with its centre: pairs linked, and the buckets left to do.

    Buckets of at most ``few`` texts are finished at once.

    ``met`` has a row per bucket (key) and text (own), with the text's class so far (label), its
    number of shingles (size) and of companions in its first buckets (hub). The text with most
    companions is the centre, since it is likely to be similar to most others. Buckets with the
    same texts count once, and those of a single class are done."""
    marks = [F.bit_xor(F.xxhash64(F.lit(i), "own")).alias(f"mark{i}") for i in (0, 1)]
    buckets = (met.groupBy("key").agg(F.max(F.struct("hub", "own")).alias("centre"), F.min("size").alias("least"),
                                      F.count(F.lit(1)).alias("n"), F.min("label").alias("first"),
                                      F.max("label").alias("last"), *marks)
               .where("first < last").dropDuplicates(["mark0", "mark1"]).select("key", "least", "n", F.col("centre.own").alias("b")))
    placed = checkpoint(met.join(buckets, "key").withColumnRenamed("own", "a"))
    small = placed.where(F.col("n") <= few).select("key", F.col("a").alias("id"))
    lists = (small.join(rows_of(texts, small), "id").groupBy("key")
             .agg(F.collect_list(F.struct("id", "text")).alias("in")))
    pair = F.explode(links_among(min_similarity)("in.text")).alias("pair")
    among = lists.select("in.id", pair).select(F.expr("id[pair.a]").alias("a"), F.expr("id[pair.b]").alias("b"))
    placed = placed.where((F.col("n") > few) & (F.col("a") != F.col("b")))
    pairs = placed.groupBy("a", "b").agg(F.min("least").alias("least"), (F.max("n") > 2).alias("split"))
    result = compared(min_similarity)("text_a", "text_b", "least", "split")
    done = checkpoint(with_both(checkpoint(pairs), texts, "text").select("a", "b", result.alias("r")).select("a", "b", "r.*"))

    outside = done.select("a", "b", "linked", "missing", F.explode("outside").alias("o")).select("*", "o.*").drop("o")
    common = (outside.groupBy("b", "shingle").agg(F.count(F.lit(1)).alias("n"), F.min("linked").alias("settled"))
              .where("n > 1 and not settled").drop("settled"))
    # The rarest shingles come first. Once fewer are left than must be shared, the rest can't hold the first common one.
    commoner = Window.partitionBy("a", "b").orderBy(F.desc("n"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    kept = (outside.join(common, ["b", "shingle"]).withColumn("left", F.sum("weight").over(commoner))
            .where(F.col("linked") | (F.col("left") >= F.col("missing") - SLACK)))
    parts = kept.select(F.xxhash64("b", "shingle").alias("key"), "a")
    inner = placed.join(done.where("inner").select("a", "b"), ["a", "b"]).select(F.xxhash64("key", "b").alias("key"), "a")
    known = placed.select("a", "label", "size", "hub").distinct()
    rest = parts.unionByName(inner).distinct().join(known, "a").withColumnRenamed("a", "own")
    return checkpoint(done.where("linked").select("a", "b").unionByName(among)), checkpoint(rest)


def near_duplicate_classes(docs: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id",
                           text: str = "text") -> DataFrame:
    """``id_col`` and ``class_id``, the smallest id in its class of near duplicates.

    One row per input row. Equal texts are one class whatever their length, null counting
    as empty; other texts belong together if linked through pairs of at least
    ``min_similarity``. Only one text of each set of copies is compared. Ids of any type that
    can be ordered will do. They should be unique: texts that share an id are compared as one
    document. A text whose only id is null is compared with none and has a null class."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marked = checkpoint(rows.select("id", F.xxhash64("text").alias("h1"),
                                    F.xxhash64(F.lit(1), "text").alias("h2"), band_keys("text").alias("bands"))
                        .select("id", "h1", "h2", "bands.*"))
    copies = marked.groupBy("h1", "h2").agg(F.min("id").alias("own"))

    banded = (marked.join(copies.select(F.col("own").alias("id")), "id", "semi")
              .select(F.col("id").alias("own"), "size", F.explode("keys").alias("key")))
    shared = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = checkpoint(banded.join(shared, "key").select(
        "key", "own", "size", F.sum("n").over(Window.partitionBy("own")).alias("hub"), F.col("own").alias("label")))
    found = []
    while not met.isEmpty():
        # most links join a text to a centre, and settle most buckets before any is compared in full
        links, met = split_buckets(met, rows, min_similarity, few=FEW if found else 0)
        found.append(links)
        if len(found) == 1:
            joined = components(links).select(F.col("node").alias("own"), F.col("label").alias("to"))
            met = checkpoint(met.join(joined, "own", "left").withColumn("label", F.coalesce("to", "label")).drop("to"))
    if found:
        labels = components(reduce(DataFrame.unionByName, found)).withColumnRenamed("node", "own")
        copies = copies.join(labels, "own", "left").withColumn("own", F.coalesce("label", "own"))
    classes = copies.select("h1", "h2", F.col("own").alias("class_id"))
    return marked.join(classes, ["h1", "h2"]).select(F.col("id").alias(id_col), "class_id")


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every document the id of its class of near duplicates."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
