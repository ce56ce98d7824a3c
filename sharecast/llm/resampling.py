"""Draw the documents that look most like a target collection.

Every text is a bag of hashed word and word-pair features. A feature's gain says how much
more often the target uses it than the corpus does, and a document weighs the mean gain of
its features. Adding Gumbel noise to the weights and keeping the highest sums draws
documents without replacement, each with a chance that grows with its weight.

Words are split, numbered and paired with Arrow kernels on whole batches; only distinct
words and pairs are hashed.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sharecast.sources.tables import checkpoint, read_table

BUCKETS = 10_000
# Everything but digits, lower-case a to z and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BYTES_AT_ONCE = 1 << 24


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every word and every pair of neighbouring words: the row of its text and its bucket;
    and the number of words of each text. Null texts have none."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words = pc.list_flatten(parts)
    real = pc.not_equal(words, "")
    row = pc.list_parent_indices(parts).filter(real).to_numpy()
    coded = words.filter(real).dictionary_encode()
    index = coded.indices.to_numpy().astype("int64")
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    word_crc = np.fromiter(map(crc32, names), "int64", len(names))

    paired = row[1:] == row[:-1]
    pairs = pa.array(index[:-1][paired] * len(names) + index[1:][paired]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(1, len(names)))
    seconds = map([b" " + name for name in names].__getitem__, second.tolist())
    pair_crc = np.fromiter(map(crc32, seconds, word_crc[first].tolist()), "int64", len(first))

    rows = np.concatenate([row, row[1:][paired]])
    buckets = np.concatenate([word_crc[index], pair_crc[pairs.indices.to_numpy()]]) % BUCKETS
    return rows, buckets, np.bincount(row, minlength=len(texts))


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about BYTES_AT_ONCE of text each; texts stay whole."""
    size = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(size, dtype="int64") // BYTES_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(size)]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def feature_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, "int64")
        for batch in batches:
            for piece in pieces(batch):
                n += np.bincount(hashed_features(piece["text"])[1], minlength=BUCKETS)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], ["bucket", "n"])

    found = (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(BUCKETS, "int64")
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down.

    One is added to every count, so buckets that either side lacks have a gain too."""
    ratio = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype("int64")


def importance_weights(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, n_words, n_features and weight: the mean gain of a text's features, rounded
    down, and 0 for a text without a word."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                rows, buckets, n_words = hashed_features(piece["text"])
                n = np.bincount(rows, minlength=len(piece))
                order = np.argsort(rows, kind="stable")
                total = np.zeros(len(piece), "int64")
                if len(rows):
                    starts = np.concatenate([[0], np.cumsum(n[n > 0])[:-1]])
                    total[n > 0] = np.add.reduceat(gains[buckets[order]], starts)
                yield pa.RecordBatch.from_arrays(
                    [piece["id"], *map(pa.array, (n_words, n, total // np.maximum(n, 1)))],
                    [id_col, "n_words", "n_features", "weight"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType),
                         *[StructField(c, LongType()) for c in ("n_words", "n_features", "weight")]])
    return chosen.mapInArrow(weigh, schema)


def gumbel_noise(seed: int, id_col: str = "doc_id"):
    """1000 times a standard Gumbel value, rounded down, fixed by the seed and a row's id."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``id_col``, n_features, weight, score and rank among those drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn,
    rounded down: those with the highest scores, and the smaller id among equals. Others have
    no rank. Null and empty texts weigh 0 and are never drawn; without any target text all
    features of the corpus count against a document. A null id is scored like an empty one,
    and rows that share an id share its noise but are drawn one by one. Other columns are left out.

    Ranks need no global sort: scores are whole numbers within some tens of thousands, so the
    number of documents per score, summed on the driver, tells where each score's ranks begin."""
    gains = bucket_gains(feature_counts(docs, text), feature_counts(target, text))
    scored = checkpoint(importance_weights(docs, gains, id_col, text)
                        .withColumn("score", F.col("weight") + gumbel_noise(seed, id_col))
                        .withColumn("_long", F.col("n_words") >= min_words))
    sizes = scored.where("_long").groupBy("score").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("score")).toArrow()
    ends = np.cumsum(sizes["n"].to_numpy().astype("int64"))
    drawn = int(ends[-1]) * percent // 100 if len(ends) else 0
    before = zip(sizes["score"].to_pylist(), (ends - sizes["n"].to_numpy()).tolist())
    offsets = docs.sparkSession.createDataFrame([(True, s, b) for s, b in before if b < drawn],
                                                "_long boolean, score long, _before long")
    within = Window.partitionBy("_long", "score").orderBy(F.col(id_col), "n_features")
    place = F.col("_before") + F.row_number().over(within)
    return (scored.join(F.broadcast(offsets), ["_long", "score"], "left")
            .withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .select(id_col, "n_features", "weight", "score", "rank", "n_words"))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, favouring those that read like the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
