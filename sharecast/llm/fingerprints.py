"""128-bit SimHash fingerprints of texts, and the search for near ones.

Every pair of neighbouring words votes with its hash on each bit, so texts that share most
pairs agree on most bits. All votes of a text are counted in ordinary sums: one long holds
the counters of two bits, 32 bits wide each. To find all fingerprints within a Hamming
radius, they are cut into more blocks than the radius: near ones then agree on some set of
whole blocks, and each such set is one table to look up.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
PAIR = (1 << 32) | 1


def fingerprint_texts(docs: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``high`` and ``low``, the halves of the text's fingerprint.

    One row per distinct combination of ``keep``, which should name each text. Words are
    runs of anything but ASCII white space; the first pairs with nothing. Null texts and
    texts without a word have fingerprint 0. A text's votes are summed where it is read, so
    only one row per text is shuffled."""
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "[\\t-\\r ]+"), lambda w: w != "")
    pairs = F.transform("_words", lambda w, i: F.xxhash64(F.get("_words", i - 1), w))
    terms = (docs.select(*keep, words.alias("_words"))
             .select(*keep, F.explode_outer(pairs).alias("_high"))
             .withColumn("_low", F.when(F.col("_high").isNotNull(), F.xxhash64("_high"))))
    votes = {f"_{half}{i}": F.sum(F.shiftrightunsigned(f"_{half}", i).bitwiseAND(F.lit(PAIR)))
             for half in ("high", "low") for i in range(32)}
    summed = terms.groupBy(*keep).agg(F.count("_high").alias("_n"), *[v.alias(k) for k, v in votes.items()])
    return summed.select(*keep, _decided("high").alias("high"), _decided("low").alias("low"))


def _decided(half: str) -> Column:
    """The 64 bits that more than half of the votes set."""
    bits = F.lit(0).cast("long")
    for i in range(32):
        votes = F.col(f"_{half}{i}")
        for bit, count in ((i, votes.bitwiseAND(F.lit((1 << 32) - 1))),
                           (i + 32, F.shiftrightunsigned(votes, 32))):
            one = F.shiftleft(F.lit(1).cast("long"), bit)
            bits = bits.bitwiseOR(F.when(2 * count > F.col("_n"), one).otherwise(F.lit(0).cast("long")))
    return bits


def distance(high_a, low_a, high_b, low_b) -> Column:
    """Number of bits in which two fingerprints differ."""
    return (F.bit_count(F.col(high_a).bitwiseXOR(F.col(high_b)))
            + F.bit_count(F.col(low_a).bitwiseXOR(F.col(low_b))))


def likeness(high_a, low_a, high_b, low_b) -> Column:
    """Share of bits in which two fingerprints agree: 1 for equal texts, near 0.5 for unrelated ones."""
    return 1 - distance(high_a, low_a, high_b, low_b) / F.lit(float(BITS))


def fingerprint_text(high: str = "high", low: str = "low") -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in (high, low)]))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3,
                  blocks: int = 8) -> DataFrame:
    """All pairs of a query's and another fingerprint that differ in at most ``radius`` bits.

    Both inputs have ``high`` and ``low``; rows with equal fingerprints count as one, so a
    text copied many times costs as much as a single one. Columns: query_high, query_low,
    high, low, distance. ``blocks`` must divide 128, exceed ``radius``, and be at least 2:
    more blocks make more, but more selective tables."""
    width = BITS // blocks
    chosen = list(combinations(range(blocks), blocks - radius))

    def tables(rows: DataFrame) -> DataFrame:
        def block(i: int) -> Column:
            half, at = ("high", i * width) if i * width < 64 else ("low", i * width - 64)
            return F.shiftrightunsigned(half, at).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1))

        keys = F.array(*[F.xxhash64(F.lit(n), *map(block, held)) for n, held in enumerate(chosen)])
        return rows.select("high", "low").distinct().select("high", "low", F.explode(keys).alias("key"))

    asked = tables(queries).withColumnsRenamed({"high": "query_high", "low": "query_low"})
    far = distance("query_high", "query_low", "high", "low")
    return (asked.join(tables(fingerprints), "key").withColumn("distance", far)
            .where((F.col("distance") <= radius) & (F.col("distance") > 0)).drop("key").distinct())
