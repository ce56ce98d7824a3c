"""Quality classifier as a sparse rule ensemble over text statistics.

A forest of shallow trees is fitted to a bounded sample of labelled texts. Every path from
a root becomes a conjunctive rule such as ``symbols > 0.1 and capitals <= 0.4``; a lasso
logistic regression gives most rules weight 0, and the rest are compiled into one Spark
column expression. Scoring is then arithmetic on the statistics, without any model object,
and the rules with their weights can be read.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.quality_rules import measures
from sharecast.operators.explain import node_table
from sharecast.sources.tables import checkpoint, read_table

# Statistic -> SQL over the measures ``_m`` of a text; 0 where it has none of what it divides by.
STATISTICS = {
    "words": "cast(_m.n_words as double)",
    "word_length": "coalesce(try_divide(_m.word_chars, _m.n_words), 0)",
    "symbols": "coalesce(try_divide(_m.n_symbols, _m.n_words), 0)",
    "repeated_lines": "coalesce(try_divide(_m.n_dup_lines, _m.n_lines), 0)",
    "repeated_windows": "coalesce(try_divide(_m.n_repeat_words, _m.n_words), 0)",
    "line_words": "coalesce(try_divide(_m.n_words, _m.n_lines), 0)",
    "capitals": "coalesce(try_divide(_m.n_upper, _m.n_letters), 0)",
    "letters": "coalesce(try_divide(_m.n_letters, _m.word_chars), 0)",
}


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctive rules; ``rules`` holds (SQL condition, weight), largest first."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """Probability of label 1 as an expression over the struct ``_stats``."""
        z = F.lit(self.intercept)
        for condition, weight in self.rules:
            z = z + F.when(F.expr(condition), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-z))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``_stats`` of STATISTICS; all 0 for null and empty texts."""
    stats = F.struct(*[F.expr(sql).alias(name) for name, sql in STATISTICS.items()])
    return (docs.withColumn("_m", measures(F.col(text))).withColumn("_stats", stats).drop("_m"))


def tree_rules(spark: SparkSession, forest, names) -> list[str]:
    """Every distinct path of the forest, from a root to any node below it, as SQL.

    The node table's size follows from the number of trees and their depth."""
    nodes = {(r["tree"], r["id"]): r for r in node_table(spark, forest)[0].collect()}
    found: dict[str, None] = {}

    def walk(tree: int, node: int, path: tuple[str, ...]) -> None:
        if path:
            found[" and ".join(sorted(set(path)))] = None
        at = nodes[tree, node]
        if at["feature"] >= 0:
            name, cut = f"_stats.{names[at['feature']]}", f"{at['threshold']!r}D"
            walk(tree, at["left"], (*path, f"{name} <= {cut}"))
            walk(tree, at["right"], (*path, f"{name} > {cut}"))

    for tree in sorted({t for t, _ in nodes}):
        walk(tree, 0, ())
    return list(found)


def fit_rules(labelled: DataFrame, label: str = "label", trees: int = 20, depth: int = 3,
              penalty: float = 0.002, seed: int = 7) -> RuleModel:
    """Fit a RuleModel to rows of ``_stats`` and a 0/1 label.

    With one label only, or no rows, there is nothing to tell apart: the model has no rules
    and scores every text with the smoothed share of label 1."""
    spark, names = labelled.sparkSession, list(STATISTICS)
    rows = checkpoint(labelled.select(F.col(label).cast("double").alias("label"), "_stats"))
    n, ones = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    share = (ones + 1) / (n + 2)
    if ones in (0, n):
        return RuleModel(math.log(share / (1 - share)), ())
    train = VectorAssembler(inputCols=names, outputCol="features").transform(
        rows.select("label", "_stats.*"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    featureSubsetStrategy="onethird").fit(train)
    conditions = tree_rules(spark, forest, names)
    hits = rows.select("label", *[F.expr(c).cast("double").alias(f"r{i}")
                                  for i, c in enumerate(conditions)])
    hits = VectorAssembler(inputCols=hits.columns[1:], outputCol="features").transform(hits)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100,
                               standardization=False).fit(hits.select("label", "features"))
    weights = sorted(((c, float(w)) for c, w in zip(conditions, lasso.coefficients) if w),
                     key=lambda x: (-abs(x[1]), x[0]))
    return RuleModel(float(lasso.intercept), tuple(weights))


def learn_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> RuleModel:
    """Fit the model to the texts of ``docs`` that ``labels`` (doc_id, quality) mark 0 or 1.

    Of more than ``max_rows`` labelled ids, those with the smallest hashes are used, so the
    sample does not depend on order or partitioning. An id labelled twice counts once."""
    chosen = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("label"))
              .join(docs.select("doc_id").distinct(), "doc_id", "semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(with_statistics(texts))


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text",
                  name: str = "score") -> DataFrame:
    """Add the score, 0 to 1, as column ``name`` (replacing one of that name) to every row.

    Null and empty texts are scored from statistics of 0."""
    return with_statistics(docs, text).withColumn(name, model.score()).drop("_stats")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is never learned from, to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_quality(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
