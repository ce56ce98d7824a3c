"""Regressors for the share: exact least squares, boosted trees and a random forest.

Least squares is solved from normal equations accumulated by Spark: MLlib's
summarizer (means, variances) and correlation matrix of the inputs and label.
Only (p+1) x (p+1) numbers reach the driver, where a pseudo-inverse on
standardised columns gives the minimum-norm solution. Its fitted values are
the projection of the label onto the inputs' span, which is unique even when
inputs are collinear or constant, and unchanged by affine rescaling of an input.

The tree ensembles are MLlib estimators over an assembled feature vector.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, RandomForestRegressionModel,
                                   RandomForestRegressor)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharecast.operators.evaluation import early_stop
from sharecast.sources.tables import scratch_path

# Model names and their tie order in selection.
MODEL_ORDER = ("boosted_trees", "random_forest", "linear")

# Default hyper-parameters of the two ensembles. Boosting also keeps at least 20
# rows per leaf.
BOOSTED_PARAMS = dict(maxIter=200, stepSize=0.1, maxDepth=6, seed=42, minInstancesPerNode=20,
                      maxBins=255)
LEAST_SQUARES_RCOND = 1e-10  # singular values below this part of the largest count as 0
MIN_SPLIT_ROWS = 5  # a forest node with fewer rows is not split
FOREST_PARAMS = dict(numTrees=100, maxDepth=8, minInstancesPerNode=2, seed=42,
                     featureSubsetStrategy="all")
# Training rows of one partition: fewer don't pay for a task, more may not fit its memory.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 10_000, 1_000_000


@dataclass
class LinearFit:
    features: list
    coefficients: list
    intercept: float
    means: list

    def prediction(self) -> Column:
        """intercept + sum(coef * x) as a JVM-side expression."""
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(b) * F.col(f).cast("double")
        return expr

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())


def fit_least_squares(df: DataFrame, features, label: str, rcond: float = LEAST_SQUARES_RCOND) -> LinearFit:
    """Ordinary least squares with an intercept; see the module notes.

    MLlib's summarizer gives counts, means and variances and its correlation
    matrix the standardised cross-products, each accumulated per partition with
    BLAS updates and merged by Spark; the solve uses only those matrices."""
    features = list(features)
    cols = features + [label]
    vec = VectorAssembler(inputCols=cols, outputCol="_xy", handleInvalid="keep").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    stats = vec.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("_xy"))
                       .alias("s")).first()["s"]
    n = stats["count"]
    p = len(features)
    if not n:
        return LinearFit(features, [0.0] * p, 0.0, [0.0] * p)
    means = stats["mean"].toArray()
    sd = np.sqrt(np.clip(stats["variance"].toArray(), 0.0, None))
    beta = np.zeros(p)
    keep = sd[:p] > 0
    if keep.any() and sd[p] > 0:
        corr = Correlation.corr(vec, "_xy").first()[0].toArray()
        rxx = corr[:p, :p][np.ix_(keep, keep)]
        rxy = corr[:p, p][keep]
        beta[keep] = (np.linalg.pinv(rxx, rcond=rcond) @ rxy) * sd[p] / sd[:p][keep]
    intercept = float(means[p] - beta @ means[:p])
    return LinearFit(features, [float(b) for b in beta], intercept, [float(m) for m in means[:p]])


def assemble(df: DataFrame, features, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out,
                           handleInvalid="keep").transform(df)


def training_rows(df: DataFrame, label: str, features) -> DataFrame:
    """Label, inputs and assembled inputs of ``df``, in as few partitions as keep all cores busy.

    Every level of every tree is a Spark job to which each partition adds a task and a histogram
    per open node and input. Over many small partitions, fits would spend their time and shuffle
    on these instead of on rows."""
    n = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(cores, ceil(n / LEAST_TASK_ROWS)), ceil(n / MOST_TASK_ROWS))
    return df.select(label, *features, "features").coalesce(partitions)


def boosted_trees(label: str = "label", **overrides) -> GBTRegressor:
    params = dict(BOOSTED_PARAMS, **overrides)
    return GBTRegressor(featuresCol="features", labelCol=label, **params)


def random_forest(label: str = "label", **overrides) -> RandomForestRegressor:
    params = dict(FOREST_PARAMS, **overrides)
    return RandomForestRegressor(featuresCol="features", labelCol=label, **params)


def fit_forest(train: DataFrame, label: str = "label", min_split: int = MIN_SPLIT_ROWS,
               **overrides) -> RandomForestRegressionModel:
    """A random forest whose nodes are only split if at least ``min_split`` rows reach them.

    MLlib bounds the rows of a leaf but not those of a split, so smaller splits are folded
    back into leaves after the fit, each with the mean of its rows as prediction."""
    model = random_forest(label, **overrides).fit(train)
    path = scratch_path(train.sparkSession, "forest")
    model.save(f"{path}/fitted")
    return fold_small_splits(train.sparkSession, f"{path}/fitted", f"{path}/folded", min_split)


def fold_small_splits(spark, fitted: str, folded: str, min_split: int) -> RandomForestRegressionModel:
    """Copy the forest saved in ``fitted`` to ``folded`` without its splits of fewer than ``min_split`` rows.

    Node ids count a tree's nodes from 0, parents before children, so those that stay are
    numbered anew."""
    saved = spark.read.parquet(f"{fitted}/data")
    nodes = saved.select("treeID", "nodeData.*")
    small = F.col("rawCount") < min_split
    orphans = nodes.where(small & (F.col("leftChild") >= 0)).select(
        "treeID", F.explode(F.array("leftChild", "rightChild")).alias("id"))
    place = F.row_number().over(Window.partitionBy("treeID").orderBy("id")) - 1
    kept = nodes.join(orphans, ["treeID", "id"], "anti").withColumn("new", place)
    for side in ("leftChild", "rightChild"):
        moved = kept.select("treeID", F.col("id").alias(side), F.col("new").alias("_new"))
        child = F.when(small, F.lit(-1)).otherwise(F.coalesce("_new", F.lit(-1)))
        kept = kept.join(moved, ["treeID", side], "left").withColumn(side, child).drop("_new")
    leaf = F.struct(F.lit(-1).alias("featureIndex"), F.array().cast("array<double>").alias("leftCategoriesOrThreshold"),
                    F.lit(-1).alias("numCategories"))
    kept = kept.withColumns({"id": F.col("new"), "gain": F.when(small, F.lit(-1.0)).otherwise(F.col("gain")),
                             "split": F.when(small, leaf).otherwise(F.col("split"))})
    node = F.struct(*[F.col(f).cast(t) for f, t in nodes.drop("treeID").dtypes]).cast(saved.schema["nodeData"].dataType)
    kept.select("treeID", node.alias("nodeData")).write.parquet(f"{folded}/data")
    spark.read.parquet(f"{fitted}/treesMetadata").write.parquet(f"{folded}/treesMetadata")
    spark.read.text(f"{fitted}/metadata").coalesce(1).write.text(f"{folded}/metadata")
    return RandomForestRegressionModel.load(folded)


def fit_until_stalled(train: DataFrame, validation: DataFrame, label: str = "label", patience: int = 50,
                      **overrides) -> tuple[GBTRegressionModel, list[float], int]:
    """Boosted trees that are given up once ``patience`` rounds bring no lower validation error.

    Twice ``patience`` rounds are fitted first; as long as the error still falls near their
    end, twice as many, up to the full number. A longer fit repeats the rounds of a shorter
    one exactly, so the result is that of stopping on the way. Returns the model, the RMSE
    after each round up to the stop, and the best round; a fit with that many rounds gives
    the best model. Without validation rows all rounds are fitted, and there are no errors."""
    most = overrides.pop("maxIter", BOOSTED_PARAMS["maxIter"])
    if validation.isEmpty():
        return boosted_trees(label, maxIter=most, **overrides).fit(train), [], most
    rounds = min(most, 2 * patience)
    while True:
        model = boosted_trees(label, maxIter=rounds, **overrides).fit(train)
        losses = [float(x) ** 0.5 for x in model.evaluateEachIteration(validation, "squared")]
        best, stop = early_stop(losses, patience)
        if rounds == most or stop < rounds or stop - best >= patience:
            return model, losses[:stop], best
        rounds = min(most, 2 * rounds)


def linear_shap_means(sample: DataFrame, fit: LinearFit) -> DataFrame:
    """Mean absolute SHAP value per input of a linear model on ``sample``.

    For a linear model with the sample as background, the value of input j on
    a row is coef_j * (x_j - mean_j); the mean of its absolute value is
    |coef_j| times the mean absolute deviation, two aggregates with no UDF."""
    means = sample.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in fit.features]).first()
    devs = sample.agg(*[F.avg(F.abs(F.col(f).cast("double") - F.lit(means[f] or 0.0))).alias(f)
                        for f in fit.features])
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               (F.lit(abs(b)) * F.coalesce(F.col(f), F.lit(0.0))).alias("importance"))
                      for f, b in zip(fit.features, fit.coefficients)])
    return devs.select(F.explode(pairs).alias("p")).select("p.feature", "p.importance")
