"""Attribution for tree ensembles: native importances and TreeSHAP.

A fitted MLlib ensemble is saved to the shared work folder; its node table
(one row per node: tree id, split feature and threshold, children, training
cover, prediction) is read back with Spark. Importances are aggregates over
that table. For SHAP values the node table - a fixed size set by the number
of trees and their depth, not by the data - is shipped to the tasks, and each
task runs path-dependent TreeSHAP (Lundberg, Erion and Lee, 2018) over its
batch of rows, vectorised across the rows with numpy. Spark then averages the
absolute values per input.
"""

from __future__ import annotations

import json
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.sources.tables import scratch_path


def node_table(spark: SparkSession, model) -> tuple[DataFrame, list]:
    """(nodes, tree weights) of a saved GBT or random-forest regression model.

    nodes: tree, id, feature (-1 at leaves), threshold, left, right, cover, value."""
    path = scratch_path(spark, "ensemble")
    model.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    nodes = data.select(
        F.col("treeID").alias("tree"),
        F.col("nodeData.id").alias("id"),
        F.when(F.col("nodeData.leftChild") >= 0, F.col("nodeData.split.featureIndex"))
         .otherwise(F.lit(-1)).alias("feature"),
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.impurityStats")[0].alias("cover"),
        F.col("nodeData.prediction").alias("value"))
    # tree id, its parameters and its weight, stored by position
    meta = spark.read.parquet(f"{path}/treesMetadata").toDF("treeID", "metadata", "weights") \
        .select("treeID", "weights").collect()
    weights = [w for _, w in sorted((r["treeID"], r["weights"]) for r in meta)]
    return nodes, weights


def split_counts(nodes: DataFrame, features) -> DataFrame:
    """Number of splits on each input over all trees (unused inputs count 0)."""
    names = list(features)
    counts = nodes.where(F.col("feature") >= 0).groupBy("feature").agg(
        F.count(F.lit(1)).cast("double").alias("importance"))
    index = nodes.sparkSession.createDataFrame(
        [(i, n) for i, n in enumerate(names)], "feature int, name string")
    return (index.join(counts, "feature", "left")
            .select(F.col("name").alias("feature"),
                    F.coalesce("importance", F.lit(0.0)).alias("importance")))


def vector_importances(spark: SparkSession, features, values) -> DataFrame:
    """(feature, importance) rows from a model's importance vector or coefficients."""
    rows = [(f, float(v)) for f, v in zip(features, values)]
    return spark.createDataFrame(rows, "feature string, importance double")


# --- TreeSHAP ------------------------------------------------------------------

def _trees_from_rows(rows) -> list[dict]:
    """Arrays per tree, indexed by node id."""
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r[0], []).append(r)
    trees = []
    for t in sorted(by_tree):
        rs = sorted(by_tree[t], key=lambda r: r[1])
        size = max(r[1] for r in rs) + 1
        arr = {k: np.zeros(size) for k in ("threshold", "cover", "value")}
        arr.update({k: np.full(size, -1, dtype=np.int64) for k in ("feature", "left", "right")})
        for _, i, f, th, le, ri, cov, val in rs:
            arr["feature"][i], arr["left"][i], arr["right"][i] = f, le, ri
            arr["threshold"][i] = th if th is not None else 0.0
            arr["cover"][i], arr["value"][i] = cov, val
        trees.append(arr)
    return trees


def _extend(path, pz, po, pi, n):
    """Add a split on feature ``pi`` with zero fraction ``pz`` and one fractions ``po``."""
    d = path["d"] + [pi]
    z = path["z"] + [pz]
    o = path["o"] + [po]
    w = [x.copy() for x in path["w"]] + [np.ones(n) if not path["w"] else np.zeros(n)]
    length = len(path["w"])
    for i in range(length - 1, -1, -1):
        w[i + 1] = w[i + 1] + po * w[i] * (i + 1) / (length + 1)
        w[i] = pz * w[i] * (length - i) / (length + 1)
    return {"d": d, "z": z, "o": o, "w": w}


def _unwound_weights(path, i):
    """Path weights with element ``i`` undone (list of arrays, one shorter)."""
    length = len(path["w"]) - 1
    oi, zi = path["o"][i], path["z"][i]
    has_one = oi != 0
    safe_o = np.where(has_one, oi, 1.0)
    w = [x.copy() for x in path["w"]]
    nxt = w[length].copy()
    for j in range(length - 1, -1, -1):
        t = w[j].copy()
        on = nxt * (length + 1) / ((j + 1) * safe_o)
        off = w[j] * (length + 1) / (zi * (length - j)) if zi != 0 else np.zeros_like(w[j])
        w[j] = np.where(has_one, on, off)
        nxt = np.where(has_one, t - w[j] * zi * (length - j) / (length + 1), nxt)
    return w[:length]


def _unwind(path, i):
    w = _unwound_weights(path, i)
    keep = [k for k in range(len(path["d"])) if k != i]
    return {"d": [path["d"][k] for k in keep], "z": [path["z"][k] for k in keep],
            "o": [path["o"][k] for k in keep], "w": w}


def tree_shap(tree: dict, x: np.ndarray) -> np.ndarray:
    """SHAP values (rows x inputs) of one regression tree for the rows of ``x``."""
    n, p = x.shape
    phi = np.zeros((n, p))

    def recurse(j, path, pz, po, pi):
        path = _extend(path, pz, po, pi, n)
        left = tree["left"][j]
        if left < 0:
            for i in range(1, len(path["d"])):
                w = sum(_unwound_weights(path, i))
                phi[:, path["d"][i]] += w * (path["o"][i] - path["z"][i]) * tree["value"][j]
            return
        right = tree["right"][j]
        f = tree["feature"][j]
        goes_left = (x[:, f] <= tree["threshold"][j]).astype(float)
        iz, io = 1.0, np.ones(n)
        for k in range(1, len(path["d"])):
            if path["d"][k] == f:
                iz, io = path["z"][k], path["o"][k]
                path = _unwind(path, k)
                break
        cover = tree["cover"][j]
        recurse(left, path, iz * tree["cover"][left] / cover, io * goes_left, f)
        recurse(right, path, iz * tree["cover"][right] / cover, io * (1.0 - goes_left), f)

    recurse(0, {"d": [], "z": [], "o": [], "w": []}, 1.0, np.ones(n), -1)
    return phi


def expected_value(tree: dict) -> float:
    """Cover-weighted mean leaf value, the tree's prediction with no input known."""
    leaves = tree["left"] < 0
    return float((tree["cover"][leaves] * tree["value"][leaves]).sum() / tree["cover"][0])


def ensemble_shap(trees, weights, x: np.ndarray) -> np.ndarray:
    phi = np.zeros(x.shape)
    for tree, w in zip(trees, weights):
        phi += w * tree_shap(tree, x)
    return phi


def ensemble_base(nodes: DataFrame, weights, average: bool = False) -> float:
    """The ensemble's prediction with no input known; the nodes' number doesn't grow with the data."""
    leaves = nodes.where("left < 0").groupBy("tree").agg(
        (F.sum(F.col("cover") * F.col("value")) / F.sum("cover")).alias("mean")).collect()
    total = sum(weights[r["tree"]] * r["mean"] for r in leaves)
    return total / len(weights) if average else total


def row_shap(rows: DataFrame, nodes: DataFrame, weights, features,
             average: bool = False, tree_groups: int | None = None) -> DataFrame:
    """SHAP values as (_rid, feature, phi), for rows numbered by a column ``_rid``.

    ``weights`` are the trees' weights in the prediction; ``average`` divides by the number of
    trees (a forest averages its trees). Each of ``tree_groups`` tasks explains all rows with
    its share of the trees, which suits few rows; with one group the rows stay where they are
    and every task explains its own, which suits many."""
    names = list(features)
    spark = rows.sparkSession
    # ship this module's functions with the task, so workers need no installed package
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    node_rows = [tuple(r) for r in nodes.select(
        "tree", "id", "feature", "threshold", "left", "right", "cover", "value").collect()]
    scale = 1.0 / len(weights) if average else 1.0
    groups = max(1, min(len(weights), tree_groups or spark.sparkContext.defaultParallelism))
    payload = json.dumps({"nodes": node_rows, "weights": [w * scale for w in weights],
                          "groups": groups})
    shared = spark.sparkContext.broadcast(payload)

    def per_batch(batches):
        spec = json.loads(shared.value)
        trees = _trees_from_rows(spec["nodes"])
        step = spec["groups"]
        for pdf in batches:
            for g, part in pdf.groupby("_g"):
                mine = list(range(int(g), len(trees), step))
                if part.empty or not mine:
                    continue
                x = part[names].to_numpy(dtype=float)
                phi = ensemble_shap([trees[i] for i in mine], [spec["weights"][i] for i in mine], x)
                yield pd.DataFrame({
                    "_rid": np.repeat(part["_rid"].to_numpy(), len(names)),
                    "feature": np.tile(np.array(names), len(x)),
                    "phi": phi.ravel()})

    spread = rows.select("_rid", *names).withColumn("_g", F.explode(F.array(*[F.lit(i) for i in range(groups)])))
    if groups > 1:
        spread = spread.repartition(groups, "_g")
    contributions = spread.mapInPandas(per_batch, "_rid long, feature string, phi double")
    return contributions.groupBy("_rid", "feature").agg(F.sum("phi").alias("phi")) if groups > 1 else contributions


def mean_abs_shap(rows: DataFrame, nodes: DataFrame, weights, features,
                  average: bool = False, tree_groups: int | None = None) -> DataFrame:
    """Mean absolute SHAP value per input over ``rows``, a bounded attribution sample.

    The work is split by tree, since TreeSHAP's cost grows with the trees; see ``row_shap``."""
    names = list(features)
    spark = rows.sparkSession
    numbered = rows.select(*names).withColumn("_rid", F.monotonically_increasing_id())
    per_row = row_shap(numbered, nodes, weights, names, average, tree_groups)
    means = per_row.groupBy("feature").agg(F.avg(F.abs("phi")).alias("importance"))
    index = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string")
    return index.join(means, "feature", "left").select(
        "feature", F.coalesce("importance", F.lit(0.0)).alias("importance"), "position")
