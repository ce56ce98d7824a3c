"""Time-ordered splits, regression metrics and model selection.

Metrics are plain aggregates grouped by (model, split), so any number of
candidates and rows is scored in one distributed pass.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharecast import GRAIN

TRAIN_END = dt.date(2024, 11, 30)
VAL_END = dt.date(2024, 12, 31)
SPLIT_PRIORITY = ("validation", "test", "train")
MAPE_FLOOR = 1e-8


def split_column(date_col: str = "date", train_end=TRAIN_END, val_end=VAL_END) -> Column:
    d = F.col(date_col)
    return (F.when(d <= F.lit(train_end), F.lit("train"))
            .when(d <= F.lit(val_end), F.lit("validation"))
            .otherwise(F.lit("test")))


def temporal_split(df: DataFrame, train_end=TRAIN_END, val_end=VAL_END,
                   date_col: str = "date") -> DataFrame:
    """Add ``split``: train up to train_end, validation up to val_end, test after."""
    return df.withColumn("split", split_column(date_col, train_end, val_end))


def split_summary(df: DataFrame) -> DataFrame:
    """Rows and first and last month of each non-empty split."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"),
                                   F.min("date").alias("first_month"),
                                   F.max("date").alias("last_month"))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE, R squared, MAPE and row count per (model, split).

    R squared = 1 - SSE / SST; with a constant label it is 1 when every error
    is 0 and 0 otherwise; below 2 rows it is null."""
    y = F.col(label)
    e = y - F.col(prediction)
    agg = scored.groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        (F.lit(100.0) * F.avg(F.abs(e) / F.greatest(y, F.lit(MAPE_FLOOR)))).alias("mape"))
    r2 = (F.when(F.col("samples") < 2, F.lit(None).cast("double"))
          .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    return agg.select("model", "split",
                      F.sqrt(F.col("_sse") / F.col("samples")).alias("rmse"),
                      "mae", r2.alias("r2"), "mape", "samples")


def select_best(metrics: DataFrame, model_order) -> DataFrame:
    """One row: the model with the lowest RMSE on the deciding split.

    The deciding split is the first of validation, test, train that has rows;
    equal RMSE goes to the model earlier in ``model_order``."""
    split_rank = F.array_position(F.array(*[F.lit(s) for s in SPLIT_PRIORITY]), F.col("split"))
    model_rank = F.array_position(F.array(*[F.lit(m) for m in model_order]), F.col("model"))
    ranked = metrics.where(F.col("samples") > 0).withColumns({"_s": split_rank, "_m": model_rank})
    best_split = ranked.agg(F.min("_s").alias("_s"))
    return (ranked.join(F.broadcast(best_split), "_s")
            .orderBy("rmse", "_m").limit(1)
            .select("model", F.col("split").alias("split_used"), "rmse"))


def comparison_report(metrics: DataFrame, best: DataFrame, models_compared: int,
                      features_count: int) -> DataFrame:
    """Every model's metrics per split, flagging the winner's rows."""
    winner = best.select("model").first()
    name = winner["model"] if winner else None
    return metrics.withColumns({
        "is_best": F.coalesce(F.col("model") == F.lit(name), F.lit(False)),
        "models_compared": F.lit(models_compared).cast("int"),
        "features_count": F.lit(features_count).cast("int")})


def seeded_sample(df: DataFrame, size: int = 2000, seed: int = 42, keys=GRAIN) -> DataFrame:
    """Exactly min(size, n) distinct rows, the same on every run for the same input.

    Rows are ordered by a seeded hash of their key and the first ``size`` kept;
    Spark evaluates this as a per-partition top-k merged in one small step."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return df.withColumn("_h", h).orderBy("_h", *keys).limit(size).drop("_h")


def baseline_scores(panel: DataFrame, label: str = "weight_share") -> DataFrame:
    """Three baseline predictors of the share as (model, split, label, prediction) rows."""
    preds = F.array(
        F.struct(F.lit("lag1").alias("model"), F.col("lag1_share").alias("prediction")),
        F.struct(F.lit("ma3").alias("model"),
                 F.coalesce(F.col("weight_share_ma3"), F.lit(0.0)).alias("prediction")),
        F.struct(F.lit("peer").alias("model"), F.col("product_avg_share").alias("prediction")))
    return panel.select("split", F.col(label).alias("label"), F.explode(preds).alias("p")) \
        .select("p.model", "split", "label", "p.prediction")


def early_stop(losses, patience: int = 50) -> tuple[int, int]:
    """(best round, rounds trained) for per-round validation losses: training
    stops once ``patience`` rounds pass without a new best; rounds count from 1."""
    best_round, best = 1, float("inf")
    for i, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round = loss, i
        elif i - best_round >= patience:
            return best_round, i
    return best_round, len(losses)


def top_k(importances: DataFrame, k: int = 5) -> DataFrame:
    """The k largest importances, largest first (ties by feature name), numbered.

    Spark keeps the top k per partition and merges them; only k rows come back
    to be numbered."""
    rows = importances.orderBy(F.desc("importance"), "feature").limit(k).collect()
    return importances.sparkSession.createDataFrame(
        [(i + 1, r["feature"], r["importance"]) for i, r in enumerate(rows)],
        "rank int, feature string, importance double")
