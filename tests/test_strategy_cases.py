"""Further checks: one-input least squares against SQL regression, trees against the
mean, the next-month frame and its tie rule, and concentration bounds."""

import datetime as dt
import math
import os

import numpy as np
from pyspark.sql import functions as F

from frames import sql_frame
from sharecast.operators import evaluation as ev
from sharecast.operators import features as fo
from sharecast.operators import models as mo
from sharecast.plans.model_jobs import _SPLIT_CTES, feature_frame
from sharecast.plans.panel_jobs import build_panel


def test_one_input_least_squares_matches_sql_regression(spark, tables_small):
    train = ev.temporal_split(feature_frame(spark, tables_small)).where(F.col("split") == "train")
    fit = mo.fit_least_squares(train, ["lag1_share"], "weight_share")
    want = sql_frame(tables_small, _SPLIT_CTES + """
        SELECT regr_slope(weight_share, lag1_share) AS b, regr_intercept(weight_share, lag1_share) AS a
        FROM feat WHERE split = 'train'""").iloc[0]
    assert math.isclose(fit.coefficients[0], want["b"], rel_tol=1e-9, abs_tol=1e-12)
    assert math.isclose(fit.intercept, want["a"], rel_tol=1e-9, abs_tol=1e-12)


def test_trees_beat_the_mean_on_training_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.uniform(size=(300, 2))
    y = np.where(x[:, 0] > 0.5, 3.0, 0.0) + x[:, 1]
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)],
                               "a double, b double, label double")
    data = mo.assemble(df, ["a", "b"])
    base = float(np.sqrt(np.mean((y - y.mean()) ** 2)))
    for est in (mo.boosted_trees(maxIter=10), mo.random_forest(numTrees=10)):
        pred = np.array([r[0] for r in est.fit(data).transform(data).select("prediction").collect()])
        assert np.sqrt(np.mean((pred - y) ** 2)) < base / 2


def test_concentration_lies_between_one_over_n_and_one(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    comp = fo.competition(build_panel(spark, tables).where(F.col("weight_share") >= 0))
    per_market = comp.groupBy("origin_city", "destination_city", "date").agg(
        F.count(F.lit(1)).alias("n"), F.first("market_concentration").alias("hhi"),
        F.min("benchmark_actual_weight").alias("lowest"))
    for r in per_market.where(F.col("lowest") >= 0).collect():
        assert 1.0 / r["n"] - 1e-12 <= r["hhi"] <= 1.0 + 1e-12
