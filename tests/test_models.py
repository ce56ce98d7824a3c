"""Models, attribution and evaluation checked against brute force and worked cases."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from sharecast.operators import evaluation as ev
from sharecast.operators import explain as ex
from sharecast.operators import models as mo


def _tiny_tree():
    # node ids in preorder; feature -1 marks a leaf
    #        0: x0 <= 1
    #      1: x1 <= 0          4: x0 <= 3
    #     2     3            5: x2 <= 5   8
    #                       6     7
    t = {
        "feature": np.array([0, 1, -1, -1, 0, 2, -1, -1, -1]),
        "threshold": np.array([1.0, 0.0, 0, 0, 3.0, 5.0, 0, 0, 0]),
        "left": np.array([1, 2, -1, -1, 5, 6, -1, -1, -1]),
        "right": np.array([4, 3, -1, -1, 8, 7, -1, -1, -1]),
        "cover": np.array([20.0, 8, 3, 5, 12, 7, 4, 3, 5]),
        "value": np.array([0.0, 0, 1.0, 4.0, 0, 0, -2.0, 6.0, 10.0]),
    }
    return t


def _cond_expectation(tree, x, known, j=0):
    """Path-dependent expectation of the tree given the inputs in ``known``."""
    if tree["left"][j] < 0:
        return tree["value"][j]
    f = tree["feature"][j]
    le, ri = tree["left"][j], tree["right"][j]
    if f in known:
        nxt = le if x[f] <= tree["threshold"][j] else ri
        return _cond_expectation(tree, x, known, nxt)
    c = tree["cover"][j]
    return (tree["cover"][le] / c * _cond_expectation(tree, x, known, le)
            + tree["cover"][ri] / c * _cond_expectation(tree, x, known, ri))


def _brute_shap(tree, x, p):
    phi = np.zeros(p)
    for i in range(p):
        others = [k for k in range(p) if k != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                wgt = math.factorial(len(s)) * math.factorial(p - len(s) - 1) / math.factorial(p)
                phi[i] += wgt * (_cond_expectation(tree, x, set(s) | {i})
                                 - _cond_expectation(tree, x, set(s)))
    return phi


def test_tree_shap_equals_brute_force_shapley_values():
    tree = _tiny_tree()
    rows = np.array([[0.5, -1.0, 9.0], [2.0, 3.0, 4.0], [4.0, 0.0, 0.0], [1.0, 0.0, 5.0],
                     [3.0, 7.0, 6.0]])
    got = ex.tree_shap(tree, rows)
    for r, x in enumerate(rows):
        want = _brute_shap(tree, x, 3)
        assert np.allclose(got[r], want, atol=1e-12), (r, got[r], want)
        # additivity: expected value + contributions = the row's prediction
        pred = _cond_expectation(tree, x, {0, 1, 2})
        assert math.isclose(ex.expected_value(tree) + got[r].sum(), pred, abs_tol=1e-12)


def test_ensemble_shap_adds_up_to_gbt_predictions(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3))
    y = 2 * x[:, 0] - x[:, 1] ** 2 + 0.5 * (x[:, 2] > 0)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t))
                                for (a, b, c), t in zip(x, y)], "a double, b double, c double, label double")
    data = mo.assemble(df, ["a", "b", "c"])
    for name, est in (("gbt", mo.boosted_trees(maxIter=8, maxDepth=3)),
                      ("rf", mo.random_forest(numTrees=6, maxDepth=4))):
        model = est.fit(data)
        nodes, weights = ex.node_table(spark, model)
        trees = ex._trees_from_rows([tuple(r) for r in nodes.select(
            "tree", "id", "feature", "threshold", "left", "right", "cover", "value").collect()])
        if name == "rf":
            weights = [w / len(weights) for w in weights]
        preds = np.array([r["prediction"] for r in model.transform(data).select("prediction").collect()])
        phi = ex.ensemble_shap(trees, weights, x)
        base = sum(w * ex.expected_value(t) for t, w in zip(trees, weights))
        assert np.allclose(base + phi.sum(axis=1), preds, atol=1e-9), name


def test_least_squares_is_the_projection_even_when_collinear(spark):
    rng = np.random.default_rng(3)
    n = 60
    a = rng.normal(size=n)
    b = rng.normal(size=n) * 100 + 5000
    x = np.column_stack([a, b, 2 * a + 1, np.full(n, 7.0)])   # collinear and constant inputs
    y = 3 * a - 0.01 * b + rng.normal(size=n) * 0.1
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, k double, y double")
    fit = mo.fit_least_squares(df, ["a", "b", "c", "k"], "y")
    got = np.array([r[0] for r in fit.transform(df).select("prediction").collect()])
    design = np.column_stack([np.ones(n), x])
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(got, want, atol=1e-8)
    # an affine rescaling of one input leaves the fitted values unchanged
    fit2 = mo.fit_least_squares(df.withColumn("b", F.col("b") * 1000 - 3), ["a", "b", "c", "k"], "y")
    got2 = np.array([r[0] for r in fit2.transform(df.withColumn("b", F.col("b") * 1000 - 3))
                     .select("prediction").collect()])
    assert np.allclose(got2, want, atol=1e-7)


def test_linear_shap_worked_case(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 1.0), (4.0, 0.0), (10.0, 1.0)], "x1 double, x2 double")
    df = df.withColumn("y", 2 * F.col("x1") - F.col("x2"))
    fit = mo.fit_least_squares(df, ["x1", "x2"], "y")
    assert np.allclose(fit.coefficients, [2.0, -1.0], atol=1e-9)
    got = {r["feature"]: r["importance"] for r in mo.linear_shap_means(df, fit).collect()}
    assert math.isclose(got["x1"], 5.75, rel_tol=1e-9)
    assert math.isclose(got["x2"], 0.5, rel_tol=1e-9)


def test_metrics_worked_case(spark):
    rows = [("m", "validation", y, p) for y, p in ((10.0, 12.0), (20.0, 18.0), (30.0, 33.0), (40.0, 40.0))]
    rows.append(("m", "test", 0.0, 1.0))
    df = spark.createDataFrame(rows, "model string, split string, label double, prediction double")
    got = {r["split"]: r for r in ev.regression_metrics(df).collect()}
    v = got["validation"]
    assert math.isclose(v["rmse"], 2.0615528, rel_tol=1e-6)
    assert math.isclose(v["mae"], 1.75)
    assert math.isclose(v["r2"], 0.966, rel_tol=1e-9)
    assert math.isclose(v["mape"], 10.0, rel_tol=1e-9)
    assert math.isclose(got["test"]["mape"], 1e10, rel_tol=1e-9)
    assert got["test"]["r2"] is None


def test_selection_falls_back_to_test_and_breaks_ties_by_order(spark):
    rows = [("linear", "test", 1.0, 0.0, 0.0, 0.0, 5), ("boosted_trees", "test", 1.0, 0.0, 0.0, 0.0, 5),
            ("random_forest", "train", 0.1, 0.0, 0.0, 0.0, 50)]
    metrics = spark.createDataFrame(rows, "model string, split string, rmse double, mae double, "
                                          "r2 double, mape double, samples long")
    best = ev.select_best(metrics, mo.MODEL_ORDER).first()
    assert (best["model"], best["split_used"]) == ("boosted_trees", "test")


def test_seeded_sample_is_exact_size_distinct_and_repeatable(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("product"),
                                  F.lit("AAA").alias("origin_city"), F.lit("BBB").alias("destination_city"),
                                  F.lit("2024-12-01").cast("date").alias("date"))
    a = ev.seeded_sample(df, 2000, 42).collect()
    b = ev.seeded_sample(df.repartition(7), 2000, 42).collect()
    assert len(a) == 2000 and len({r["product"] for r in a}) == 2000
    assert sorted(r["product"] for r in a) == sorted(r["product"] for r in b)
    assert ev.seeded_sample(df.limit(30), 2000, 42).count() == 30


def test_early_stopping_rule():
    # a made-up validation curve: best at round 3, no gain afterwards
    losses = [5.0, 4.0, 3.0] + [3.5] * 60
    assert ev.early_stop(losses, 50) == (3, 53)
    assert ev.early_stop([3.0, 2.0, 1.0], 50) == (3, 3)


def test_mean_abs_shap_is_the_same_for_any_split_of_the_trees(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(120, 3))
    y = x[:, 0] - 2 * x[:, 1] * (x[:, 2] > 0)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, label double")
    model = mo.boosted_trees(maxIter=7, maxDepth=3).fit(mo.assemble(df, ["a", "b", "c"]))
    nodes, weights = ex.node_table(spark, model)
    trees = ex._trees_from_rows([tuple(r) for r in nodes.select(
        "tree", "id", "feature", "threshold", "left", "right", "cover", "value").collect()])
    want = np.abs(ex.ensemble_shap(trees, weights, x)).mean(axis=0)
    for groups in (1, 3, 7):
        got = {r["feature"]: r["importance"]
               for r in ex.mean_abs_shap(df, nodes, weights, ["a", "b", "c"], tree_groups=groups).collect()}
        assert np.allclose([got["a"], got["b"], got["c"]], want, atol=1e-12), groups


def test_next_month_model_reports_every_model_and_one_winner(spark, tables_small):
    from sharecast.plans.model_jobs import next_month_share_model
    rows = next_month_share_model(spark, tables_small, boosted={"maxIter": 3},
                                  forest={"numTrees": 3}).collect()
    assert {r["model"] for r in rows} == set(mo.MODEL_ORDER)
    assert len({r["model"] for r in rows if r["is_best"]}) == 1
    assert all(math.isfinite(r["rmse"]) and r["samples"] > 0 for r in rows)
    assert all(r["models_compared"] == 3 and r["features_count"] == 26 for r in rows)


def test_backtest_by_month_covers_every_model_and_the_baseline(spark, tables_small):
    from sharecast.plans.model_jobs import forecast_backtest_by_model
    rows = forecast_backtest_by_model(spark, tables_small, boosted={"maxIter": 3},
                                      forest={"numTrees": 3}).collect()
    assert {r["model"] for r in rows} == set(mo.MODEL_ORDER) | {"naive"}
    months = {r["label_month"] for r in rows}
    for m in months:
        assert {r["model"] for r in rows if r["label_month"] == m} == set(mo.MODEL_ORDER) | {"naive"}
    assert all(r["rows"] > 0 and r["rmse"] >= r["mae"] - 1e-12 for r in rows)


def test_backtest_baseline_equals_the_naive_backtest(spark, tables_small):
    from sharecast.plans.feature_jobs import naive_forecast_backtest
    from sharecast.plans.model_jobs import forecast_backtest_by_model
    got = {r["label_month"]: r for r in forecast_backtest_by_model(
        spark, tables_small, boosted={"maxIter": 3}, forest={"numTrees": 3}).collect()
        if r["model"] == "naive"}
    want = {r["label_month"]: r for r in naive_forecast_backtest(spark, tables_small).collect()}
    assert got.keys() == want.keys()
    for m, w in want.items():
        assert got[m]["rows"] == w["rows"]
        assert math.isclose(got[m]["rmse"], w["rmse"], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[m]["mae"], w["mae"], rel_tol=1e-9, abs_tol=1e-12)


def test_boosting_stops_when_validation_stalls(spark):
    """A step that a few rounds learn, and labels of pure noise beside it."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=600)
    y = (x > 0) * 4.0 + rng.normal(size=600)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "a double, label double")
    data = mo.assemble(df, ["a"]).persist()
    train, validation = data.where("a < -0.3 or a > 0.3"), data.where("abs(a) <= 0.3")
    model, losses, best = mo.fit_until_stalled(train, validation, patience=4, maxIter=60, maxDepth=2)
    assert model.getNumTrees < 60 and len(losses) == best + 4 and losses[best - 1] == min(losses)
    full = [v ** 0.5 for v in mo.boosted_trees(maxIter=60, maxDepth=2).fit(train).evaluateEachIteration(validation, "squared")]
    assert ev.early_stop(full, 4) == (best, len(losses)) and np.allclose(full[:len(losses)], losses)
    model, losses, best = mo.fit_until_stalled(train, validation.limit(0), patience=4, maxIter=9, maxDepth=2)
    assert (model.getNumTrees, losses, best) == (9, [], 9)


def test_forest_splits_no_node_of_fewer_rows_than_wanted(spark):
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([(float(a), float(a * a + b)) for a, b in rng.normal(size=(400, 2))], "a double, label double")
    data = mo.assemble(df, ["a"]).persist()

    def splits(model):
        return [r for r in ex.node_table(spark, model)[0].collect() if r["left"] >= 0]

    plain, folded = mo.random_forest(numTrees=5, maxBins=300).fit(data), mo.fit_forest(data, numTrees=5, maxBins=300)
    assert min(r["cover"] for r in splits(plain)) < 5 <= min(r["cover"] for r in splits(folded))
    assert [r["cover"] for r in splits(plain) if r["cover"] >= 5] == [r["cover"] for r in splits(folded)]
    a, b = ([r[0] for r in m.transform(data).orderBy("a").select("prediction").collect()] for m in (plain, folded))
    assert 0 < np.mean(np.abs(np.subtract(a, b)) > 1e-12) < 0.7
    assert np.allclose(mo.fit_forest(data, numTrees=5, maxBins=300, min_split=4).transform(data).agg(F.sum("prediction")).first()[0], sum(a))


def test_training_rows_are_packed_into_few_partitions(spark):
    scattered = spark.range(25_000).selectExpr("cast(id as double) a", "cast(id % 7 as double) label").repartition(64)
    packed = mo.training_rows(mo.assemble(scattered, ["a"]), "label", ["a"])
    assert packed.rdd.getNumPartitions() <= 3
    assert packed.agg(F.count("features"), F.sum("a"), F.sum("label")).first() == scattered.agg(
        F.count("a"), F.sum("a"), F.sum("label")).first()
