"""The queries that read the fitted comparison, run with few rounds and trees."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from sharecast.operators import features as fo
from sharecast.operators import models as mo
from sharecast.plans import model_jobs as jobs


@pytest.fixture(scope="module", autouse=True)
def small_models():
    with pytest.MonkeyPatch.context() as patch:
        patch.setitem(mo.BOOSTED_PARAMS, "maxIter", 4)
        patch.setitem(mo.FOREST_PARAMS, "numTrees", 3)
        patch.setattr(jobs, "_RUNS", {})
        yield


def test_comparison_marks_the_model_with_the_lowest_deciding_error(spark, tables_small):
    rows = jobs.compare_models(spark, tables_small).collect()
    run = jobs.compare(spark, tables_small)
    deciding = {r["model"]: r["rmse"] for r in rows if r["split"] == run.split_used}
    assert {r["model"] for r in rows if r["is_best"]} == {run.winner} == {min(deciding, key=deciding.get)}


def test_every_tree_model_predicts_every_panel_row(spark, tables_small):
    n = jobs.compare(spark, tables_small).features.count()
    for query in (jobs.train_boosted_trees, jobs.train_random_forest):
        rows = query(spark, tables_small)
        assert rows.count() == n and rows.where("prediction is null or isnan(prediction)").isEmpty()


def test_importances_cover_all_inputs_and_the_top_ones_lead(spark, tables_small):
    run = jobs.compare(spark, tables_small)
    for query in (jobs.native_importance, jobs.shap_linear, jobs.shap_tree):
        found = {r["feature"]: r["importance"] for r in query(spark, tables_small).collect()}
        assert set(found) == set(fo.MODEL_FEATURES) and min(found.values()) >= 0 < max(found.values())
    ranked = sorted(jobs.winner_importance(spark, run).collect(), key=lambda r: (-r["importance"], r["feature"]))
    top = jobs.top_features(spark, tables_small).orderBy("rank").collect()
    assert [r["feature"] for r in top] == [r["feature"] for r in ranked[:5]]


def test_forecast_scores_the_latest_rows_and_names_one_leader_a_route(spark, tables_small):
    scored = jobs.predict_share(spark, tables_small).collect()
    latest = jobs.compare(spark, tables_small).features.groupBy("date").count().orderBy(F.desc("date")).first()
    assert len(scored) == latest["count"] and {r["date"] for r in scored} == {dt.date(2025, 2, 1)}
    best = {}
    for r in scored:
        assert math.isfinite(r["pred_share"])
        route = r["origin_city"], r["destination_city"]
        best[route] = min(best.get(route, (math.inf, "")), (-r["pred_share"], r["product"]))
    leaders = jobs.forecast_route_leaders(spark, tables_small).collect()
    assert {(r["origin_city"], r["destination_city"]): r["product"] for r in leaders} == {k: p for k, (_, p) in best.items()}
    assert len(leaders) == len(best)


def test_rounds_are_listed_up_to_the_stop(spark, tables_small):
    rows = jobs.early_stopped_boosting(spark, tables_small, patience=1, maxIter=4).orderBy("round").collect()
    assert 1 <= len(rows) <= 4 and [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    best, = [r for r in rows if r["best_round"]]
    assert best["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    assert [r["kept"] for r in rows] == [r["round"] <= best["round"] for r in rows]


def test_saved_models_serve_until_shipment_lines_change(spark, tables_small, tmp_path, monkeypatch):
    lines = spark.read.parquet(f"{tables_small}/shipments.parquet")
    tables = str(tmp_path)
    lines.write.parquet(f"{tables}/shipments.parquet")
    saved = sorted(jobs.saved_share_models(spark, tables).collect())
    assert [r["model"] for r in saved] == sorted(mo.MODEL_ORDER) and {r["input_lines"] for r in saved} == {lines.count()}
    winner, = [r for r in saved if r["is_best"]]
    assert winner["rmse"] == min(r["rmse"] for r in saved)
    forecast = sorted(jobs.next_month_forecast(spark, tables).select(*jobs.KEYS, "pred_share").collect())

    def refused(*args):
        raise InterruptedError("models are fitted")

    # as in a new process: nothing is remembered, and the same lines lie in other files
    monkeypatch.setattr(jobs, "_RUNS", {})
    monkeypatch.setattr(jobs, "fit_models", refused)
    lines.repartition(3).withColumn("remarks", F.lit("x")).write.mode("overwrite").parquet(f"{tables}/shipments.parquet")
    assert sorted(jobs.saved_share_models(spark, tables).collect()) == saved
    again = sorted(jobs.next_month_forecast(spark, tables).select(*jobs.KEYS, "pred_share").collect())
    assert [r[:4] for r in again] == [r[:4] for r in forecast]
    assert [r["pred_share"] for r in again] == pytest.approx([r["pred_share"] for r in forecast], rel=1e-9)
    lines.unionByName(lines.limit(1)).write.mode("overwrite").parquet(f"{tables}/shipments.parquet")
    with pytest.raises(InterruptedError):
        jobs.saved_share_models(spark, tables)


@pytest.mark.parametrize("winner", mo.MODEL_ORDER)
def test_contributions_add_up_to_each_forecast(spark, tables_small, monkeypatch, winner):
    best = spark.createDataFrame([(winner, "validation", 0.1)], "model string, split_used string, rmse double")
    monkeypatch.setattr(jobs.ev, "select_best", lambda *args: best)
    rows = jobs.explain_forecast(spark, tables_small).groupBy(*jobs.KEYS, "pred_share").agg(
        F.count_distinct("input").alias("inputs"), (F.sum("contribution") + F.first("base_value")).alias("total")).collect()
    assert len(rows) == jobs.next_month_forecast(spark, tables_small).count() > 0
    assert {r["inputs"] for r in rows} == {len(fo.MODEL_FEATURES)}
    assert [r["total"] for r in rows] == pytest.approx([r["pred_share"] for r in rows], abs=1e-6)


def test_tuning_marks_the_setting_with_the_lowest_validation_error(spark, tables_small):
    rows = jobs.tune_share_models(spark, tables_small, boosted_grid=({"maxIter": 2, "maxDepth": 2},),
                                  forest_grid=({"maxDepth": 3},)).collect()
    assert len({(r["model"], r["setting"]) for r in rows}) == len(rows) == 7
    best, = [r for r in rows if r["is_best"]]
    assert best["validation_rmse"] == min(r["validation_rmse"] for r in rows)
    used = {r["model"]: r for r in rows if r["shipped"]}
    known = {(r["model"], r["split"]): r["rmse"] for r in jobs.next_month_share_model(spark, tables_small).collect()}
    assert set(used) == set(mo.MODEL_ORDER)
    for (model, split), rmse in known.items():
        assert used[model][f"{split}_rmse"] == pytest.approx(rmse, rel=1e-6)
    short, = [r for r in rows if r["model"] == "boosted_trees" and json.loads(r["setting"])["maxIter"] == 1]
    run = jobs._next_month_run(spark, tables_small)
    inputs = jobs._next_month_inputs(jobs._next_month_labels(run[2]), run[3])
    model = mo.boosted_trees(**json.loads(short["setting"])).fit(inputs.where("split = 'train'"))
    refit = model.transform(inputs).where("split = 'validation'").agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)))
    assert refit.first()[0] / 100 == pytest.approx(short["validation_rmse"], rel=1e-6)
