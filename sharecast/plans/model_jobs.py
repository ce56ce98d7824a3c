"""Model comparison, attribution and the next-month forecast.

The whole run: share panel -> feature panel -> domain scaling -> time-ordered
split -> boosted trees, random forest and least squares fitted on the training
months -> metrics per split -> winner -> attribution -> next-month rows scored,
mapped back to share fractions, and the leading product per route written out.

Fitting 200 boosting rounds is the expensive step, so one comparison is kept
per Spark application, version of the input and settings; the jobs that read fitted
models (importances, SHAP values, forecasts) reuse it instead of refitting.
Only statistics, model parameters and metric rows reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sharecast import GRAIN, MEASURES, ROUTE
from sharecast.operators import evaluation as ev
from sharecast.operators import explain as ex
from sharecast.operators import features as fo
from sharecast.operators import forecast as fc
from sharecast.operators import model_store
from sharecast.operators import models as mo
from sharecast.operators.panel import latest_period
from sharecast.operators.quality import assert_unique
from sharecast.operators.scaling import DomainScaler, FittedScaler
from sharecast.plans.feature_jobs import _FEATURE_CTES, checkpointed_panel, next_month_label_frame
from sharecast.plans.panel_jobs import build_panel
from sharecast.plans.report_jobs import top_product_per_route
from sharecast.sources.tables import checkpoint, output_path, read_shipments, table_version, write_table

KEYS = list(GRAIN)
PREDICTION_MONTH = dt.date(2025, 2, 1)
PANEL_INPUTS = ("product", *ROUTE, "date", *MEASURES)  # the shipment columns that the share panel reads
SAMPLE_SIZE = 2000
SAMPLE_SEED = 42
BASELINE_ORDER = ("lag1", "ma3", "peer")
# Settings that tuning tries beside the default ones, as changes to them.
BOOSTED_GRID = ({"maxIter": 100, "maxDepth": 4}, {"maxIter": 100, "maxDepth": 3, "stepSize": 0.2})
FOREST_GRID = ({"maxDepth": 4}, {"maxDepth": 6}, {"numTrees": 50}, {"numTrees": 50, "maxDepth": 10})

METRIC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("split", T.StringType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("mae", T.DoubleType()),
    T.StructField("r2", T.DoubleType()), T.StructField("mape", T.DoubleType()),
    T.StructField("samples", T.LongType()),
])


def feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled 40-column feature panel, computed once and checkpointed; a
    repeated product-route-month key fails the job before any model sees it."""
    feats = checkpoint(fo.feature_panel(checkpointed_panel(spark, tables_dir)))
    return assert_unique(feats, KEYS, "feature panel")


def split_feature_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.temporal_split(feature_frame(spark, tables_dir))


# --- queries without fitted models ----------------------------------------------

def temporal_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """train / validation / test label of every panel row by its month."""
    return ev.temporal_split(build_panel(spark, tables_dir)).select(*KEYS, "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and first and last month of each non-empty split."""
    return ev.split_summary(temporal_split(spark, tables_dir))


def select_model_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 26 model inputs in order, and whether the feature panel has each."""
    present = set(fo.feature_panel(build_panel(spark, tables_dir), origin_year=1).columns)
    rows = [(i + 1, f, f in present) for i, f in enumerate(fo.MODEL_FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, present boolean")


def _collected_metrics(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Metric rows (a few per model) computed once and kept as a small frame."""
    rows = [tuple(r) for r in ev.regression_metrics(scores).collect()]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last row's share as the predictor of this month's share, scored per split."""
    feats = split_feature_frame(spark, tables_dir)
    scores = feats.select(F.lit("lag1").alias("model"), "split",
                          F.col("weight_share").alias("label"),
                          F.col("lag1_share").alias("prediction"))
    return ev.regression_metrics(scores)


def _baseline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _collected_metrics(spark, ev.baseline_scores(split_feature_frame(spark, tables_dir)))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best of three baseline predictors on the deciding split."""
    return ev.select_best(_baseline_metrics(spark, tables_dir), BASELINE_ORDER)


def model_comparison_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every baseline's metrics per split, with the winner marked."""
    metrics = _baseline_metrics(spark, tables_dir)
    best = ev.select_best(metrics, BASELINE_ORDER)
    return ev.comparison_report(metrics, best, len(BASELINE_ORDER), 1)


def seeded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable sample of at most 2000 validation rows."""
    val = split_feature_frame(spark, tables_dir).where(F.col("split") == "validation")
    return ev.seeded_sample(val, SAMPLE_SIZE, SAMPLE_SEED).select(*KEYS, "weight_share", "lag1_share")


def future_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest month's feature rows copied forward to the prediction month."""
    return fc.future_frame(feature_frame(spark, tables_dir), PREDICTION_MONTH).select(
        *KEYS, "source_date", "month", "quarter", "t", "weight_share", "lag1_share")


def train_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares fitted values of weight share on the 26 inputs over the training months."""
    train = split_feature_frame(spark, tables_dir).where(F.col("split") == "train")
    fit = mo.fit_least_squares(train, fo.MODEL_FEATURES, "weight_share")
    return train.select(*KEYS, "weight_share", fit.prediction().alias("fitted"))


# --- the model comparison -------------------------------------------------------

@dataclass
class Comparison:
    """Fitted scaler, models, scores and winner of one comparison run."""
    features: DataFrame
    scaler: FittedScaler
    scaled: DataFrame
    models: dict
    metrics: DataFrame
    winner: str
    split_used: str
    inputs: list = field(default_factory=lambda: list(fo.MODEL_FEATURES))


_RUNS: dict = {}


def _score(comparison_models: dict, assembled: DataFrame, label: str) -> DataFrame:
    parts = []
    for name, model in comparison_models.items():
        if isinstance(model, mo.LinearFit):
            pred = assembled.select("split", F.col(label).alias("label"),
                                    model.prediction().alias("prediction"))
        else:
            pred = model.transform(assembled).select("split", F.col(label).alias("label"),
                                                     "prediction")
        parts.append(pred.withColumn("model", F.lit(name)))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return scores.select("model", "split", "label", "prediction")


def fit_models(train: DataFrame, label: str, boosted: dict, forest: dict) -> dict:
    """Boosted trees, random forest and least squares on the training rows.

    The three fits are submitted from separate threads so their Spark jobs run
    side by side; boosting's many small per-round jobs leave the cluster idle
    between rounds otherwise."""
    train = mo.training_rows(train, label, fo.MODEL_FEATURES).persist()
    try:
        fits = {
            "boosted_trees": lambda: mo.boosted_trees(label, **boosted).fit(train),
            "random_forest": lambda: mo.fit_forest(train, label, **forest),
            "linear": lambda: mo.fit_least_squares(train, fo.MODEL_FEATURES, label),
        }
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            futures = {name: pool.submit(fn) for name, fn in fits.items()}
            return {name: f.result() for name, f in futures.items()}
    finally:
        train.unpersist()


def scaled_splits(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, FittedScaler, DataFrame]:
    """The feature panel, its fitted scaler, and its scaled rows with split and assembled inputs."""
    feats = feature_frame(spark, tables_dir)
    scaler = DomainScaler().fit(feats)
    return feats, scaler, checkpoint(mo.assemble(ev.temporal_split(scaler.transform(feats)), fo.MODEL_FEATURES))


def compare(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
            forest: dict | None = None) -> Comparison:
    """Run (or reuse) the comparison: scale, split, fit, score and pick the winner.

    Here the scaler is fitted on the whole panel and the label is the same
    month's share (scaled), so the winner's metrics measure fit rather than
    forecasting skill; see ``next_month_share_model`` for the honest
    next-month set-up."""
    boosted = dict(boosted or {})
    forest = dict(forest or {})
    key = (spark.sparkContext.applicationId, tables_dir,
           table_version(spark, tables_dir, "shipments"),
           tuple(sorted(boosted.items())), tuple(sorted(forest.items())))
    if key in _RUNS:
        return _RUNS[key]
    feats, scaler, scaled = scaled_splits(spark, tables_dir)
    models = fit_models(scaled.where(F.col("split") == "train"), "weight_share", boosted, forest)
    metrics = _collected_metrics(spark, _score(models, scaled, "weight_share"))
    best = ev.select_best(metrics, mo.MODEL_ORDER).first()
    run = Comparison(feats, scaler, scaled, models, metrics, best["model"], best["split_used"])
    _RUNS[key] = run
    return run


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the three regressors on every split, with the winner marked.

    The winner is also explained: its importances (SHAP values on the
    attribution sample, or native ones without validation rows) are written as
    the ``winner_importance`` table."""
    run = compare(spark, tables_dir)
    explained = winner_importance(spark, run).select("feature", "importance").withColumn(
        "model", F.lit(run.winner))
    write_table(explained, output_path(spark, tables_dir, "winner_importance"))
    best = spark.createDataFrame([(run.winner, run.split_used)], "model string, split_used string")
    return ev.comparison_report(run.metrics, best, len(run.models), len(run.inputs))


def _prediction_frame(run: Comparison, name: str, frame: DataFrame) -> DataFrame:
    model = run.models[name]
    if isinstance(model, mo.LinearFit):
        return frame.withColumn("prediction", model.prediction())
    return model.transform(frame)


def train_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted trees (200 rounds, rate 0.1, depth 6) fitted on the scaled training
    months; returns each row's prediction on the scaled share axis."""
    run = compare(spark, tables_dir)
    return _prediction_frame(run, "boosted_trees", run.scaled).select(
        *KEYS, "split", "weight_share", "prediction")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 8, min split 5, min leaf 2) fitted on the scaled training
    months; returns each row's prediction on the scaled share axis."""
    run = compare(spark, tables_dir)
    return _prediction_frame(run, "random_forest", run.scaled).select(
        *KEYS, "split", "weight_share", "prediction")


def early_stopped_boosting(spark: SparkSession, tables_dir: str, patience: int = 50, **boosted) -> DataFrame:
    """Boost until ``patience`` rounds bring no lower validation error, and list all rounds up to there.

    ``kept`` marks the rounds of the best model, ``best_round`` its last one. Without
    validation rows every round is fitted and kept, with no error to report."""
    scaled = scaled_splits(spark, tables_dir)[2]
    train, validation = (mo.training_rows(scaled.where(F.col("split") == s), "weight_share", fo.MODEL_FEATURES).persist()
                         for s in ("train", "validation"))
    try:
        _, losses, best = mo.fit_until_stalled(train, validation, "weight_share", patience, **boosted)
    finally:
        train.unpersist()
        validation.unpersist()
    rows = [(i, loss, i <= best, i == best) for i, loss in enumerate(losses or [None] * best, start=1)]
    return spark.createDataFrame(rows, "round int, validation_rmse double, kept boolean, best_round boolean")


def _attribution_sample(run: Comparison) -> DataFrame:
    val = run.scaled.where(F.col("split") == "validation")
    return ev.seeded_sample(val, SAMPLE_SIZE, SAMPLE_SEED)


def _native(spark: SparkSession, run: Comparison, name: str) -> DataFrame:
    model = run.models[name]
    if isinstance(model, mo.LinearFit):
        return ex.vector_importances(spark, run.inputs, [abs(b) for b in model.coefficients])
    if name == "boosted_trees":
        nodes, _ = ex.node_table(spark, model)
        return ex.split_counts(nodes, run.inputs)
    return ex.vector_importances(spark, run.inputs, model.featureImportances.toArray())


def native_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winner's own importances: split counts (boosted trees), impurity gain
    (forest) or absolute coefficients (least squares)."""
    run = compare(spark, tables_dir)
    return _native(spark, run, run.winner).withColumn("model", F.lit(run.winner))


def shap_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute SHAP value per input of the least-squares model on the
    attribution sample (the sample is its own background)."""
    run = compare(spark, tables_dir)
    return mo.linear_shap_means(_attribution_sample(run), run.models["linear"])


def _best_tree(run: Comparison) -> str:
    order = {m: i for i, m in enumerate(mo.MODEL_ORDER)}
    trees = run.metrics.where(F.col("model").isin("boosted_trees", "random_forest")
                              & (F.col("split") == run.split_used)).collect()
    return min(trees, key=lambda r: (r["rmse"], order[r["model"]]))["model"]


def _tree_shap(spark: SparkSession, run: Comparison, name: str) -> DataFrame:
    nodes, weights = ex.node_table(spark, run.models[name])
    return ex.mean_abs_shap(_attribution_sample(run), nodes, weights, run.inputs,
                            average=(name == "random_forest")).drop("position")


def shap_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute TreeSHAP value per input of the better tree model (the
    winner when a tree model wins) on the attribution sample."""
    run = compare(spark, tables_dir)
    name = run.winner if run.winner != "linear" else _best_tree(run)
    return _tree_shap(spark, run, name).withColumn("model", F.lit(name))


def winner_importance(spark: SparkSession, run: Comparison) -> DataFrame:
    """SHAP importances of the winner on the attribution sample, or its native
    importances when there are no validation rows to explain."""
    if _attribution_sample(run).isEmpty():
        return _native(spark, run, run.winner)
    if run.winner == "linear":
        return mo.linear_shap_means(_attribution_sample(run), run.models["linear"])
    return _tree_shap(spark, run, run.winner)


def top_features(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most important inputs of the winning model, largest first."""
    run = compare(spark, tables_dir)
    return ev.top_k(winner_importance(spark, run), k).select("rank", "feature", "importance")


def predict_share(spark: SparkSession, tables_dir: str,
                  target_month: dt.date = PREDICTION_MONTH,
                  scale_at_predict: bool = True) -> DataFrame:
    """Next-month share per product and route from the winning model, as a fraction.

    The scoring rows are scaled with the fitted scaler before scoring, and the
    prediction is mapped back from the scaled share axis. ``scale_at_predict=False``
    scores the unscaled rows and returns the raw model output instead (a model
    trained on scaled inputs then sees inputs in other units, so its output has
    no share meaning; kept for comparison with runs made that way)."""
    run = compare(spark, tables_dir)
    future = fc.future_frame(run.features, target_month)
    rows = run.scaler.transform(future) if scale_at_predict else future
    scored = _prediction_frame(run, run.winner, mo.assemble(rows, run.inputs))
    pred = (run.scaler.inverse("weight_share", F.col("prediction")) if scale_at_predict
            else F.col("prediction"))
    return scored.select(*KEYS, "source_date", pred.alias("pred_share"),
                         F.lit(run.winner).alias("model"))


def forecast_route_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run: the predicted leading product per route next month, written
    as headed comma-separated text to the ``forecast_route_leaders`` folder."""
    leaders = fc.top_per_route(predict_share(spark, tables_dir))
    out = output_path(spark, tables_dir, "forecast_route_leaders")
    fc.write_csv(leaders.select(*ROUTE, fc.month_text("date").alias("date"), "product",
                                fc.plain_decimal_text("pred_share").alias("pred_share")), out)
    return leaders


def write_forecast_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest-month leader per route as headed CSV and read it back as text."""
    leaders = top_product_per_route(spark, tables_dir)
    out = output_path(spark, tables_dir, "route_leaders_csv")
    fc.write_csv(leaders.select(*ROUTE, fc.month_text("date").alias("date"), "product",
                                fc.plain_decimal_text("weight_share").alias("weight_share")), out)
    return (spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))


def _next_month_run(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                    forest: dict | None = None):
    """The next-calendar-month models: scores, metrics, features, scaler, models and facts of the fit.

    Models are saved with the shipment lines and settings they were fitted on. They are
    fitted only if none are saved for the current ones, by this or an earlier process."""
    boosted = dict(boosted or {})
    forest = dict(forest or {})
    key = ("next_month", spark.sparkContext.applicationId, tables_dir,
           table_version(spark, tables_dir, "shipments"),
           tuple(sorted(boosted.items())), tuple(sorted(forest.items())))
    if key in _RUNS:
        return _RUNS[key]
    feats = feature_frame(spark, tables_dir)
    # a route's age to date: its span over the whole panel would reveal later months
    first_month = F.min("date").over(Window.partitionBy(*ROUTE))
    feats = feats.withColumn("route_maturity", F.datediff("date", first_month) / F.lit(30.0))
    lines, input_lines = model_store.content_version(read_shipments(spark, tables_dir), PANEL_INPUTS)
    settings = json.dumps([mo.BOOSTED_PARAMS | boosted, mo.FOREST_PARAMS | forest, fo.MODEL_FEATURES])
    version, store = f"{lines} {settings}", output_path(spark, tables_dir, "share_models")
    saved = model_store.load_models(spark, store, version)
    if saved is None:
        fitted = _fit_next_month(feats, boosted, forest)
        model_store.save_models(spark, store, version, *fitted, {"input_lines": input_lines})
        saved = model_store.load_models(spark, store, version)
    models, scaler, scores, facts = saved
    metrics = _collected_metrics(spark, scores.where(F.col("model") != "naive").drop("label_month"))
    _RUNS[key] = (scores, metrics, feats, scaler, models, facts)
    return _RUNS[key]


def _next_month_labels(feats: DataFrame) -> DataFrame:
    """Feature rows with their share in the next month, split by that month."""
    labelled = next_month_label_frame(feats).where(F.col("next_share").isNotNull())
    return ev.temporal_split(labelled, date_col="label_month")


def _next_month_inputs(labelled: DataFrame, scaler: FittedScaler) -> DataFrame:
    """Scaled rows with assembled inputs and next month's share, as a percentage, for label."""
    scaled = scaler.transform(labelled).withColumn("label", F.col("next_share") * F.lit(100.0))
    return checkpoint(mo.assemble(scaled, fo.MODEL_FEATURES))


def _fit_next_month(feats: DataFrame, boosted: dict, forest: dict) -> tuple[dict, FittedScaler, DataFrame]:
    """Fit all candidates on next month's shares; returns them with their scaler and scores."""
    labelled = _next_month_labels(feats)
    scaler = DomainScaler().fit(labelled.where(F.col("split") == "train"))
    scaled = _next_month_inputs(labelled, scaler)
    models = fit_models(scaled.where(F.col("split") == "train"), "label", boosted, forest)
    parts = []
    for name, model in models.items():
        scored = _prediction_frame_for(model, scaled)
        parts.append(scored.select(F.lit(name).alias("model"), "split", "label_month",
                                   (F.col("label") / 100.0).alias("label"),
                                   (F.col("prediction") / 100.0).alias("prediction")))
    # same-as-last-month baseline in share units (the scaled share is a percentage)
    parts.append(scaled.select(F.lit("naive").alias("model"), "split", "label_month",
                               (F.col("label") / 100.0).alias("label"),
                               (F.col("weight_share") / 100.0).alias("prediction")))
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    return models, scaler, scores


def _prediction_frame_for(model, frame: DataFrame) -> DataFrame:
    if isinstance(model, mo.LinearFit):
        return frame.withColumn("prediction", model.prediction())
    return model.transform(frame)


def next_month_share_model(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                           forest: dict | None = None) -> DataFrame:
    """The three regressors trained to predict next calendar month's share.

    Each row's label is its series' share in the next month (rows whose route
    has no panel row then are dropped); rows are split by the label's month,
    route age is counted to the row's month, the scaler is fitted on training
    rows only, and metrics are reported in share units, with the winner marked."""
    metrics = _next_month_run(spark, tables_dir, boosted, forest)[1]
    best = ev.select_best(metrics, mo.MODEL_ORDER)
    return ev.comparison_report(metrics, best, len(mo.MODEL_ORDER), len(fo.MODEL_FEATURES))


def next_month_forecast(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                        forest: dict | None = None) -> DataFrame:
    """Every product's expected share of its route in the month after the data ends.

    The best of the next-month regressors scores the latest month's rows. ``date``,
    ``month``, ``quarter`` and ``t`` are those of the forecast month; all other panel columns
    describe the latest one. ``pred_share`` is a fraction, ``is_leader`` marks the highest on
    each route (the first product code among equals), ``model`` and ``rmse`` name the winner
    and its error on the deciding split. The rows are also written as headed
    comma-separated text."""
    _, metrics, feats, scaler, models, _ = _next_month_run(spark, tables_dir, boosted, forest)
    best = ev.select_best(metrics, mo.MODEL_ORDER).first()
    latest = latest_period(feats)
    inputs = mo.assemble(scaler.transform(latest), fo.MODEL_FEATURES)
    scored = _prediction_frame_for(models[best["model"]], inputs).select(
        *KEYS, (F.col("prediction") / 100.0).alias("pred_share"))
    after = F.add_months("date", 1)
    first = Window.partitionBy(*ROUTE).orderBy(F.desc("pred_share"), "product")
    rows = latest.join(scored, KEYS).withColumns({
        "date": after, "month": F.month(after), "quarter": F.quarter(after), "t": F.col("t") + 1,
        "is_leader": F.row_number().over(first) == 1,
        "model": F.lit(best["model"]), "rmse": F.lit(best["rmse"])})
    forecast = checkpoint(rows.select(*feats.columns, "pred_share", "is_leader", "model", "rmse"))
    fc.write_csv(forecast, output_path(spark, tables_dir, "next_month_forecast"))
    return forecast


def explain_forecast(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                     forest: dict | None = None) -> DataFrame:
    """What each model input adds to every forecast of ``next_month_forecast``, as a share fraction.

    A row's contributions and ``base_value`` add up to its ``pred_share``. For least squares the
    base is the mean forecast of the deciding split and an input adds its coefficient times its
    distance from the mean there. For trees the base is the forecast with no input known, and
    inputs add their Shapley values. ``value`` is the input in the forecast row. The models see
    month, quarter and time index of the month before, as in training."""
    _, metrics, feats, scaler, models, _ = _next_month_run(spark, tables_dir, boosted, forest)
    best = ev.select_best(metrics, mo.MODEL_ORDER).first()
    model, names = models[best["model"]], fo.MODEL_FEATURES
    rows = checkpoint(scaler.transform(latest_period(feats)).withColumn("_rid", F.monotonically_increasing_id()))
    if isinstance(model, mo.LinearFit):
        deciding = scaler.transform(_next_month_labels(feats).where(F.col("split") == best["split_used"]))
        means = deciding.agg(*[F.avg(f).alias(f) for f in names]).first()
        base = model.intercept + sum(b * means[f] for f, b in zip(names, model.coefficients))
        added = rows.select("_rid", F.inline(F.array(*[
            F.struct(F.lit(f).alias("feature"), (F.lit(b) * (F.col(f) - F.lit(means[f]))).alias("phi"))
            for f, b in zip(names, model.coefficients)])))
    else:
        nodes, weights = ex.node_table(spark, model)
        average = best["model"] == "random_forest"
        base = ex.ensemble_base(nodes, weights, average)
        added = ex.row_shap(rows, nodes, weights, names, average, tree_groups=1)
    keyed = rows.select("_rid", "product", *ROUTE, F.add_months("date", 1).alias("date")).join(added, "_rid").select(
        *KEYS, F.col("feature").alias("input"), (F.col("phi") / 100.0).alias("contribution"))
    inputs = next_month_forecast(spark, tables_dir, boosted, forest).select(*KEYS, "pred_share", F.inline(F.array(*[
        F.struct(F.lit(f).alias("input"), F.col(f).cast("double").alias("value")) for f in names])))
    return inputs.join(keyed, [*KEYS, "input"]).select(
        *KEYS, "input", "value", "contribution", F.lit(base / 100.0).alias("base_value"), "pred_share")


def saved_share_models(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                       forest: dict | None = None) -> DataFrame:
    """The saved next-month models for the current shipment lines, fitted first if there are none.

    Per candidate: the input's lines, its training rows and their latest label month, its error
    in share units on the deciding split, and whether it wins. Models of earlier inputs are kept
    and serve again if that input returns."""
    scores, metrics, *_, facts = _next_month_run(spark, tables_dir, boosted, forest)
    best = ev.select_best(metrics, mo.MODEL_ORDER).first()
    fitted_on = scores.where("split = 'train' and model != 'naive'").groupBy("model").agg(
        F.count(F.lit(1)).alias("train_rows"), F.max("label_month").alias("last_label_month"))
    return metrics.where(F.col("split") == best["split_used"]).join(fitted_on, "model", "left").select(
        "model", F.lit(facts["input_lines"]).cast("long").alias("input_lines"), "train_rows", "last_label_month",
        "rmse", (F.col("model") == best["model"]).alias("is_best"))


def tune_share_models(spark: SparkSession, tables_dir: str, boosted_grid=BOOSTED_GRID,
                      forest_grid=FOREST_GRID) -> DataFrame:
    """Errors of the next-month share models under other settings, with the best one marked.

    All settings are fitted on the training rows. The lowest error on the validation month
    wins; without such rows the test month decides, else the training months. ``setting``
    lists all parameters as JSON, ``shipped`` marks those that the other jobs use."""
    _, _, feats, scaler, shipped, _ = _next_month_run(spark, tables_dir)
    rows = _next_month_inputs(_next_month_labels(feats), scaler)
    splits = [r["split"] for r in rows.select("split").distinct().collect()]
    train = mo.training_rows(rows.where(F.col("split") == "train"), "label", fo.MODEL_FEATURES).persist()

    def errors(model) -> dict:
        miss = F.col("label") - F.col("prediction")
        found = _prediction_frame_for(model, rows).groupBy("split").agg(F.sqrt(F.avg(miss * miss)) / 100.0)
        return dict(map(tuple, found.collect()))

    def boosted(changes: dict) -> list[tuple]:
        """A fit's first rounds are those of a shorter fit, so half of them are a setting too."""
        params = mo.BOOSTED_PARAMS | changes
        model = mo.boosted_trees(**params).fit(train) if changes else shipped["boosted_trees"]
        losses = {s: model.evaluateEachIteration(rows.where(F.col("split") == s), "squared") for s in splits}
        return [("boosted_trees", params | {"maxIter": n}, not changes and n == params["maxIter"],
                 {s: float(losses[s][n - 1]) ** 0.5 / 100.0 for s in splits})
                for n in (params["maxIter"] // 2, params["maxIter"])]

    def forest(changes: dict) -> list[tuple]:
        params = mo.FOREST_PARAMS | changes
        model = mo.fit_forest(train, **params) if changes else shipped["random_forest"]
        return [("random_forest", params | {"minSplitRows": mo.MIN_SPLIT_ROWS}, not changes, errors(model))]

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            fits = [pool.submit(boosted, c) for c in ({}, *boosted_grid)] + [pool.submit(forest, c) for c in ({}, *forest_grid)]
            tried = [row for fit in fits for row in fit.result()]
    finally:
        train.unpersist()
    tried.append(("linear", {"intercept": True, "rcond": mo.LEAST_SQUARES_RCOND}, True, errors(shipped["linear"])))
    deciding = next(s for s in ("validation", "test", "train") if s in splits)
    best = min(range(len(tried)), key=lambda i: tried[i][3][deciding])
    return spark.createDataFrame(
        [(name, json.dumps(params, sort_keys=True), used, *[found.get(s) for s in ("train", "validation", "test")], i == best)
         for i, (name, params, used, found) in enumerate(tried)],
        "model string, setting string, shipped boolean, train_rmse double, validation_rmse double, test_rmse double, "
        "is_best boolean")


def forecast_backtest_by_model(spark: SparkSession, tables_dir: str, boosted: dict | None = None,
                               forest: dict | None = None) -> DataFrame:
    """Next-month error per label month for each regressor of the next-month model
    and for the same-as-last-month baseline, in share units: rows, RMSE, MAE."""
    scores = _next_month_run(spark, tables_dir, boosted, forest)[0]
    e = F.col("label") - F.col("prediction")
    return scores.groupBy("model", "label_month").agg(
        F.first("split").alias("split"),
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

_SPLIT_CTES = _FEATURE_CTES + """,
feat AS (
  SELECT p.*, coalesce(a.product_avg_share, 0) AS product_avg_share,
         lag(p.weight_share, 1, 0.0) OVER (PARTITION BY p.origin_city, p.destination_city, p.product
                                             ORDER BY p.date) AS lag1_share,
         CASE WHEN p.date <= DATE '2024-11-30' THEN 'train'
              WHEN p.date <= DATE '2024-12-31' THEN 'validation' ELSE 'test' END AS split
  FROM panel p LEFT JOIN (SELECT product, date, avg(weight_share) AS product_avg_share
                          FROM panel GROUP BY product, date) a USING (product, date)
),
scores AS (
  SELECT 'lag1' AS model, split, weight_share AS label, lag1_share AS prediction FROM feat
  UNION ALL SELECT 'ma3', split, weight_share, coalesce(weight_share_ma3, 0) FROM feat
  UNION ALL SELECT 'peer', split, weight_share, product_avg_share FROM feat
),
metrics AS (
  SELECT model, split,
         sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
         avg(abs(label - prediction)) AS mae,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN sum((label - ml) * (label - ml)) = 0
                THEN CASE WHEN sum((label - prediction) * (label - prediction)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((label - prediction) * (label - prediction)) / sum((label - ml) * (label - ml)) END AS r2,
         100 * avg(abs(label - prediction) / greatest(label, 1e-8)) AS mape,
         count(*) AS samples
  FROM (SELECT *, avg(label) OVER (PARTITION BY model, split) AS ml FROM scores)
  GROUP BY model, split
),
deciding AS (
  SELECT split FROM metrics
  ORDER BY CASE split WHEN 'validation' THEN 1 WHEN 'test' THEN 2 ELSE 3 END LIMIT 1
),
best AS (
  SELECT m.model, m.split AS split_used, m.rmse FROM metrics m JOIN deciding USING (split)
  ORDER BY m.rmse, CASE m.model WHEN 'lag1' THEN 1 WHEN 'ma3' THEN 2 ELSE 3 END LIMIT 1
)
"""

TEMPORAL_SPLIT_SQL = _SPLIT_CTES + "SELECT product, origin_city, destination_city, date, split FROM feat"

SPLIT_SUMMARY_SQL = _SPLIT_CTES + """
SELECT split, count(*) AS rows, min(date) AS first_month, max(date) AS last_month
FROM feat GROUP BY split
"""

REGRESSION_METRICS_SQL = _SPLIT_CTES + "SELECT * FROM metrics WHERE model = 'lag1'"

SELECT_BEST_MODEL_SQL = _SPLIT_CTES + "SELECT * FROM best"

MODEL_COMPARISON_REPORT_SQL = _SPLIT_CTES + """
SELECT m.*, m.model = (SELECT model FROM best) AS is_best,
       CAST(3 AS INTEGER) AS models_compared, CAST(1 AS INTEGER) AS features_count
FROM metrics m
"""

FUTURE_FRAME_SQL = _SPLIT_CTES + """
SELECT product, origin_city, destination_city, DATE '2025-02-01' AS date, date AS source_date,
       CAST(2 AS INTEGER) AS month, CAST(1 AS INTEGER) AS quarter,
       CAST((2025 - (SELECT min(year(date)) FROM panel)) * 12 + 2 AS INTEGER) AS t,
       weight_share, lag1_share
FROM feat WHERE date = (SELECT max(date) FROM panel)
"""

SELECT_MODEL_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i + 1}, '{f}', TRUE)" for i, f in enumerate(fo.MODEL_FEATURES)) + \
    ") AS t(position, feature, present)"
