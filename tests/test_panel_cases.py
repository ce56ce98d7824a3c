"""Hand-worked cases for cleaning, trends, competition, routes, quartiles and scaling,
plus properties and plan checks of the share and feature panels."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharecast.operators import cleaning, features as fo, panel as po
from sharecast.operators.quantiles import approx_column_stats, column_stats, group_quantiles
from sharecast.operators.scaling import DomainScaler, SimpleScaler, robust_then_minmax
from sharecast.plans.panel_jobs import build_panel
from sharecast.sources.schemas import SHIPMENTS

D = dt.date


def _raw(spark, rows):
    """Raw shipment lines from (product, origin, destination, day, actual, chargeable, revenue).

    The lines and codes are made up for the tests."""
    full = [(i, 1, None, p, o, d, day, a, c, r, 1, None, dt.datetime(2024, 2, 1))
            for i, (p, o, d, day, a, c, r) in enumerate(rows)]
    return spark.createDataFrame(full, SHIPMENTS)


def test_cleaning_and_aggregation_case(spark):
    # made-up shipment lines for the test, with missing keys, a token and long codes
    rows = [
        ("GEN", "AMS", "JFK", "2024-01-05", 10.0, 12.0, 100.0),
        ("GEN", "AMS", "JFK", "2024-01-20", 20.0, None, 200.0),
        ("PHA", "AMS", "JFK", "2024-01-09", None, None, None),
        (None, "AMS", "JFK", "2024-01-05", 5.0, 5.0, 5.0),
        ("GEN", "AMS", "JFK", None, 5.0, 5.0, 5.0),
        ("GEN", "NA", "JFK", "2024-01-05", 99.0, 99.0, 99.0),
        ("GEN", "AMST", "JFK", "2024-01-05", 99.0, 99.0, 99.0),
        ("GEN", "AM", "JFK", "2024-01-05", 25.0, 25.0, 50.0),
    ]
    panel = po.share_panel(cleaning.clean_lines(_raw(spark, rows)), market_size=25)
    got = {r["product"]: r for r in fo.yield_ratios(panel).collect()}
    assert set(got) == {"GEN", "PHA"}
    g, p = got["GEN"], got["PHA"]
    assert (g["date"], g["benchmark_actual_weight"], g["benchmark_chargeable_weight"],
            g["benchmark_revenue"], g["weight_share"]) == (D(2024, 1, 1), 30.0, 12.0, 300.0, 1.0)
    assert (p["benchmark_actual_weight"], p["weight_share"], p["product_trend"]) == (0.0, 0.0, "not_present")
    assert (p["revenue_per_kg"], p["revenue_per_chargeable_kg"], p["chargeability_ratio"]) == (0.0, 0.0, 0.0)


def test_invalid_day_fails(spark):
    rows = [("GEN", "AMS", "JFK", "2024-13-45", 1.0, 1.0, 1.0)]
    with pytest.raises(Exception):
        cleaning.clean_lines(_raw(spark, rows)).collect()


def test_one_series_with_all_trend_labels(spark):
    months = [D(2024, m, 1) for m in (1, 2, 4, 5, 7, 8, 9, 11, 12)]   # gaps must not matter
    shares = [0.5, 0.51, 0.6, 0.3, 0.0, 0.0, 0.0, 0.0, 0.2]
    df = spark.createDataFrame(
        [("GEN", "AMS", "JFK", m, s, 0.0, 0.0) for m, s in zip(months, shares)],
        "product string, origin_city string, destination_city string, date date, "
        "weight_share double, share_revenue double, benchmark_revenue double")
    df = df.withColumns({"benchmark_actual_weight": F.col("weight_share"),
                         "benchmark_chargeable_weight": F.lit(0.0)})
    out = fo.seasonality(fo.lags(po.trend_history(df, 0.02))).orderBy("date").collect()
    ma3 = [None, 0.5, 0.505, 0.536667, 0.47, 0.45, 0.3, None, None]
    labels = ["new", "stable", "growth", "decline", "disappeared", "disappeared", "disappeared",
              "not_present", "new"]
    counts = [None, None, 2, 3, 3, 2, 1, 0, 0]
    lag1 = [0, 0.5, 0.51, 0.6, 0.3, 0, 0, 0, 0]
    roll = [0.5, 0.505, 0.536667, 0.47, 0.3, 0.1, 0, 0, 0.066667]
    for r, h, lab, c, lg, rl in zip(out, ma3, labels, counts, lag1, roll):
        assert (r["weight_share_ma3"] is None) == (h is None)
        if h is not None:
            assert math.isclose(r["weight_share_ma3"], h, abs_tol=1e-6)
        assert r["product_trend"] == lab
        assert r["active_count_ma3"] == c
        assert math.isclose(r["lag1_share"], lg, abs_tol=1e-12)
        assert math.isclose(r["ma3_share_wt"], rl, abs_tol=1e-6)


def _market(spark, weights, month=D(2024, 1, 1)):
    rows = [(f"P{i}", "AMS", "JFK", month, float(w), float(w), float(w)) for i, w in enumerate(weights)]
    totals = spark.createDataFrame(rows, "product string, origin_city string, destination_city string, "
                                         "date date, benchmark_actual_weight double, "
                                         "benchmark_chargeable_weight double, benchmark_revenue double")
    return po.market_shares(totals, 0)


def test_competition_with_a_tie(spark):
    out = fo.route_characteristics(fo.competition(_market(spark, [40, 40, 15, 4, 1]))).collect()
    ranks = sorted(r["product_rank"] for r in out)
    assert ranks == [1, 1, 2, 3, 4]
    assert sum(r["is_market_leader"] for r in out) == 2
    for r in out:
        assert math.isclose(r["market_concentration"], 0.3442, rel_tol=1e-12)
        assert math.isclose(r["top3_concentration"], 0.95, rel_tol=1e-12)
        assert r["route_diversity"] == 4


def test_route_growth_counts_rows(spark):
    totals = [100, 110, 120, 150, 220]
    rows = []
    for m, t in enumerate(totals, start=1):
        rows += [("A", "AMS", "JFK", D(2024, m, 1), t * 0.6, 0.0, 0.0),
                 ("B", "AMS", "JFK", D(2024, m, 1), t * 0.4, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "product string, origin_city string, destination_city string, "
                                     "date date, benchmark_actual_weight double, "
                                     "benchmark_chargeable_weight double, benchmark_revenue double")
    out = fo.route_characteristics(po.market_shares(df, 0)).collect()
    growth = {r["date"].month: round(r["route_growth_trend"], 9) for r in out}
    assert growth == {1: 0, 2: 0, 3: 0, 4: 0.5, 5: 1.0}
    assert all(math.isclose(r["route_maturity"], 121 / 30) for r in out)


def test_size_quartiles_interpolate_and_keep_ties(spark):
    vols = [10, 20, 20, 30, 40, 50, 60, 70]
    rows = [("GEN", f"O{i}", "JFK", D(2024, 1, 1), float(v), 0.0, 0.0) for i, v in enumerate(vols)]
    df = spark.createDataFrame(rows, "product string, origin_city string, destination_city string, "
                                     "date date, benchmark_actual_weight double, "
                                     "benchmark_chargeable_weight double, benchmark_revenue double")
    out = fo.peer_comparison(fo.route_characteristics(po.market_shares(df, 0))).collect()
    got = sorted((r["route_total_volume"], r["route_size_quartile"]) for r in out)
    assert [q for _, q in got] == [1, 1, 1, 2, 3, 3, 4, 4]
    same = spark.createDataFrame([(r[0], r[1].replace("O", "Q"), *r[2:]) for r in rows[:1]] +
                                 [("GEN", f"Q{i}", "JFK", D(2024, 1, 1), 5.0, 0.0, 0.0) for i in range(4)],
                                 df.schema)
    out2 = fo.peer_comparison(fo.route_characteristics(po.market_shares(same.where("benchmark_actual_weight = 5"), 0)))
    assert {r["route_size_quartile"] for r in out2.collect()} == {1}


def test_scaling_cases(spark):
    df = spark.createDataFrame([(1.0, 7.0, -5.0), (2.0, 7.0, 0.0), (4.0, 7.0, 9.0), (10.0, 7.0, 99.0)],
                               "x double, k double, benchmark_revenue double")
    mm = SimpleScaler(["x", "k"]).fit(df).transform(df).orderBy("x").collect()
    assert np.allclose([r["x"] for r in mm], [0, 11.111111, 33.333333, 100], atol=1e-6)
    assert [r["k"] for r in mm] == [0.0] * 4
    rob = robust_then_minmax(df, ["x"]).orderBy("x").collect()
    assert np.allclose([r["x"] for r in rob], [0, 11.111111, 33.333333, 100], atol=1e-6)
    st = column_stats(df, ["x"])["x"]
    med, iqr = st["quantiles"][1], st["quantiles"][2] - st["quantiles"][0]
    assert np.allclose([(v - med) / iqr for v in (1, 2, 4, 10)],
                       [-0.533333, -0.266667, 0.266667, 1.866667], atol=1e-6)
    logged = DomainScaler().fit(df).transform(df).orderBy("x").collect()
    assert np.allclose([r["benchmark_revenue"] for r in logged], [0, 0, 50, 100], atol=1e-9)
    fitted = SimpleScaler(["x"]).fit(df)
    back = df.select(fitted.inverse("x", fitted.column("x")).alias("y"), "x").collect()
    assert all(math.isclose(r["y"], r["x"], rel_tol=1e-12) for r in back)


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = np.random.default_rng(11)
    vals = np.concatenate([rng.integers(0, 5, 3000).astype(float), rng.normal(size=2000)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    st = column_stats(df, ["v"], probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy=100)["v"]
    want = np.quantile(vals, [0.1, 0.25, 0.5, 0.75, 0.9])
    assert np.allclose(st["quantiles"], want, atol=1e-12)
    approx = approx_column_stats(df, ["v"], accuracy=10000)["v"]
    sorted_vals = np.sort(vals)
    for q, p in zip(approx["quantiles"], (0.25, 0.5, 0.75)):
        lo, hi = np.searchsorted(sorted_vals, q, "left"), np.searchsorted(sorted_vals, q, "right")
        target = p * (len(vals) - 1)
        assert lo - 0.001 * len(vals) <= target <= hi + 0.001 * len(vals)


def test_shares_sum_to_one_and_ignore_partitioning(spark, tables_small):
    panel = build_panel(spark, tables_small)
    sums = panel.groupBy("origin_city", "destination_city", "date").agg(F.sum("weight_share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums.collect())
    raw = spark.read.parquet(os.path.join(tables_small, "shipments.parquet")).repartition(13)
    other = po.share_panel(cleaning.clean_lines(raw)).collect()
    key = lambda r: (r["product"], r["origin_city"], r["destination_city"], r["date"])
    a = {key(r): r for r in panel.collect()}
    b = {key(r): r for r in other}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["product_trend"] == b[k]["product_trend"]
        assert math.isclose(a[k]["weight_share"], b[k]["weight_share"], rel_tol=1e-9)


def test_panel_plans_stay_in_the_jvm_and_partitioned(spark, tables_small):
    for df in (build_panel(spark, tables_small), fo.feature_panel(build_panel(spark, tables_small))):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            # only a key-less global aggregate may gather into one partition
            if "Exchange SinglePartition" in line:
                assert "HashAggregate(keys=[]" in lines[i + 1], lines[i + 1]


def test_approximate_quartile_edges_stay_within_rank_tolerance(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    panel = fo.route_characteristics(build_panel(spark, tables))
    approx = {r["date"]: r["_edges"] for r in fo.size_quartile_edges(panel, 10000).collect()}
    volumes = {}
    for r in panel.select("date", "route_total_volume").collect():
        volumes.setdefault(r["date"], []).append(r["route_total_volume"])
    for month, vals in volumes.items():
        vals = sorted(vals)
        n = len(vals)
        for p, edge in zip((0.25, 0.5, 0.75), approx[month]):
            below = sum(1 for v in vals if v < edge)
            upto = sum(1 for v in vals if v <= edge)
            pos = p * (n - 1)
            assert below - 0.01 * n <= pos <= upto - 1 + 0.01 * n, (month, p, edge)


def test_exact_quantiles_with_a_tight_bracket_bound(spark):
    rng = np.random.default_rng(12)
    vals = rng.normal(size=4000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    st = column_stats(df, ["v"], accuracy=50)["v"]
    assert np.allclose(st["quantiles"], np.quantile(vals, [0.25, 0.5, 0.75]), atol=1e-12)


def test_quantiles_of_all_groups_match_numpy(spark):
    """Groups of 1 to 3,000 values with ties, nulls and weights, narrowed down roughly and finely."""
    rng = np.random.default_rng(13)
    groups = {g: np.round(rng.normal(size=n), 1 if g % 2 else 6) for g, n in enumerate([1, 2, 7, 90, 150, 3000])}
    rows = [(g, float(v), int(rng.integers(1, 4))) for g, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows + [(0, None, 5), (99, None, 1)], "g int, v double, n int")
    for accuracy in (20, 10000):
        for weight in (None, "n"):
            got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", (0.0, 0.3, 0.5, 1.0), accuracy, weight).collect()}
            assert got.keys() == groups.keys()
            for g in groups:
                vals = np.repeat(*np.array([(v, n if weight else 1) for h, v, n in rows if h == g]).T.astype(object).tolist())
                assert np.allclose(got[g]["quantiles"], np.quantile(vals.astype(float), [0, 0.3, 0.5, 1]), atol=1e-12)
                assert got[g]["non_null"] == len(vals)
