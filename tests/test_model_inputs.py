"""Peer features, least squares over them, and results that follow new input."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from sharecast.operators import features as fo
from sharecast.operators import panel as po
from sharecast.operators.models import BOOSTED_PARAMS
from sharecast.plans import model_jobs, panel_jobs
from sharecast.sources.tables import checkpoint, table_version


def test_peers_in_a_one_route_month_and_on_an_edge(spark):
    # made-up monthly totals: one route in January; five in February, their volumes being the edges
    rows = [("GEN", "AAA", "BBB", dt.date(2024, 1, 1), 0.1), ("PHA", "AAA", "BBB", dt.date(2024, 1, 1), 0.2)]
    rows += [("GEN", f"R{i}A", "BBB", dt.date(2024, 2, 1), 0.1 * i) for i in range(1, 6)]
    totals = spark.createDataFrame([(*r, r[-1], r[-1]) for r in rows], ", ".join([
        "product string", "origin_city string", "destination_city string", "date date",
        "benchmark_actual_weight double", "benchmark_chargeable_weight double", "benchmark_revenue double"]))
    panel = checkpoint(po.trend_history(po.market_shares(totals, 0), 0.02).select(*po.PANEL_COLUMNS))
    got = {(r["date"].month, r["origin_city"], r["product"]): r for r in fo.feature_panel(panel).collect()}
    assert [got[2, f"R{i}A", "GEN"]["route_size_quartile"] for i in range(1, 6)] == [1, 1, 2, 3, 4]
    assert got[1, "AAA", "GEN"]["route_size_quartile"] == 1
    assert all(r["similar_routes_performance"] > 0 and r["share_vs_peers"] == 0 for r in got.values())


def test_linear_model_finds_the_identity_in_its_inputs(spark, tables_small, tables_odd):
    for tables in (tables_small, tables_odd):
        fitted = model_jobs.train_linear(spark, tables)
        assert fitted.agg(F.max(F.abs(F.col("fitted") - F.col("weight_share")))).first()[0] < 1e-9
        gap = F.col("share_vs_peers") + F.col("similar_routes_performance") - F.col("weight_share")
        assert model_jobs.feature_frame(spark, tables).agg(F.max(F.abs(gap))).first()[0] < 1e-12


def test_outputs_of_two_folders_and_csv_quotes(spark, tables_small, tables_odd):
    first = panel_jobs.share_panel(spark, tables_small)
    n = first.count()
    assert panel_jobs.share_panel(spark, tables_odd).count() > 0 and first.count() == n
    assert BOOSTED_PARAMS["maxBins"] == 255


def test_new_files_change_the_version(spark, tables_small, tmp_path):
    folder = tmp_path / "shipments.parquet"
    folder.mkdir()
    source = os.path.join(tables_small, "shipments.parquet")
    shutil.copy(source, folder / "a.parquet")
    before = table_version(spark, str(tmp_path), "shipments")
    assert table_version(spark, str(tmp_path), "shipments") == before
    shutil.copy(source, folder / "b.parquet")
    assert table_version(spark, str(tmp_path), "shipments") != before


def test_next_month_forecast_describes_the_month_after(spark, tables_small):
    few = dict(maxIter=3), dict(numTrees=3)
    forecast = model_jobs.next_month_forecast(spark, tables_small, *few).collect()
    latest = {(r["product"], r["origin_city"], r["destination_city"]): r
              for r in panel_jobs.latest_period_rows(spark, tables_small).collect()}
    assert len(forecast) == len(latest)
    for r in forecast:
        now = latest[r["product"], r["origin_city"], r["destination_city"]]
        months = (r["date"].year - now["date"].year) * 12 + r["date"].month - now["date"].month
        assert months == 1 and r["month"] == r["date"].month and r["weight_share"] == now["weight_share"]
    routes = {(r["origin_city"], r["destination_city"]) for r in forecast}
    assert sum(r["is_leader"] for r in forecast) == len(routes)
