"""The impact of late lines equals a comparison of two whole panels for each load."""

import os
import re

import duckdb
import pytest

from frames import duck
from sharecast.operators import cleaning, late_lines
from sharecast.plans import panel_jobs, quality_jobs


def panel(lines):
    con = duckdb.connect()
    con.register("shipments", lines)
    rows = con.execute(panel_jobs.SHARE_PANEL_SQL).fetchall()
    return {r[:4]: r[4:] for r in rows}


def differs(a, b, limits=(1e-3, 1e-3, 1e-3, 1e-3, 1e-12, 1e-12)):
    def far(x, y, limit):
        return (x is None) != (y is None) if x is None or y is None else abs(x - y) >= limit
    return any(map(far, a, b, limits)) or a[6:] != b[6:]


def replayed(tables):
    """Two panels per load, built from all lines."""
    con = duck(tables)
    lines = con.execute("SELECT * FROM shipments").to_arrow_table()
    con.register("lines", lines)
    order = [r[0] for r in con.execute("""
        SELECT batch_id FROM (SELECT batch_id FROM lines UNION SELECT batch_id FROM shipment_batches)
        LEFT JOIN shipment_batches m USING (batch_id) ORDER BY m.received_at IS NULL, m.received_at, batch_id""").fetchall()]
    late = "(coalesce(date_diff('day', try_cast(date AS DATE), CAST(loaded_at AS DATE)) > 31, false))"
    found = set()
    for i, load in enumerate(order):
        known = ", ".join(map(str, order[:i + 1]))
        after = panel(con.execute(f"SELECT * FROM lines WHERE batch_id IN ({known})").to_arrow_table())
        before = panel(con.execute(f"SELECT * FROM lines WHERE batch_id IN ({known}) AND NOT (batch_id = {load} AND {late})")
                       .to_arrow_table())
        both = after.keys() & before.keys()
        found.add((load, len(after.keys() - both), len(before.keys() - both),
                   sum(differs(after[k], before[k]) for k in both), sum(after[k][6] != before[k][6] for k in both)))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_impact_equals_whole_panels_with_and_without_late_lines(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = quality_jobs.late_line_impact(spark, tables).collect()
    assert {(r[0], *r[2:]) for r in rows} == replayed(tables)
    summary = {r["batch_id"]: r["late_lines"] for r in quality_jobs.late_line_summary(spark, tables).collect()}
    assert {r["batch_id"]: r["late_lines"] for r in rows} == {r["batch_id"]: summary.get(r["batch_id"], 0) for r in rows}


def test_credit_lines_remove_rows_and_loads_without_lines_have_zeros(spark):
    """Made-up lines: load 2 brings a late credit that takes the market below its minimum size."""
    lines = spark.createDataFrame(
        [(1, "GEN", "AAA", "BBB", "2024-01-05", 30000.0, "2024-01-06"), (2, "GEN", "AAA", "BBB", "2024-01-05", -9000.0, "2024-03-01"),
         (3, "GEN", "AAA", "BBB", "2024-01-09", 9000.0, "2024-04-01")],
        "batch_id long, product string, origin_city string, destination_city string, date string, "
        "benchmark_actual_weight double, loaded_at string").selectExpr(
        "*", "0d benchmark_chargeable_weight", "0d benchmark_revenue")
    clean = cleaning.clean_lines(lines, carry=("batch_id", "loaded_at"), keep_day=True)
    loads = spark.sql("SELECT id batch_id, 1 unlisted, CAST(null AS timestamp_ntz) received_at FROM range(1, 5)")
    got = late_lines.late_line_impact(clean, loads, 25000.0, 0.02).orderBy("batch_id").collect()
    assert [tuple(r) for r in got] == [(1, 0, 0, 0, 0, 0), (2, 1, 0, 1, 0, 0), (3, 1, 1, 0, 0, 0), (4, 0, 0, 0, 0, 0)]


def test_panels_with_and_without_late_lines_are_not_shuffled_apart(spark):
    """Made-up lines: one load, all of it late."""
    lines = spark.sql("""SELECT 1L batch_id, 'GEN' product, 'AAA' origin_city, 'BBB' destination_city, '2024-01-05' date,
        30000d benchmark_actual_weight, 0d benchmark_chargeable_weight, 0d benchmark_revenue, '2024-03-01' loaded_at""")
    clean = cleaning.clean_lines(lines, carry=("batch_id", "loaded_at"), keep_day=True)
    loads = spark.sql("SELECT 1L batch_id, 1 unlisted, CAST(null AS timestamp_ntz) received_at")
    impact = late_lines.late_line_impact(clean, loads, 25000.0, 0.02)
    plan = impact._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(batch_id" in plan
    assert not re.search(r"hashpartitioning\(batch_id#\d+L?, (with_late|product)", plan)
    assert [tuple(r) for r in impact.collect()] == [(1, 1, 1, 0, 0, 0)]
