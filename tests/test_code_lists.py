"""Code-list checks on small made-up tables: matching is exact (case and spaces count)
and unknown codes or missing regions roll up to 'unknown'."""

import datetime as dt
import os
import tempfile

from sharecast.plans import report_jobs
from sharecast.sources.schemas import PRODUCTS, SHIPMENTS, STATIONS


def _tables(spark):
    # made-up stations, products and shipment lines for the test
    folder = tempfile.mkdtemp(prefix="codes-")
    stations = [("AAA", "Alpha", "XA", "North", True, 0, None),
                ("BBB", "Beta", "XB", None, False, 60, None)]
    products = [("GEN", "General", "general", False, None, "notes")]
    lines = [("GEN", "AAA", "BBB", 10.0), ("GEN", "AAA", "CCC", 5.0), ("gen", "AAA", "BBB", 1.0),
             ("GEN", " AA", "BBB", 2.0), ("XYZ", "AAA", "BBB", None)]
    ships = [(i, 1, None, p, o, d, "2024-03-05", w, w, w, 1, None, dt.datetime(2024, 3, 6))
             for i, (p, o, d, w) in enumerate(lines)]
    spark.createDataFrame(stations, STATIONS).write.parquet(os.path.join(folder, "stations.parquet"))
    spark.createDataFrame(products, PRODUCTS).write.parquet(os.path.join(folder, "products.parquet"))
    spark.createDataFrame(ships, SHIPMENTS).write.parquet(os.path.join(folder, "shipments.parquet"))
    return folder


def test_unknown_codes_are_found_exactly(spark):
    folder = _tables(spark)
    got = {(r["role"], r["code"]): (r["lines"], r["weight"])
           for r in report_jobs.reference_code_check(spark, folder).collect()}
    assert got == {("destination", "CCC"): (1, 5.0), ("product", "gen"): (1, 1.0),
                   ("origin", " AA"): (1, 2.0), ("product", "XYZ"): (1, 0.0)}


def test_regions_of_unknown_codes_and_missing_regions_are_unknown(spark):
    folder = _tables(spark)
    got = {(r["origin_region"], r["destination_region"], r["product"]): r["weight"]
           for r in report_jobs.region_share_rollup(spark, folder).collect()}
    assert got[("North", "unknown", "GEN")] == 15.0      # BBB has no region, CCC is unknown
    assert got[("unknown", "unknown", "GEN")] == 2.0     # ' AA' is not a station code
