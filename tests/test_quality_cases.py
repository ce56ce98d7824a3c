"""Load audit statuses and correction rules on small made-up tables."""

import datetime as dt

from sharecast.operators import quality
from sharecast.sources.schemas import SHIPMENT_BATCHES, SHIPMENT_CORRECTIONS, SHIPMENTS

T = dt.datetime


def _lines(spark, rows):
    """(shipment_id, batch_id, product, origin, weight, loaded_at) -> shipment lines (made up)."""
    full = [(s, b, None, p, o, "JJJ", "2024-01-05", w, w, w, 1, None, t) for s, b, p, o, w, t in rows]
    return spark.createDataFrame(full, SHIPMENTS)


def test_every_audit_status(spark):
    # made-up manifest and lines for the test
    ships = _lines(spark, [(1, 10, "GEN", "AAA", 1.0, T(2024, 1, 6)), (2, 10, None, "AAA", 1.0, T(2024, 1, 6)),
                           (3, 11, "GEN", "AAAA", 1.0, T(2024, 1, 7)), (4, 12, "GEN", "AAA", 1.0, T(2024, 1, 8)),
                           (5, 99, "GEN", "AAA", 1.0, T(2024, 1, 9))])
    batches = spark.createDataFrame([(10, "f10", "daily_feed", T(2024, 1, 6), 2),
                                     (11, "f11", "daily_feed", T(2024, 1, 7), None),
                                     (12, "f12", "restatement", T(2024, 1, 8), 5),
                                     (13, "f13", "manual_upload", T(2024, 1, 9), 0)], SHIPMENT_BATCHES)
    got = {r["batch_id"]: (r["loaded_rows"], r["rejected_rows"], r["status"])
           for r in quality.audit_loads(ships, batches).collect()}
    assert got == {10: (2, 1, "ok"), 11: (1, 1, "undeclared"), 12: (1, 0, "mismatch"),
                   13: (0, 0, "ok"), 99: (1, 0, "missing_manifest")}


def test_correction_rules(spark):
    # made-up records and corrections for the test
    base = quality.latest_versions(_lines(spark, [
        (1, 10, "GEN", "AAA", 5.0, T(2024, 1, 6)), (1, 11, "PHA", "AAA", 6.0, T(2024, 1, 9)),
        (2, 10, "GEN", "AAA", 7.0, T(2024, 1, 6)), (3, 10, "GEN", "AAA", 8.0, T(2024, 1, 6))]))
    same = T(2024, 2, 1)
    corrections = spark.createDataFrame([
        (100, 1, "update", "EXP", None, None, None, same, None),
        (101, 1, "update", "MAL", 9.0, None, None, same, "later id wins the tie"),
        (102, 1, "update", None, None, None, 3.0, T(2024, 1, 20), None),
        (103, 2, "delete", None, None, None, None, T(2024, 2, 2), None),
        (104, 2, "update", "EXP", None, None, None, T(2024, 2, 3), None),
        (105, 42, "update", "EXP", None, None, None, T(2024, 2, 3), "no such record"),
    ], SHIPMENT_CORRECTIONS)
    live, orphans = quality.apply_corrections(base, corrections)
    got = {r["shipment_id"]: r for r in live.collect()}
    assert set(got) == {1, 3}
    one = got[1]
    assert (one["batch_id"], one["product"], one["benchmark_actual_weight"],
            one["benchmark_revenue"], one["corrections_applied"]) == (11, "MAL", 9.0, 3.0, 3)
    assert one["benchmark_chargeable_weight"] == 6.0
    assert got[3]["corrections_applied"] == 0 and got[3]["product"] == "GEN"
    assert [r["correction_id"] for r in orphans.collect()] == [105]
