"""Versions of shipment records: small invented histories, and the current state of the test tables."""

import datetime as dt

from frames import assert_same, spark_frame
from sharecast.operators.quality import RECORD_FIELDS, record_history
from sharecast.plans import quality_jobs
from sharecast.sources.schemas import SHIPMENT_CORRECTIONS, SHIPMENTS


def day(n):
    return dt.datetime(2024, 5, n)


def history(spark, lines, corrections):
    """Versions as (id, version, product, weight, first day, last day)."""
    sent = [(i, batch, None, product, "AAA", "BBB", "2024-05-01", weight, None, None, None, None, day(at))
            for i, batch, product, weight, at in lines]
    changes = [(n, i, action, product, weight, None, None, day(at), None)
               for n, (i, action, product, weight, at) in enumerate(corrections)]
    rows = record_history(spark.createDataFrame(sent, SHIPMENTS), spark.createDataFrame(changes, SHIPMENT_CORRECTIONS))
    return sorted((r["shipment_id"], r["version"], r["product"], r["benchmark_actual_weight"], r["valid_from"].day,
                   r["valid_to"] and r["valid_to"].day) for r in rows.collect())


def test_versions_follow_lines_corrections_and_deletes(spark):
    lines = [(1, 1, "GEN", 5.0, 1), (1, 2, "GEN", 5.0, 3), (1, 3, "GEN", 7.0, 5),
             (2, 1, None, 5.0, 4), (2, 1, None, 5.0, 4), (3, 1, "GEN", 5.0, 2), (3, 2, "GEN", 6.0, 9),
             (4, 1, "GEN", 5.0, 6), (5, 1, "GEN", 1.0, 2), (5, 2, "GEN", 2.0, 2)]
    corrections = [(1, "update", "ECM", None, 4), (1, "update", "ECM", None, 8), (2, "update", None, 9.0, 1),
                   (3, "delete", None, None, 7), (4, "delete", None, None, 5), (5, "update", "PER", None, 2),
                   (6, "update", "PER", None, 2)]
    assert history(spark, lines, corrections) == [
        (1, 1, "GEN", 5.0, 1, 4), (1, 2, "ECM", 5.0, 4, 5), (1, 3, "ECM", 7.0, 5, None),
        (2, 1, None, 9.0, 4, None), (3, 1, "GEN", 5.0, 2, 7), (5, 1, "PER", 2.0, 2, None)]


def test_nothing_sent_has_no_history(spark):
    assert history(spark, [], []) == [] == history(spark, [], [(1, "update", "GEN", None, 1)])


def test_open_versions_are_the_current_records(spark, tables_odd):
    versions = quality_jobs.shipment_history(spark, tables_odd)
    columns = ["shipment_id", *RECORD_FIELDS]
    current = quality_jobs.apply_shipment_corrections(spark, tables_odd)
    assert_same(spark_frame(versions.where("valid_to is null").select(*columns)), spark_frame(current.select(*columns)))
    assert versions.where("valid_to <= valid_from").isEmpty()
