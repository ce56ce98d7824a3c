"""Jobs that type, check, de-duplicate and correct raw shipment records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast import GRAIN
from sharecast.operators import cleaning, late_lines, quality
from sharecast.operators.panel import share_panel
from sharecast.plans.panel_jobs import MARKET_SIZE, SHARE_PANEL_CTES, TREND_THRESHOLD, build_panel
from sharecast.plans.panel_jobs import MISSING_TOKENS_SQL as _TOKENS
from sharecast.sources.tables import output_path, read_shipments, read_shipments_text, read_table, require_rows, write_table
from sharecast.streaming.refresh import ordered_loads


def ingest_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed copy of every raw line, written as the ``shipments_typed`` table,
    one folder per shipment month.

    Fails on empty input and on a day text that is neither missing nor valid."""
    raw = require_rows(read_shipments(spark, tables_dir), "shipments")
    return write_table(quality.typed_lines(raw), output_path(spark, tables_dir, "shipments_typed"),
                       partition_by=["date"])


def load_market_files(spark: SparkSession, files: str, target: str) -> DataFrame:
    """Load delivered market files, headed tab-separated text, into a typed shipment table.

    One row per line, repeats kept. Empty input fails the job."""
    lines = require_rows(read_shipments_text(spark, files), "market files")
    return write_table(lines, target)


def quarantine_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines share calculation would drop, with the reason, written to their own table."""
    raw = read_shipments(spark, tables_dir)
    return write_table(quality.quarantined_lines(raw), output_path(spark, tables_dir, "shipments_quarantine"))


def batch_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load against its manifest: present, declared and rejected lines and a status."""
    return quality.audit_loads(read_shipments(spark, tables_dir),
                               read_table(spark, tables_dir, "shipment_batches"))


def dedupe_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivered version of each shipment record."""
    return quality.latest_versions(read_shipments(spark, tables_dir))


def apply_shipment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records after corrections, written as the live table.

    Corrections that name no record are written to their own table for review."""
    raw = read_shipments(spark, tables_dir)
    base = quality.latest_versions(raw)
    corrections = read_table(spark, tables_dir, "shipment_corrections")
    live, orphans = quality.apply_corrections(base, corrections, raw.select("shipment_id"))
    write_table(orphans, output_path(spark, tables_dir, "unmatched_corrections"))
    return write_table(live, output_path(spark, tables_dir, "shipments_live"))


def shipment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each shipment record with its period of validity, written as a table.

    Any past report can be rebuilt from the versions that were valid at its time."""
    history = quality.record_history(read_shipments(spark, tables_dir),
                                     read_table(spark, tables_dir, "shipment_corrections"))
    return write_table(history, output_path(spark, tables_dir, "shipment_history"))


def restate_market_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares from the current, corrected records beside those first reported from raw lines.

    Raw lines count records that were sent again twice. A side is null where its panel has no
    such row. The restated panel is written as the ``restated_share_panel`` table."""
    current = cleaning.clean_lines(apply_shipment_corrections(spark, tables_dir))
    restated = write_table(share_panel(current, MARKET_SIZE, TREND_THRESHOLD),
                           output_path(spark, tables_dir, "restated_share_panel"))

    def side(panel: DataFrame, name: str) -> DataFrame:
        return panel.select(*GRAIN, F.col("weight_share").alias(f"{name}_share"),
                            F.col("product_trend").alias(f"{name}_trend"))

    both = side(build_panel(spark, tables_dir), "reported").join(side(restated, "restated"), list(GRAIN), "full")
    return both.select(*GRAIN, "reported_share", "restated_share", "reported_trend", "restated_trend")


def late_line_summary(spark: SparkSession, tables_dir: str, late_days: int = 31) -> DataFrame:
    """Per load, the clean lines that arrived more than ``late_days`` days after
    their shipment day: how many, their flown weight and the months they reopen.

    Late lines change closed months and the trailing history after them, so
    this sizes the recomputation each load causes. Two-level aggregation (load
    and month, then load) counts the months without a distinct aggregate."""
    clean = cleaning.clean_lines(read_shipments(spark, tables_dir), carry=("batch_id", "loaded_at"),
                                 keep_day=True)
    late = F.datediff(F.to_date("loaded_at"), F.col("day")) > late_days
    per_month = (clean.withColumn("_late", late)
                 .groupBy("batch_id", "date")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("_late"), F.lit(1))).alias("late_n"),
                      F.sum(F.when(F.col("_late"), F.col("benchmark_actual_weight"))).alias("late_w")))
    return per_month.groupBy("batch_id").agg(
        F.sum("n").alias("lines"),
        F.sum("late_n").alias("late_lines"),
        F.coalesce(F.sum("late_w"), F.lit(0.0)).alias("late_weight"),
        F.min(F.when(F.col("late_n") > 0, F.col("date"))).alias("earliest_late_month"),
        F.count(F.when(F.col("late_n") > 0, F.lit(1))).alias("months_reopened"))


def late_line_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, the panel rows and trend labels that its late lines add, remove or change.

    It compares the share panel as of the load with the same panel without the load's late
    lines. Loads without late lines have zeros."""
    shipments = read_shipments(spark, tables_dir)
    lines = cleaning.clean_lines(shipments, carry=("batch_id", "loaded_at"), keep_day=True)
    loads = ordered_loads(shipments, read_table(spark, tables_dir, "shipment_batches"))
    return late_lines.late_line_impact(lines, loads, MARKET_SIZE, TREND_THRESHOLD)


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

INGEST_SHIPMENTS_SQL = f"""
SELECT shipment_id, batch_id,
  CASE WHEN product IN ({_TOKENS}) THEN NULL ELSE product END AS product,
  CASE WHEN origin_city IN ({_TOKENS}) THEN NULL ELSE origin_city END AS origin_city,
  CASE WHEN destination_city IN ({_TOKENS}) THEN NULL ELSE destination_city END AS destination_city,
  CAST(date_trunc('month', CAST(strptime(CASE WHEN date IN ({_TOKENS}) THEN NULL ELSE date END,
                                         '%Y-%m-%d') AS DATE)) AS DATE) AS date,
  CASE WHEN isnan(benchmark_actual_weight) THEN NULL ELSE benchmark_actual_weight END AS benchmark_actual_weight,
  CASE WHEN isnan(benchmark_chargeable_weight) THEN NULL ELSE benchmark_chargeable_weight END AS benchmark_chargeable_weight,
  CASE WHEN isnan(benchmark_revenue) THEN NULL ELSE benchmark_revenue END AS benchmark_revenue,
  loaded_at
FROM shipments
"""

_REASON = f"""
  CASE WHEN (CASE WHEN product IN ({_TOKENS}) THEN NULL ELSE product END) IS NULL
         OR (CASE WHEN origin_city IN ({_TOKENS}) THEN NULL ELSE origin_city END) IS NULL
         OR (CASE WHEN destination_city IN ({_TOKENS}) THEN NULL ELSE destination_city END) IS NULL
         OR (CASE WHEN date IN ({_TOKENS}) THEN NULL ELSE date END) IS NULL THEN 'null_key'
       WHEN length(origin_city) > 3 OR length(destination_city) > 3 THEN 'long_code' END"""

QUARANTINE_SHIPMENTS_SQL = f"""
SELECT * FROM (
  SELECT shipment_id, batch_id, product, origin_city, destination_city, date,
         benchmark_actual_weight, loaded_at, {_REASON} AS reason
  FROM shipments) WHERE reason IS NOT NULL
"""

BATCH_LOAD_AUDIT_SQL = f"""
WITH per_batch AS (
  SELECT batch_id, count(*) AS loaded_rows,
         sum(CASE WHEN {_REASON} IS NOT NULL THEN 1 ELSE 0 END) AS rejected_rows
  FROM shipments GROUP BY batch_id
)
SELECT coalesce(m.batch_id, p.batch_id) AS batch_id, m.source, m.received_at, m.declared_rows,
       coalesce(p.loaded_rows, 0) AS loaded_rows, CAST(coalesce(p.rejected_rows, 0) AS BIGINT) AS rejected_rows,
       CASE WHEN m.batch_id IS NULL THEN 'missing_manifest'
            WHEN m.declared_rows IS NULL THEN 'undeclared'
            WHEN m.declared_rows <> coalesce(p.loaded_rows, 0) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM shipment_batches m FULL OUTER JOIN per_batch p ON m.batch_id = p.batch_id
"""

DEDUPE_SHIPMENTS_SQL = """
SELECT shipment_id, batch_id, awb, product, origin_city, destination_city, date,
       benchmark_actual_weight, benchmark_chargeable_weight, benchmark_revenue, pieces, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY loaded_at DESC, batch_id DESC,
        awb DESC NULLS LAST, product DESC NULLS LAST, origin_city DESC NULLS LAST,
        destination_city DESC NULLS LAST, date DESC NULLS LAST, benchmark_actual_weight DESC NULLS LAST,
        benchmark_chargeable_weight DESC NULLS LAST, benchmark_revenue DESC NULLS LAST,
        pieces DESC NULLS LAST) AS rn
      FROM shipments) WHERE rn = 1
"""

APPLY_SHIPMENT_CORRECTIONS_SQL = """
WITH base AS (""" + DEDUPE_SHIPMENTS_SQL + """),
c AS (SELECT * FROM shipment_corrections),
summary AS (
  SELECT shipment_id, max(CASE WHEN action = 'delete' THEN 1 ELSE 0 END) AS deleted,
         CAST(count(*) AS INTEGER) AS n FROM c GROUP BY shipment_id
),
last_p AS (SELECT shipment_id, new_product AS v FROM (SELECT *, row_number() OVER (
             PARTITION BY shipment_id ORDER BY corrected_at DESC, correction_id DESC) rn
           FROM c WHERE new_product IS NOT NULL) WHERE rn = 1),
last_a AS (SELECT shipment_id, new_actual_weight AS v FROM (SELECT *, row_number() OVER (
             PARTITION BY shipment_id ORDER BY corrected_at DESC, correction_id DESC) rn
           FROM c WHERE new_actual_weight IS NOT NULL) WHERE rn = 1),
last_c AS (SELECT shipment_id, new_chargeable_weight AS v FROM (SELECT *, row_number() OVER (
             PARTITION BY shipment_id ORDER BY corrected_at DESC, correction_id DESC) rn
           FROM c WHERE new_chargeable_weight IS NOT NULL) WHERE rn = 1),
last_r AS (SELECT shipment_id, new_revenue AS v FROM (SELECT *, row_number() OVER (
             PARTITION BY shipment_id ORDER BY corrected_at DESC, correction_id DESC) rn
           FROM c WHERE new_revenue IS NOT NULL) WHERE rn = 1)
SELECT b.shipment_id, b.batch_id, coalesce(lp.v, b.product) AS product, b.origin_city,
       b.destination_city, b.date,
       coalesce(la.v, b.benchmark_actual_weight) AS benchmark_actual_weight,
       coalesce(lc.v, b.benchmark_chargeable_weight) AS benchmark_chargeable_weight,
       coalesce(lr.v, b.benchmark_revenue) AS benchmark_revenue,
       b.loaded_at, coalesce(s.n, 0) AS corrections_applied
FROM base b
LEFT JOIN summary s USING (shipment_id)
LEFT JOIN last_p lp USING (shipment_id)
LEFT JOIN last_a la USING (shipment_id)
LEFT JOIN last_c lc USING (shipment_id)
LEFT JOIN last_r lr USING (shipment_id)
WHERE coalesce(s.deleted, 0) = 0
"""

RESTATE_MARKET_SHARES_SQL = f"""
SELECT product, origin_city, destination_city, date, a.weight_share AS reported_share,
       b.weight_share AS restated_share, a.product_trend AS reported_trend, b.product_trend AS restated_trend
FROM ({SHARE_PANEL_CTES} SELECT * FROM panel) a
FULL JOIN ({SHARE_PANEL_CTES.replace("FROM shipments", f"FROM ({APPLY_SHIPMENT_CORRECTIONS_SQL})")}
           SELECT * FROM panel) b
USING (product, origin_city, destination_city, date)
"""

LATE_LINE_SUMMARY_SQL = f"""
WITH keyed AS (
  SELECT batch_id, loaded_at, benchmark_actual_weight,
    CASE WHEN product IN ({_TOKENS}) THEN NULL ELSE product END AS product,
    CASE WHEN origin_city IN ({_TOKENS}) THEN NULL ELSE origin_city END AS origin_city,
    CASE WHEN destination_city IN ({_TOKENS}) THEN NULL ELSE destination_city END AS destination_city,
    CASE WHEN date IN ({_TOKENS}) THEN NULL ELSE date END AS day_text
  FROM shipments
),
clean AS (
  SELECT batch_id, loaded_at, CASE WHEN isnan(benchmark_actual_weight) THEN NULL
                                   ELSE benchmark_actual_weight END AS w,
         CAST(strptime(day_text, '%Y-%m-%d') AS DATE) AS day
  FROM keyed
  WHERE product IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL
    AND day_text IS NOT NULL AND length(origin_city) <= 3 AND length(destination_city) <= 3
),
flagged AS (
  SELECT *, date_diff('day', day, CAST(loaded_at AS DATE)) > 31 AS late,
         CAST(date_trunc('month', day) AS DATE) AS month FROM clean
)
SELECT batch_id, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines,
       coalesce(sum(w) FILTER (WHERE late), 0.0) AS late_weight,
       min(month) FILTER (WHERE late) AS earliest_late_month,
       count(DISTINCT month) FILTER (WHERE late) AS months_reopened
FROM flagged GROUP BY batch_id
"""
