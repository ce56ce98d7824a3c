"""Jobs that build the share panel and the totals beneath it.

Each job takes a Spark session and the folder holding the input tables and
returns a DataFrame. SQL constants next to the jobs state the same results in
plain SQL over views named like the tables; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sharecast import MARKET
from sharecast.functions.columns import MISSING_TOKENS
from sharecast.operators import cleaning, panel as panel_ops
from sharecast.sources.tables import output_path, read_shipments, require_rows, write_table

LOG = logging.getLogger("sharecast")

MARKET_SIZE = 25000.0
TREND_THRESHOLD = 0.02


def clean_shipment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of ``<tables_dir>/shipments``; fails on an empty table."""
    return cleaning.clean_lines(require_rows(read_shipments(spark, tables_dir), "shipments"))


def build_panel(spark: SparkSession, tables_dir: str, market_size: float = MARKET_SIZE,
                trend_threshold: float = TREND_THRESHOLD) -> DataFrame:
    """The share panel as a lazy plan (not written)."""
    return panel_ops.share_panel(clean_shipment_lines(spark, tables_dir), market_size,
                                 trend_threshold)


def share_panel(spark: SparkSession, tables_dir: str, market_size: float = MARKET_SIZE,
                trend_threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Each product's monthly weight share of each route, with trailing history
    and a trend label, written as the ``share_panel`` table (one folder per month)
    and read back.

    The numbers of raw and clean lines are counted while the job runs (observed
    metrics, no extra pass over the input) and logged."""
    raw_seen, clean_seen = Observation("raw_lines"), Observation("clean_lines")
    # counting raw lines means observing below the key filter, so that filter runs in
    # the scan stage instead of as a row-group pushdown (which only skips all-null groups)
    raw = require_rows(read_shipments(spark, tables_dir), "shipments").observe(
        raw_seen, F.count(F.lit(1)).alias("lines"))
    clean = cleaning.clean_lines(raw).observe(clean_seen, F.count(F.lit(1)).alias("lines"))
    panel = panel_ops.share_panel(clean, market_size, trend_threshold)
    written = write_table(panel, output_path(spark, tables_dir, "share_panel"), partition_by=["date"])
    LOG.info("share panel: %s raw lines, %s clean lines", raw_seen.get.get("lines"),
             clean_seen.get.get("lines"))
    return written


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and line counts per product, route and month, before any size filter."""
    return panel_ops.monthly_totals(clean_shipment_lines(spark, tables_dir), line_count=True)


def route_month_totals(spark: SparkSession, tables_dir: str,
                       market_size: float = MARKET_SIZE) -> DataFrame:
    """Route-months above ``market_size`` with their totals and product count.

    The product-level totals are already small, so the second aggregation by
    route-month is cheap; its partial step runs before the shuffle."""
    totals = monthly_totals(spark, tables_dir)
    return (totals.groupBy(*MARKET).agg(
        F.sum("benchmark_actual_weight").alias("total_weight"),
        F.sum("benchmark_chargeable_weight").alias("total_chargeable"),
        F.sum("benchmark_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("product_count"))
        .where(F.col("total_weight") > F.lit(market_size)))


def network_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide totals per month over clean lines.

    Distinct routes are counted by aggregating to route-months first and then
    counting rows, instead of a distinct aggregate over raw lines."""
    clean = clean_shipment_lines(spark, tables_dir)
    per_route = clean.groupBy(*MARKET).agg(
        F.sum("benchmark_actual_weight").alias("aw"),
        F.sum("benchmark_chargeable_weight").alias("cw"),
        F.sum("benchmark_revenue").alias("rv"),
        F.count(F.lit(1)).alias("n"))
    return per_route.groupBy("date").agg(
        F.coalesce(F.sum("aw"), F.lit(0.0)).alias("actual_weight"),
        F.coalesce(F.sum("cw"), F.lit(0.0)).alias("chargeable_weight"),
        F.coalesce(F.sum("rv"), F.lit(0.0)).alias("revenue"),
        F.sum("n").alias("lines"),
        F.count(F.lit(1)).alias("routes"))


def latest_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel rows of the latest month, the base for next-month scoring."""
    latest = panel_ops.latest_period(build_panel(spark, tables_dir))
    return latest.select("product", "origin_city", "destination_city", "date",
                         "benchmark_actual_weight", "total_weight", "weight_share",
                         "product_trend")


def trend_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and weight per month and trend label."""
    return (build_panel(spark, tables_dir).groupBy("date", "product_trend")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("benchmark_actual_weight").alias("weight")))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect, views named like tables).

# The missing-value tokens as a SQL list.
MISSING_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)

# Common table expressions: clean lines, product-route-month totals and the panel.
SHARE_PANEL_CTES = f"""
WITH raw_keys AS (
  SELECT
    CASE WHEN product IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE product END AS product,
    CASE WHEN origin_city IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE origin_city END AS origin_city,
    CASE WHEN destination_city IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE destination_city END AS destination_city,
    CASE WHEN date IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE date END AS day_text,
    CASE WHEN isnan(benchmark_actual_weight) THEN NULL ELSE benchmark_actual_weight END AS benchmark_actual_weight,
    CASE WHEN isnan(benchmark_chargeable_weight) THEN NULL ELSE benchmark_chargeable_weight END AS benchmark_chargeable_weight,
    CASE WHEN isnan(benchmark_revenue) THEN NULL ELSE benchmark_revenue END AS benchmark_revenue
  FROM shipments
),
clean_lines AS (
  SELECT product, origin_city, destination_city,
         CAST(date_trunc('month', CAST(strptime(day_text, '%Y-%m-%d') AS DATE)) AS DATE) AS date,
         benchmark_actual_weight, benchmark_chargeable_weight, benchmark_revenue
  FROM raw_keys
  WHERE product IS NOT NULL AND origin_city IS NOT NULL AND destination_city IS NOT NULL
    AND day_text IS NOT NULL AND length(origin_city) <= 3 AND length(destination_city) <= 3
),
monthly AS (
  SELECT product, origin_city, destination_city, date,
         coalesce(sum(benchmark_actual_weight), 0) AS benchmark_actual_weight,
         coalesce(sum(benchmark_chargeable_weight), 0) AS benchmark_chargeable_weight,
         coalesce(sum(benchmark_revenue), 0) AS benchmark_revenue,
         count(*) AS line_count
  FROM clean_lines GROUP BY product, origin_city, destination_city, date
),
market AS (
  SELECT *, sum(benchmark_actual_weight) OVER (PARTITION BY origin_city, destination_city, date)
            AS total_weight
  FROM monthly
),
kept AS (
  SELECT *, benchmark_actual_weight / total_weight AS weight_share
  FROM market WHERE total_weight > 25000
),
hist AS (
  SELECT *,
    avg(CASE WHEN weight_share > 0 THEN weight_share END) OVER (
      PARTITION BY origin_city, destination_city, product ORDER BY date
      ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS weight_share_ma3,
    CASE WHEN row_number() OVER (PARTITION BY origin_city, destination_city, product ORDER BY date) >= 3
         THEN CAST(sum(CASE WHEN weight_share > 0 THEN 1 ELSE 0 END) OVER (
           PARTITION BY origin_city, destination_city, product ORDER BY date
           ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS INTEGER) END AS active_count_ma3
  FROM kept
),
panel AS (
  SELECT product, origin_city, destination_city, date,
         benchmark_actual_weight, benchmark_chargeable_weight, benchmark_revenue,
         total_weight, weight_share, weight_share_ma3,
         CASE WHEN weight_share_ma3 IS NULL AND weight_share > 0 THEN 'new'
              WHEN weight_share_ma3 IS NULL THEN 'not_present'
              WHEN weight_share = 0 AND weight_share_ma3 > 0 THEN 'disappeared'
              WHEN abs(weight_share - weight_share_ma3) <= 0.02 THEN 'stable'
              WHEN weight_share > weight_share_ma3 THEN 'growth'
              ELSE 'decline' END AS product_trend,
         active_count_ma3
  FROM hist
),
latest AS (
  SELECT * FROM panel WHERE date = (SELECT max(date) FROM panel)
)
"""

SHARE_PANEL_SQL = SHARE_PANEL_CTES + "SELECT * FROM panel"

MONTHLY_TOTALS_SQL = SHARE_PANEL_CTES + "SELECT * FROM monthly"

ROUTE_MONTH_TOTALS_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, destination_city, date,
       sum(benchmark_actual_weight) AS total_weight,
       sum(benchmark_chargeable_weight) AS total_chargeable,
       sum(benchmark_revenue) AS total_revenue,
       count(*) AS product_count
FROM monthly GROUP BY origin_city, destination_city, date
HAVING sum(benchmark_actual_weight) > 25000
"""

NETWORK_MONTHLY_VOLUME_SQL = SHARE_PANEL_CTES + """
SELECT date,
       coalesce(sum(benchmark_actual_weight), 0) AS actual_weight,
       coalesce(sum(benchmark_chargeable_weight), 0) AS chargeable_weight,
       coalesce(sum(benchmark_revenue), 0) AS revenue,
       count(*) AS lines,
       count(DISTINCT (origin_city, destination_city)) AS routes
FROM clean_lines GROUP BY date
"""

LATEST_PERIOD_ROWS_SQL = SHARE_PANEL_CTES + """
SELECT product, origin_city, destination_city, date, benchmark_actual_weight, total_weight,
       weight_share, product_trend
FROM latest
"""

TREND_LABEL_COUNTS_SQL = SHARE_PANEL_CTES + """
SELECT date, product_trend, count(*) AS rows, sum(benchmark_actual_weight) AS weight
FROM panel GROUP BY date, product_trend
"""
