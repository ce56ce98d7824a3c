"""Jobs that add features to the share panel, and next-month labels.

The panel is checkpointed once (into the session's shared checkpoint folder)
when a job reads it more than once. A job running several route windows over it
repartitions it by route once, so all those windows share that one shuffle;
cross-route aggregates read the checkpoint directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharecast import GRAIN, MARKET, ROUTE, SERIES
from sharecast.functions.columns import finite_or, month_index
from sharecast.operators import features as fo
from sharecast.operators.panel import by_route
from sharecast.plans.panel_jobs import SHARE_PANEL_CTES, build_panel
from sharecast.sources.tables import checkpoint

KEYS = list(GRAIN)


def checkpointed_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share panel, computed once and cut from its lineage."""
    return checkpoint(build_panel(spark, tables_dir))


def revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's share of its route-month revenue."""
    return fo.revenue_share(build_panel(spark, tables_dir)).select(
        *KEYS, "benchmark_revenue", "total_revenue", "share_revenue")


def seasonality_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month, quarter, running month index and three-row rolling means."""
    panel = by_route(checkpointed_panel(spark, tables_dir))
    return fo.seasonality(fo.revenue_share(panel)).select(
        *KEYS, "month", "quarter", "t", "ma3_share_wt", "ma3_share_rev", "ma3_revenue")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous-row measures and share of each series."""
    return fo.lags(build_panel(spark, tables_dir)).select(
        *KEYS, "lag1_actual_wt", "lag1_chargeable_wt", "lag1_revenue", "lag1_share")


def yield_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue yields per flown and billed kilogram and the billed-to-flown ratio."""
    return fo.yield_ratios(build_panel(spark, tables_dir)).select(
        *KEYS, "weighted_revenue", "revenue_per_kg", "revenue_per_chargeable_kg",
        "chargeability_ratio")


def market_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concentration, rank, top-three share and leader flag per route-month."""
    return fo.competition(build_panel(spark, tables_dir)).select(
        *KEYS, "market_concentration", "product_rank", "top3_concentration", "is_market_leader")


def route_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route volume, diversity, age and six-row growth."""
    return fo.route_characteristics(build_panel(spark, tables_dir)).select(
        *KEYS, "route_total_volume", "route_diversity", "route_maturity", "route_growth_trend")


def product_avg_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A product's mean share over the routes where it appears, per month."""
    return fo.product_month_share(build_panel(spark, tables_dir))


def peer_share_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly route-size quartiles and each product's share against its peers."""
    panel = checkpointed_panel(spark, tables_dir)
    with_volume = fo.route_characteristics(by_route(panel))
    return fo.peer_share(fo.peer_comparison(with_volume, source=panel)).select(
        *KEYS, "route_total_volume", "route_size_quartile", "similar_routes_performance",
        "share_vs_peers")


def approx_route_size_quartile(spark: SparkSession, tables_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Size quartiles from approximate edges, for panels too large for exact ones.

    ``percentile_approx`` keeps a bounded sketch per month; its rank error is at
    most n / accuracy (1e-4 of the month's rows by default)."""
    panel = checkpointed_panel(spark, tables_dir)
    return fo.peer_comparison(fo.route_characteristics(by_route(panel)), accuracy, panel).select(
        *KEYS, "route_total_volume", "route_size_quartile")


def feature_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 40-column feature panel with missing values as 0."""
    return fo.feature_panel(checkpointed_panel(spark, tables_dir))


def next_month_label_frame(panel: DataFrame) -> DataFrame:
    """Label each row with its series' share in the next calendar month.

    next_share is the series' share then; 0 if the route has rows that month
    but the product has none; null if the route has no row that month. Both
    look-ups are range windows one calendar month ahead, keyed by route, so a
    route-partitioned panel needs no join or shuffle."""
    mi = month_index("date")
    series_next = Window.partitionBy(*SERIES).orderBy(mi).rangeBetween(1, 1)
    route_next = Window.partitionBy(*ROUTE).orderBy(mi).rangeBetween(1, 1)
    return (panel.withColumns({
        "label_month": F.add_months("date", 1),
        "_series_next": F.first("weight_share").over(series_next),
        "_route_next": F.count(F.lit(1)).over(route_next),
    }).withColumn("next_share",
                  F.when(F.col("_series_next").isNotNull(), F.col("_series_next"))
                  .when(F.col("_route_next") > 0, F.lit(0.0)))
      .drop("_series_next", "_route_next"))


def next_month_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-calendar-month share labels, the honest one-month-ahead target."""
    return next_month_label_frame(build_panel(spark, tables_dir)).select(
        *KEYS, "label_month", "weight_share", "next_share")


def naive_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of predicting next month's share by this month's, per label month."""
    labels = next_month_labels(spark, tables_dir).where(F.col("next_share").isNotNull())
    e = F.col("next_share") - F.col("weight_share")
    return labels.groupBy("label_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))


def route_growth_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route volume growth against six calendar months earlier.

    The route-month volume is an aggregate of the route-partitioned panel (no
    shuffle); the month six back is a range window on the month index."""
    route_months = build_panel(spark, tables_dir).groupBy(*MARKET).agg(
        F.sum("benchmark_actual_weight").alias("volume"))
    back6 = Window.partitionBy(*ROUTE).orderBy(month_index("date")).rangeBetween(-6, -6)
    prev = F.first("volume").over(back6)
    growth = F.try_divide(F.col("volume"), prev) - F.lit(1.0)
    return route_months.withColumn("growth_6m", finite_or(growth, 0.0)).select(
        *MARKET, "volume", "growth_6m")


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

_FEATURE_CTES = SHARE_PANEL_CTES + """,
rev AS (
  SELECT *, sum(benchmark_revenue) OVER (PARTITION BY origin_city, destination_city, date)
            AS total_revenue
  FROM panel
),
rev_share AS (
  SELECT *, CASE WHEN total_revenue = 0 THEN 0.0 ELSE benchmark_revenue / total_revenue END
            AS share_revenue
  FROM rev
),
route_vol AS (
  SELECT *, sum(benchmark_actual_weight) OVER (PARTITION BY origin_city, destination_city, date)
            AS route_total_volume
  FROM panel
),
edges AS (
  SELECT date, quantile_cont(route_total_volume, [0.25, 0.5, 0.75]) AS e
  FROM route_vol GROUP BY date
),
quartiles AS (
  SELECT r.*, CAST(1 + CAST(route_total_volume > e[1] AS INTEGER)
                     + CAST(route_total_volume > e[2] AS INTEGER)
                     + CAST(route_total_volume > e[3] AS INTEGER) AS INTEGER) AS route_size_quartile
  FROM route_vol r JOIN edges USING (date)
)
"""

REVENUE_SHARE_SQL = _FEATURE_CTES + """
SELECT product, origin_city, destination_city, date, benchmark_revenue, total_revenue, share_revenue
FROM rev_share
"""

SEASONALITY_FEATURES_SQL = _FEATURE_CTES + """
SELECT product, origin_city, destination_city, date,
       CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST((year(date) - (SELECT min(year(date)) FROM panel)) * 12 + month(date) AS INTEGER) AS t,
       avg(weight_share) OVER s3 AS ma3_share_wt,
       avg(share_revenue) OVER s3 AS ma3_share_rev,
       avg(benchmark_revenue) OVER s3 AS ma3_revenue
FROM rev_share
WINDOW s3 AS (PARTITION BY origin_city, destination_city, product ORDER BY date
              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

LAG_FEATURES_SQL = _FEATURE_CTES + """
SELECT product, origin_city, destination_city, date,
       lag(benchmark_actual_weight, 1, 0.0) OVER s AS lag1_actual_wt,
       lag(benchmark_chargeable_weight, 1, 0.0) OVER s AS lag1_chargeable_wt,
       lag(benchmark_revenue, 1, 0.0) OVER s AS lag1_revenue,
       lag(weight_share, 1, 0.0) OVER s AS lag1_share
FROM panel
WINDOW s AS (PARTITION BY origin_city, destination_city, product ORDER BY date)
"""

YIELD_RATIOS_SQL = _FEATURE_CTES + """
SELECT product, origin_city, destination_city, date,
       weight_share * benchmark_revenue AS weighted_revenue,
       CASE WHEN benchmark_actual_weight > 0 THEN benchmark_revenue / benchmark_actual_weight ELSE 0.0 END
         AS revenue_per_kg,
       CASE WHEN benchmark_chargeable_weight > 0 THEN benchmark_revenue / benchmark_chargeable_weight ELSE 0.0 END
         AS revenue_per_chargeable_kg,
       CASE WHEN benchmark_actual_weight > 0 THEN benchmark_chargeable_weight / benchmark_actual_weight ELSE 0.0 END
         AS chargeability_ratio
FROM panel
"""

MARKET_COMPETITION_SQL = _FEATURE_CTES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY origin_city, destination_city, date
                               ORDER BY weight_share DESC) AS rn,
         CAST(dense_rank() OVER (PARTITION BY origin_city, destination_city, date
                                 ORDER BY weight_share DESC) AS INTEGER) AS product_rank
  FROM panel
)
SELECT product, origin_city, destination_city, date,
       sum(weight_share * weight_share) OVER m AS market_concentration,
       product_rank,
       sum(CASE WHEN rn <= 3 THEN weight_share ELSE 0.0 END) OVER m AS top3_concentration,
       CAST(product_rank = 1 AS INTEGER) AS is_market_leader
FROM ranked
WINDOW m AS (PARTITION BY origin_city, destination_city, date)
"""

ROUTE_CHARACTERISTICS_SQL = _FEATURE_CTES + """,
rc AS (
  SELECT *,
    CAST(sum(CASE WHEN weight_share > 0.01 THEN 1 ELSE 0 END)
         OVER (PARTITION BY origin_city, destination_city, date) AS INTEGER) AS route_diversity,
    date_diff('day', min(date) OVER (PARTITION BY origin_city, destination_city),
                     max(date) OVER (PARTITION BY origin_city, destination_city)) / 30.0 AS route_maturity,
    lag(route_total_volume, 6) OVER (PARTITION BY origin_city, destination_city
                                     ORDER BY date, product) AS prev6
  FROM route_vol
)
SELECT product, origin_city, destination_city, date, route_total_volume, route_diversity,
       route_maturity,
       CASE WHEN prev6 IS NULL OR prev6 = 0 OR isinf(route_total_volume / prev6 - 1) THEN 0.0
            ELSE route_total_volume / prev6 - 1 END AS route_growth_trend
FROM rc
"""

PRODUCT_AVG_SHARE_SQL = _FEATURE_CTES + """
SELECT product, date, avg(weight_share) AS product_avg_share, count(*) AS route_count
FROM panel GROUP BY product, date
"""

PEER_SHARE_COMPARISON_SQL = _FEATURE_CTES + """
SELECT product, origin_city, destination_city, date, route_total_volume, route_size_quartile,
       avg(weight_share) OVER p AS similar_routes_performance,
       weight_share - avg(weight_share) OVER p AS share_vs_peers
FROM quartiles
WINDOW p AS (PARTITION BY product, route_size_quartile, date)
"""

NEXT_MONTH_LABELS_SQL = _FEATURE_CTES + """,
route_months AS (SELECT DISTINCT origin_city, destination_city, date FROM panel)
SELECT p.product, p.origin_city, p.destination_city, p.date,
       CAST(p.date + INTERVAL 1 MONTH AS DATE) AS label_month, p.weight_share,
       CASE WHEN n.weight_share IS NOT NULL THEN n.weight_share
            WHEN r.date IS NOT NULL THEN 0.0 END AS next_share
FROM panel p
LEFT JOIN panel n ON n.product = p.product AND n.origin_city = p.origin_city
  AND n.destination_city = p.destination_city AND n.date = p.date + INTERVAL 1 MONTH
LEFT JOIN route_months r ON r.origin_city = p.origin_city
  AND r.destination_city = p.destination_city AND r.date = p.date + INTERVAL 1 MONTH
"""

NAIVE_FORECAST_BACKTEST_SQL = """
SELECT label_month, count(*) AS rows,
       sqrt(avg((next_share - weight_share) * (next_share - weight_share))) AS rmse,
       avg(abs(next_share - weight_share)) AS mae
FROM (""" + NEXT_MONTH_LABELS_SQL + """) WHERE next_share IS NOT NULL
GROUP BY label_month
"""

ROUTE_GROWTH_MONTHS_SQL = _FEATURE_CTES + """,
rm AS (
  SELECT origin_city, destination_city, date, sum(benchmark_actual_weight) AS volume
  FROM panel GROUP BY origin_city, destination_city, date
)
SELECT a.origin_city, a.destination_city, a.date, a.volume,
       CASE WHEN b.volume IS NULL OR b.volume = 0 OR isinf(a.volume / b.volume) THEN 0.0
            ELSE a.volume / b.volume - 1 END AS growth_6m
FROM rm a LEFT JOIN rm b ON a.origin_city = b.origin_city
  AND a.destination_city = b.destination_city AND b.date = a.date - INTERVAL 6 MONTH
"""
