"""The monthly share panel: one row per product, route and month.

Layout: raw lines are summed per product-route-month first (partial aggregation
on the map side, so a hot route or product never reaches one task as raw lines);
the much smaller aggregate is then hash-partitioned once by route. Every later
window - per route-month, per series (route + product) and per route - is keyed
by a superset of the route columns, so they all reuse that one partitioning
instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharecast import GRAIN, MARKET, MEASURES, ROUTE, SERIES
from sharecast.functions.columns import trend_label

PANEL_COLUMNS = (
    "product", "origin_city", "destination_city", "date",
    "benchmark_actual_weight", "benchmark_chargeable_weight", "benchmark_revenue",
    "total_weight", "weight_share", "weight_share_ma3", "product_trend", "active_count_ma3",
)


def market_window(within=()) -> Window:
    return Window.partitionBy(*within, *MARKET)


def series_window(within=()) -> Window:
    return Window.partitionBy(*within, *SERIES).orderBy("date")


def route_window() -> Window:
    return Window.partitionBy(*ROUTE)


def monthly_totals(clean: DataFrame, line_count: bool = False) -> DataFrame:
    """Sum the three measures per product, route and month; an all-null sum is 0."""
    aggs = [F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES]
    if line_count:
        aggs.append(F.count(F.lit(1)).alias("line_count"))
    return clean.groupBy(*GRAIN).agg(*aggs)


def by_route(df: DataFrame, within=()) -> DataFrame:
    """Hash-partition by route. No partition count is given, so AQE can coalesce
    small partitions at low volume and keep the configured width at high volume."""
    return df.repartition(*within, *ROUTE)


def market_shares(totals: DataFrame, market_size: float, within=()) -> DataFrame:
    """Add the route-month total weight, keep route-months strictly above
    ``market_size`` and add each product's weight share.

    ``within`` names columns that tell several panels in one table apart."""
    return shares_in_place(by_route(totals, within), market_size, within)


def shares_in_place(totals: DataFrame, market_size: float, within=()) -> DataFrame:
    """As ``market_shares``, for totals that already lie together by route."""
    return (totals
            .withColumn("total_weight", F.sum("benchmark_actual_weight").over(market_window(within)))
            .where(F.col("total_weight") > F.lit(market_size))
            .withColumn("weight_share", F.coalesce(
                F.try_divide(F.col("benchmark_actual_weight"), F.col("total_weight")),
                F.lit(0.0))))


def trend_history(panel: DataFrame, threshold: float, within=()) -> DataFrame:
    """Trailing history per series, counting panel rows rather than calendar months.

    weight_share_ma3: mean of the positive shares among the up to 3 previous rows
    (null if none); active_count_ma3: how many of them are positive, null on a
    series' first two rows; product_trend: the label of share vs that mean."""
    ws = series_window(within)
    prev3 = ws.rowsBetween(-3, -1)
    share = F.col("weight_share")
    return (panel.withColumns({
        "weight_share_ma3": F.avg(F.when(share > 0, share)).over(prev3),
        "active_count_ma3": F.when(
            F.row_number().over(ws) >= 3,
            F.count(F.when(share > 0, F.lit(1))).over(prev3).cast("int")),
    }).withColumn("product_trend", trend_label("weight_share", "weight_share_ma3", threshold)))


def share_panel(clean: DataFrame, market_size: float = 25000.0,
                trend_threshold: float = 0.02) -> DataFrame:
    """Clean lines -> the 12-column share panel."""
    shares = market_shares(monthly_totals(clean), market_size)
    return trend_history(shares, trend_threshold).select(*PANEL_COLUMNS)


def latest_period(panel: DataFrame) -> DataFrame:
    """Rows dated the largest date of the whole panel.

    The maximum is a one-row global aggregate; joining it is a broadcast of one
    row, never a window over the unpartitioned panel."""
    last = panel.agg(F.max("date").alias("date"))
    return panel.join(F.broadcast(last), "date", "left_semi")
