"""Feature columns over the share panel.

Per-row, per-route-month, per-series and per-route features are windows keyed
by the route columns, so on a panel partitioned by route (see ``panel.by_route``)
they need no further shuffle. Cross-route values (a product's mean share over
all routes, size quartiles per month, peer means) are small aggregates joined
back to the panel: a window keyed by product or month would send a hot product
or a whole month to a single task. The joins carry no broadcast hint; adaptive
execution measures the aggregate's real size once it is computed and turns the
join into a broadcast below ``spark.sql.adaptive.autoBroadcastJoinThreshold``,
keeping a skew-split sort-merge join above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharecast import ROUTE
from sharecast.functions.columns import finite_or, ratio_if_positive
from sharecast.operators.panel import by_route, market_window, route_window, series_window
from sharecast.operators.quantiles import group_quantiles

KEYS = ("product", "origin_city", "destination_city", "date")

# The feature panel's 28 added columns, in order, after the 12 share-panel columns.
FEATURE_COLUMNS = (
    "total_revenue", "share_revenue",
    "month", "quarter", "t", "ma3_share_wt", "ma3_share_rev", "ma3_revenue",
    "lag1_actual_wt", "lag1_chargeable_wt", "lag1_revenue", "lag1_share",
    "weighted_revenue", "revenue_per_kg", "revenue_per_chargeable_kg", "chargeability_ratio",
    "market_concentration", "product_rank", "top3_concentration", "is_market_leader",
    "route_total_volume", "route_diversity", "route_maturity", "route_growth_trend",
    "product_avg_share", "route_size_quartile", "similar_routes_performance", "share_vs_peers",
)

# The 26 model inputs, in order.
MODEL_FEATURES = (
    "total_revenue", "share_revenue", "lag1_share", "lag1_actual_wt", "lag1_chargeable_wt",
    "lag1_revenue", "month", "quarter", "t", "ma3_share_wt", "ma3_share_rev", "ma3_revenue",
    "revenue_per_kg", "revenue_per_chargeable_kg", "chargeability_ratio",
    "route_total_volume", "route_diversity", "route_growth_trend", "route_maturity",
    "market_concentration", "product_rank", "is_market_leader", "top3_concentration",
    "product_avg_share", "similar_routes_performance", "share_vs_peers",
)


def revenue_share(panel: DataFrame) -> DataFrame:
    """total_revenue per route-month and each row's share of it (0 when the total is 0)."""
    return (panel.withColumn("total_revenue", F.sum("benchmark_revenue").over(market_window()))
            .withColumn("share_revenue", F.when(F.col("total_revenue") == 0, F.lit(0.0))
                        .otherwise(F.col("benchmark_revenue") / F.col("total_revenue"))))


def min_year(panel: DataFrame) -> int | None:
    """Smallest year of the panel: one number from a one-row global aggregate."""
    return panel.agg(F.min(F.year("date"))).first()[0]


def seasonality(panel: DataFrame, origin_year: int | None = None) -> DataFrame:
    """month, quarter, running month index t and three-row rolling means.

    Needs ``share_revenue``. ``t`` counts months from January of
    ``origin_year`` (by default the panel's smallest year, read once as a
    literal rather than joined in, so it never reaches the other branches of
    the plan)."""
    year0 = min_year(panel) if origin_year is None else origin_year
    last3 = series_window().rowsBetween(-2, 0)
    return panel.withColumns({
        "month": F.month("date"),
        "quarter": F.quarter("date"),
        "t": ((F.year("date") - F.lit(year0)) * 12 + F.month("date")).cast("int"),
        "ma3_share_wt": F.avg("weight_share").over(last3),
        "ma3_share_rev": F.avg("share_revenue").over(last3),
        "ma3_revenue": F.avg("benchmark_revenue").over(last3),
    })


def lags(panel: DataFrame) -> DataFrame:
    """Previous row's measures and share within the series; 0 on the first row."""
    ws = series_window()
    return panel.withColumns({
        "lag1_actual_wt": F.lag("benchmark_actual_weight", 1, 0.0).over(ws),
        "lag1_chargeable_wt": F.lag("benchmark_chargeable_weight", 1, 0.0).over(ws),
        "lag1_revenue": F.lag("benchmark_revenue", 1, 0.0).over(ws),
        "lag1_share": F.lag("weight_share", 1, 0.0).over(ws),
    })


def yield_ratios(panel: DataFrame) -> DataFrame:
    """Share-weighted revenue and yields; a ratio is 0 unless its denominator is positive."""
    return panel.withColumns({
        "weighted_revenue": F.col("weight_share") * F.col("benchmark_revenue"),
        "revenue_per_kg": ratio_if_positive("benchmark_revenue", "benchmark_actual_weight"),
        "revenue_per_chargeable_kg": ratio_if_positive("benchmark_revenue",
                                                       "benchmark_chargeable_weight"),
        "chargeability_ratio": ratio_if_positive("benchmark_chargeable_weight",
                                                 "benchmark_actual_weight"),
    })


def competition(panel: DataFrame) -> DataFrame:
    """Concentration index, dense share rank, top-three share and leader flag per route-month."""
    wm = market_window()
    ranked = wm.orderBy(F.desc("weight_share"))
    share = F.col("weight_share")
    return (panel.withColumns({
        "market_concentration": F.sum(share * share).over(wm),
        "product_rank": F.dense_rank().over(ranked).cast("int"),
        "_rn": F.row_number().over(ranked),
    }).withColumns({
        "top3_concentration": F.sum(F.when(F.col("_rn") <= 3, share).otherwise(F.lit(0.0))).over(wm),
        "is_market_leader": (F.col("product_rank") == 1).cast("int"),
    }).drop("_rn"))


def route_characteristics(panel: DataFrame, growth_lag_rows: int = 6) -> DataFrame:
    """Route volume and diversity per route-month; age and row-based growth per route.

    route_growth_trend compares with the row ``growth_lag_rows`` positions
    earlier in the route ordered by month then product (rows, not months)."""
    wm = market_window()
    wr = route_window()
    by_rows = wr.orderBy("date", "product")
    with_volume = panel.withColumns({
        "route_total_volume": F.col("total_weight"),
        "route_diversity": F.count(F.when(F.col("weight_share") > 0.01, F.lit(1))).over(wm).cast("int"),
        "route_maturity": F.datediff(F.max("date").over(wr), F.min("date").over(wr)) / F.lit(30.0),
    })
    earlier = F.lag("route_total_volume", growth_lag_rows).over(by_rows)
    growth = F.try_divide(F.col("route_total_volume"), earlier) - F.lit(1.0)
    return with_volume.withColumn("route_growth_trend", finite_or(growth, 0.0))


def product_month_share(panel: DataFrame) -> DataFrame:
    """Unweighted mean share of each product per month over the routes where it has a row."""
    return panel.groupBy("product", "date").agg(
        F.avg("weight_share").alias("product_avg_share"),
        F.count(F.lit(1)).alias("route_count"))


def size_quartile_edges(panel: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per month, the 25/50/75% edges of route volume over the month's panel rows.

    Rows of one route-month share one volume, ``total_weight``; it is taken as it stands, since
    a new sum could differ from it in the last digit and put a route on an edge into the next
    bucket. The panel is first reduced to (month, route, volume, rows), and a volume counts
    once per row. With ``approx_accuracy`` the edges come from ``percentile_approx`` instead,
    whose rank error is at most n / accuracy."""
    routes = (panel.groupBy("date", *ROUTE)
              .agg(F.max("total_weight").alias("v"), F.count(F.lit(1)).alias("n")))
    if approx_accuracy is None:
        return group_quantiles(routes, ["date"], "v", weight="n").select("date", F.col("quantiles").alias("_edges"))
    # approximate edges must be weighted by rows too: expand a route to its row count
    rows = routes.withColumn("_r", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))))
    return rows.groupBy("date").agg(
        F.percentile_approx("v", [0.25, 0.5, 0.75], approx_accuracy).alias("_edges"))


def peer_comparison(panel: DataFrame, approx_accuracy: int | None = None,
                    source: DataFrame | None = None) -> DataFrame:
    """Size quartile of each route-month.

    Needs ``route_total_volume``. Bucket = 1 + number of edges strictly below
    the volume, so coinciding edges leave buckets empty and equal volumes get 1.
    The edges are aggregated from ``source`` (default: ``panel`` itself), which
    lets a caller aggregate the unshuffled panel rather than a derived chain."""
    edges = size_quartile_edges(panel if source is None else source, approx_accuracy)
    v = F.col("route_total_volume")
    e = F.col("_edges")
    bucketed = (panel.join(edges, "date", "left").withColumn(
        "route_size_quartile",
        (F.lit(1) + (v > e[0]).cast("int") + (v > e[1]).cast("int") + (v > e[2]).cast("int"))
        .cast("int")).drop("_edges"))
    return bucketed


def peer_share(panel_with_quartile: DataFrame) -> DataFrame:
    """similar_routes_performance (row itself included) and share_vs_peers."""
    peers = (panel_with_quartile.groupBy("product", "route_size_quartile", "date")
             .agg(F.avg("weight_share").alias("similar_routes_performance")))
    return (panel_with_quartile.join(peers, ["product", "route_size_quartile", "date"], "left")
            .withColumn("share_vs_peers",
                        F.col("weight_share") - F.col("similar_routes_performance")))


def cross_route(panel: DataFrame, approx_accuracy: int | None = None,
                source: DataFrame | None = None) -> DataFrame:
    """product_avg_share, route_size_quartile and the peer columns.

    The product means and quartile edges are aggregated from ``source`` (the
    plain panel) when given, so those branches do not repeat the route shuffle
    and windows of the main chain."""
    base = panel if source is None else source
    avg_share = product_month_share(base).drop("route_count")
    with_avg = panel.join(avg_share, ["product", "date"], "left")
    return peer_share(peer_comparison(with_avg, approx_accuracy, base))


def feature_panel(panel: DataFrame, fill_zero: bool = True,
                  origin_year: int | None = None) -> DataFrame:
    """The 40-column feature panel: share panel columns then the 28 features.

    ``panel`` should be a written or checkpointed table: it is read more than once, and its
    sums must be the same each time.

    Missing values (trailing history of early rows) become 0 when ``fill_zero``. Without
    ``origin_year`` the month index counts from the panel's first year, which is looked up.
    The panel is hash-partitioned by route once; every window below is keyed by
    the route columns plus others, so that single shuffle serves all of them."""
    df = revenue_share(by_route(panel))
    df = seasonality(df, origin_year)
    df = lags(df)
    df = yield_ratios(df)
    df = competition(df)
    df = route_characteristics(df)
    df = cross_route(df, source=panel)
    out = df.select(*panel.columns, *FEATURE_COLUMNS)
    if fill_zero:
        out = out.fillna(0, subset=["weight_share_ma3", "active_count_ma3"]).fillna(
            0.0, subset=[c for c, t in out.dtypes if t == "double"])
    return out
