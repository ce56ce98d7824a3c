"""Business reports read off the share panel and the monthly totals: who leads
each route, which products are strong, where share concentrates, grows or
fades, and how weight spreads over origins, regions and unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharecast import MARKET, ROUTE, SERIES
from sharecast.operators import features as fo
from sharecast.operators import panel as panel_ops
from sharecast.operators.panel import series_window
from sharecast.operators.ranking import global_rank, leader_of
from sharecast.plans.feature_jobs import _FEATURE_CTES
from sharecast.plans.panel_jobs import SHARE_PANEL_CTES, build_panel, clean_shipment_lines
from sharecast.sources.tables import bounded_broadcast, checkpoint, read_table

# Largest code list (stations or products) joined by broadcast.
MAX_CODE_LIST_ROWS = 1_000_000


def route_leaders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading product(s) of each route in the latest month, with share and trend.

    Equal top shares are all kept."""
    latest = panel_ops.latest_period(build_panel(spark, tables_dir))
    top = F.max("weight_share").over(Window.partitionBy(*ROUTE))
    return (latest.withColumn("_top", top).where(F.col("weight_share") == F.col("_top"))
            .select(*ROUTE, "product", "date", "weight_share", "product_trend"))


def service_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that a route lacks in the latest month but routes of its size carry.

    ``peer_share`` is the product's mean share over its panel rows on routes of the same size
    quartile, ``peer_routes`` their number; the weight it could bring is that share of the
    route's volume. Only codes in the product list count, and all such pairs are returned."""
    panel = checkpoint(build_panel(spark, tables_dir))
    sized = fo.peer_comparison(fo.route_characteristics(panel_ops.by_route(panel)), source=panel)
    latest = checkpoint(panel_ops.latest_period(sized))
    codes = read_table(spark, tables_dir, "products").select(F.col("product_code").alias("product")).distinct()
    peers = (latest.join(bounded_broadcast(codes, MAX_CODE_LIST_ROWS), "product", "semi")
             .groupBy("route_size_quartile", "product")
             .agg(F.count(F.lit(1)).alias("peer_routes"), F.avg("weight_share").alias("peer_share"))
             .where("peer_share > 0"))
    routes = latest.groupBy(*ROUTE, "date", "route_size_quartile").agg(F.max("route_total_volume").alias("volume"))
    carried = latest.where("weight_share > 0").select(*ROUTE, "product")
    return (routes.join(peers, "route_size_quartile").join(carried, [*ROUTE, "product"], "anti")
            .select(*ROUTE, "product", "date", "route_size_quartile", "peer_routes", "peer_share",
                    (F.col("peer_share") * F.col("volume")).alias("potential_weight")))


def top_product_per_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One leading product per route in the latest month; ties to the first code."""
    latest = panel_ops.latest_period(build_panel(spark, tables_dir))
    return (latest.groupBy(*ROUTE, "date").agg(leader_of().alias("_l"))
            .select(*ROUTE, "date", F.col("_l.product").alias("product"),
                    F.col("_l.weight_share").alias("weight_share")))


def strong_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each product leads a route-month, its row count, mean share and routes.

    Two-level aggregation: per product and route first (no exchange on the
    route-partitioned panel), then per product, so distinct routes are counted
    without a distinct aggregate and a dominant product is pre-summed."""
    panel = build_panel(spark, tables_dir)
    led = F.col("weight_share") == F.max("weight_share").over(panel_ops.market_window())
    per_route = (panel.withColumn("_led", led.cast("long"))
                 .groupBy("product", *ROUTE)
                 .agg(F.sum("_led").alias("led"), F.count(F.lit(1)).alias("n"),
                      F.sum("weight_share").alias("s")))
    return per_route.groupBy("product").agg(
        F.sum("led").alias("months_led"),
        F.sum("n").alias("rows"),
        (F.sum("s") / F.sum("n")).alias("avg_share"),
        F.count(F.lit(1)).alias("routes"))


def route_concentration_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes of the latest month ranked from most concentrated to most diversified."""
    latest = panel_ops.latest_period(build_panel(spark, tables_dir))
    per_route = latest.groupBy(*ROUTE).agg(
        F.sum(F.col("weight_share") * F.col("weight_share")).alias("hhi"),
        F.count(F.lit(1)).alias("products"),
        F.max("weight_share").alias("leader_share"))
    per_route = checkpoint(per_route)
    return global_rank(per_route, "hhi", "concentration_rank", descending=True).select(
        *ROUTE, "hhi", "products", "leader_share", "concentration_rank")


def growth_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growing product-route-months with share gain over the trailing mean and weight growth."""
    panel = build_panel(spark, tables_dir)
    prev = F.lag("benchmark_actual_weight", 1).over(series_window())
    growth = F.when(prev > 0, F.col("benchmark_actual_weight") / prev - F.lit(1.0))
    return (panel.withColumn("weight_growth", growth)
            .where(F.col("product_trend") == "growth")
            .select("product", *ROUTE, "date", "weight_share",
                    (F.col("weight_share") - F.col("weight_share_ma3")).alias("share_gain"),
                    "weight_growth"))


def exit_risk_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series declining or gone in the latest month."""
    latest = panel_ops.latest_period(build_panel(spark, tables_dir))
    return (latest.where(F.col("product_trend").isin("decline", "disappeared"))
            .select("product", *ROUTE, "date", "weight_share", "weight_share_ma3",
                    "product_trend"))


def leader_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-months whose leading product differs from the route's previous panel month."""
    leaders = (build_panel(spark, tables_dir).groupBy(*MARKET).agg(leader_of().alias("_l"))
               .select(*MARKET, F.col("_l.product").alias("leader"),
                       F.col("_l.weight_share").alias("leader_share")))
    prev = F.lag("leader").over(Window.partitionBy(*ROUTE).orderBy("date"))
    return (leaders.withColumn("previous_leader", prev)
            .where(F.col("previous_leader").isNotNull()
                   & (F.col("leader") != F.col("previous_leader")))
            .select(*MARKET, "leader", "previous_leader", "leader_share"))


def origin_product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's share of all weight leaving an origin per month."""
    clean = clean_shipment_lines(spark, tables_dir)
    per_origin = panel_ops.monthly_totals(clean).groupBy("origin_city", "date", "product").agg(
        F.sum("benchmark_actual_weight").alias("origin_weight"))
    total = F.sum("origin_weight").over(Window.partitionBy("origin_city", "date"))
    return per_origin.withColumn(
        "origin_share", F.when(total != 0, F.col("origin_weight") / total)).select(
        "origin_city", "date", "product", "origin_weight", "origin_share")


def region_share_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product weight per origin-region / destination-region pair and month, with shares.

    Codes resolve through the station list (broadcast once its size is checked);
    unknown codes and null regions become ``unknown``."""
    totals = panel_ops.monthly_totals(clean_shipment_lines(spark, tables_dir))
    stations = read_table(spark, tables_dir, "stations").select("station_code", "region")
    stations = bounded_broadcast(stations, MAX_CODE_LIST_ROWS)
    o = stations.select(F.col("station_code").alias("origin_city"),
                        F.col("region").alias("origin_region"))
    d = stations.select(F.col("station_code").alias("destination_city"),
                        F.col("region").alias("destination_region"))
    rolled = (totals.join(o, "origin_city", "left").join(d, "destination_city", "left")
              .withColumns({"origin_region": F.coalesce("origin_region", F.lit("unknown")),
                            "destination_region": F.coalesce("destination_region",
                                                             F.lit("unknown"))})
              .groupBy("origin_region", "destination_region", "date", "product")
              .agg(F.sum("benchmark_actual_weight").alias("weight")))
    total = F.sum("weight").over(Window.partitionBy("origin_region", "destination_region", "date"))
    return rolled.withColumn("region_share", F.when(total != 0, F.col("weight") / total))


def reference_code_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station and product codes in clean lines that the code lists do not know.

    One pass over clean lines emits (role, code, weight) three times per line,
    pre-aggregated per role and code before the anti-join with the code lists."""
    clean = clean_shipment_lines(spark, tables_dir)
    w = F.col("benchmark_actual_weight")
    roles = F.array(
        F.struct(F.lit("origin").alias("role"), F.col("origin_city").alias("code"), w.alias("w")),
        F.struct(F.lit("destination").alias("role"), F.col("destination_city").alias("code"),
                 w.alias("w")),
        F.struct(F.lit("product").alias("role"), F.col("product").alias("code"), w.alias("w")))
    used = (clean.select(F.explode(roles).alias("r")).select("r.*")
            .groupBy("role", "code")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("w"), F.lit(0.0)).alias("weight")))
    stations = read_table(spark, tables_dir, "stations").select(F.col("station_code").alias("code"))
    products = read_table(spark, tables_dir, "products").select(F.col("product_code").alias("code"))
    known = (stations.withColumn("role", F.lit("origin"))
             .unionByName(stations.withColumn("role", F.lit("destination")))
             .unionByName(products.withColumn("role", F.lit("product"))))
    known = bounded_broadcast(known, MAX_CODE_LIST_ROWS)
    return used.join(known, ["role", "code"], "left_anti").select("role", "code", "lines", "weight")


def share_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steady each product's share is on each route: rows, mean, population
    standard deviation, lowest and highest monthly share over its panel rows.

    A series lies within one route, so on the route-partitioned panel the
    aggregation needs no further shuffle."""
    return build_panel(spark, tables_dir).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("weight_share").alias("mean_share"),
        F.stddev_pop("weight_share").alias("share_stddev"),
        F.min("weight_share").alias("min_share"),
        F.max("weight_share").alias("max_share"))


def route_entry_exit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products entering and leaving each route-month.

    entries counts rows labelled new and entry_share sums their shares; exits
    counts rows labelled disappeared and exit_share sums the trailing mean share
    they had before leaving."""
    panel = build_panel(spark, tables_dir)
    is_new = F.col("product_trend") == "new"
    gone = F.col("product_trend") == "disappeared"
    return (panel.groupBy(*MARKET).agg(
        F.count(F.when(is_new, F.lit(1))).alias("entries"),
        F.coalesce(F.sum(F.when(is_new, F.col("weight_share"))), F.lit(0.0)).alias("entry_share"),
        F.count(F.when(gone, F.lit(1))).alias("exits"),
        F.coalesce(F.sum(F.when(gone, F.col("weight_share_ma3"))), F.lit(0.0)).alias("exit_share"))
        .where((F.col("entries") > 0) | (F.col("exits") > 0)))


def revenue_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route's monthly revenue change, split into volume, price and product mix.

    ``volume_effect`` is the billed weight gained or lost at the route's old average rate,
    ``rate_effect`` what products carried in both months earn beyond their own old rates, and
    ``mix_effect`` the rest: shifts between products, new and lost ones included. A route
    without weight the month before has volume only. Months without lines count as zero."""
    totals = panel_ops.monthly_totals(clean_shipment_lines(spark, tables_dir)).select(
        *SERIES, "date", F.round("benchmark_chargeable_weight", 3).alias("w"), F.col("benchmark_revenue").alias("r"))
    span = totals.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    none = F.lit(0.0)
    months = ("w1", "w0", "r1", "r0")

    def month(date, *values):
        named = [(F.col(v) if isinstance(v, str) else v).alias(name) for name, v in zip(months, values)]
        return F.struct(date.alias("date"), *named)

    # each total counts in its own month and as the month before of the next one
    both = totals.select(*SERIES, F.inline(F.array(
        month(F.col("date"), "w", none, "r", none), month(F.add_months("date", 1), none, "w", none, "r"))))
    products = both.groupBy(*SERIES, "date").agg(*[F.sum(c).alias(c) for c in months])
    rate = F.when((F.col("w0") > 0) & (F.col("w1") > 0), F.col("r1") - F.col("w1") * F.try_divide("r0", "w0"))
    routes = products.groupBy(*MARKET).agg(
        F.coalesce(F.sum(rate), none).alias("rate"),
        *[(F.round(F.sum(c), 3) if c in ("w0", "w1") else F.sum(c)).alias(c) for c in months])
    known = F.col("w0") > 0
    change = F.col("r1") - F.col("r0")
    volume = F.when(known, (F.col("w1") - F.col("w0")) * F.try_divide("r0", "w0")).otherwise(change)
    rate = F.when(known, F.col("rate")).otherwise(none)
    return routes.join(F.broadcast(span), (F.col("date") > F.col("first")) & (F.col("date") <= F.col("last"))).select(
        *MARKET, *[F.round(F.round(effect, 6), 2).alias(name) for name, effect in (  # half cents despite rounding noise
            ("revenue_change", change), ("volume_effect", volume), ("rate_effect", rate),
            ("mix_effect", change - volume - rate))])


def revenue_yield_trend(spark: SparkSession, tables_dir: str,
                        erosion: float = 0.1) -> DataFrame:
    """Revenue per billed kilogram of each series against its previous panel row.

    yield_change is the relative change (null on a series' first row or when the
    previous yield is not positive); eroding flags a drop of more than ``erosion``
    (10% by default). The series window reuses the panel's route partitioning."""
    panel = fo.yield_ratios(build_panel(spark, tables_dir))
    prev = F.lag("revenue_per_chargeable_kg").over(series_window())
    change = F.when(prev > 0, F.col("revenue_per_chargeable_kg") / prev - F.lit(1.0))
    return (panel.withColumns({"previous_yield": prev, "yield_change": change})
            .withColumn("eroding", F.coalesce(F.col("yield_change") < F.lit(-erosion), F.lit(False)))
            .select("product", *ROUTE, "date", "revenue_per_chargeable_kg", "previous_yield",
                    "yield_change", "eroding"))


# ---------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

REVENUE_CHANGE_DRIVERS_SQL = SHARE_PANEL_CTES + """,
t AS (SELECT product, origin_city, destination_city, date, round(benchmark_chargeable_weight, 3) AS w,
             benchmark_revenue AS r FROM monthly),
pairs AS (
  SELECT k.product, k.origin_city, k.destination_city, k.date,
         coalesce(b.w, 0) AS w0, coalesce(a.w, 0) AS w1, coalesce(b.r, 0) AS r0, coalesce(a.r, 0) AS r1
  FROM (SELECT product, origin_city, destination_city, date FROM t
        UNION SELECT product, origin_city, destination_city, CAST(date + INTERVAL 1 MONTH AS DATE) FROM t) k
  LEFT JOIN t a USING (product, origin_city, destination_city, date)
  LEFT JOIN t b ON b.product = k.product AND b.origin_city = k.origin_city
    AND b.destination_city = k.destination_city AND b.date = k.date - INTERVAL 1 MONTH
),
routes AS (
  SELECT origin_city, destination_city, date, round(sum(w0), 3) AS w0, round(sum(w1), 3) AS w1,
         sum(r0) AS r0, sum(r1) AS r1,
         coalesce(sum(r1 - w1 * r0 / w0) FILTER (WHERE w0 > 0 AND w1 > 0), 0) AS rate
  FROM pairs GROUP BY ALL
),
effects AS (
  SELECT origin_city, destination_city, date, r1 - r0 AS change,
         CASE WHEN w0 > 0 THEN (w1 - w0) * r0 / w0 ELSE r1 - r0 END AS volume,
         CASE WHEN w0 > 0 THEN rate ELSE 0 END AS rate
  FROM routes WHERE date > (SELECT min(date) FROM t) AND date <= (SELECT max(date) FROM t)
)
SELECT origin_city, destination_city, date,
       CAST(round(CAST(change AS DECIMAL(38, 6)), 2) AS DOUBLE) AS revenue_change,
       CAST(round(CAST(volume AS DECIMAL(38, 6)), 2) AS DOUBLE) AS volume_effect,
       CAST(round(CAST(rate AS DECIMAL(38, 6)), 2) AS DOUBLE) AS rate_effect,
       CAST(round(CAST(change - volume - rate AS DECIMAL(38, 6)), 2) AS DOUBLE) AS mix_effect
FROM effects
"""

ROUTE_LEADERS_LATEST_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, destination_city, product, date, weight_share, product_trend
FROM (SELECT *, max(weight_share) OVER (PARTITION BY origin_city, destination_city) AS top FROM latest)
WHERE weight_share = top
"""

TOP_PRODUCT_PER_ROUTE_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, destination_city, date, product, weight_share
FROM (SELECT *, row_number() OVER (PARTITION BY origin_city, destination_city
                                   ORDER BY weight_share DESC, product) AS rn FROM latest)
WHERE rn = 1
"""

STRONG_PRODUCTS_SQL = SHARE_PANEL_CTES + """
SELECT product,
       sum(CASE WHEN weight_share = top THEN 1 ELSE 0 END) AS months_led,
       count(*) AS rows, avg(weight_share) AS avg_share,
       count(DISTINCT (origin_city, destination_city)) AS routes
FROM (SELECT *, max(weight_share) OVER (PARTITION BY origin_city, destination_city, date) AS top
      FROM panel)
GROUP BY product
"""

ROUTE_CONCENTRATION_RANKING_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, destination_city, hhi, products, leader_share,
       CAST(rank() OVER (ORDER BY hhi DESC) AS INTEGER) AS concentration_rank
FROM (SELECT origin_city, destination_city, sum(weight_share * weight_share) AS hhi,
             count(*) AS products, max(weight_share) AS leader_share
      FROM latest GROUP BY origin_city, destination_city)
"""

GROWTH_HOTSPOTS_SQL = SHARE_PANEL_CTES + """
SELECT product, origin_city, destination_city, date, weight_share,
       weight_share - weight_share_ma3 AS share_gain,
       CASE WHEN prev > 0 THEN benchmark_actual_weight / prev - 1 END AS weight_growth
FROM (SELECT *, lag(benchmark_actual_weight) OVER (
        PARTITION BY origin_city, destination_city, product ORDER BY date) AS prev FROM panel)
WHERE product_trend = 'growth'
"""

EXIT_RISK_SERIES_SQL = SHARE_PANEL_CTES + """
SELECT product, origin_city, destination_city, date, weight_share, weight_share_ma3, product_trend
FROM latest WHERE product_trend IN ('decline', 'disappeared')
"""

LEADER_CHANGES_SQL = SHARE_PANEL_CTES + """,
leaders AS (
  SELECT origin_city, destination_city, date, product AS leader, weight_share AS leader_share
  FROM (SELECT *, row_number() OVER (PARTITION BY origin_city, destination_city, date
                                     ORDER BY weight_share DESC, product) AS rn FROM panel)
  WHERE rn = 1
)
SELECT origin_city, destination_city, date, leader, previous_leader, leader_share
FROM (SELECT *, lag(leader) OVER (PARTITION BY origin_city, destination_city ORDER BY date)
                AS previous_leader FROM leaders)
WHERE previous_leader IS NOT NULL AND leader <> previous_leader
"""

ORIGIN_PRODUCT_MIX_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, date, product, origin_weight,
       CASE WHEN sum(origin_weight) OVER (PARTITION BY origin_city, date) <> 0
            THEN origin_weight / sum(origin_weight) OVER (PARTITION BY origin_city, date) END
         AS origin_share
FROM (SELECT origin_city, date, product, sum(benchmark_actual_weight) AS origin_weight
      FROM monthly GROUP BY origin_city, date, product)
"""

REGION_SHARE_ROLLUP_SQL = SHARE_PANEL_CTES + """,
rolled AS (
  SELECT coalesce(so.region, 'unknown') AS origin_region,
         coalesce(sd.region, 'unknown') AS destination_region,
         m.date, m.product, sum(m.benchmark_actual_weight) AS weight
  FROM monthly m
  LEFT JOIN stations so ON so.station_code = m.origin_city
  LEFT JOIN stations sd ON sd.station_code = m.destination_city
  GROUP BY ALL
)
SELECT origin_region, destination_region, date, product, weight,
       CASE WHEN sum(weight) OVER p <> 0 THEN weight / sum(weight) OVER p END AS region_share
FROM rolled
WINDOW p AS (PARTITION BY origin_region, destination_region, date)
"""

REFERENCE_CODE_CHECK_SQL = SHARE_PANEL_CTES + """,
used AS (
  SELECT 'origin' AS role, origin_city AS code, benchmark_actual_weight AS w FROM clean_lines
  UNION ALL
  SELECT 'destination', destination_city, benchmark_actual_weight FROM clean_lines
  UNION ALL
  SELECT 'product', product, benchmark_actual_weight FROM clean_lines
)
SELECT role, code, count(*) AS lines, coalesce(sum(w), 0.0) AS weight
FROM used
WHERE NOT (role IN ('origin', 'destination') AND code IN (SELECT station_code FROM stations))
  AND NOT (role = 'product' AND code IN (SELECT product_code FROM products))
GROUP BY role, code
"""

SHARE_VOLATILITY_SQL = SHARE_PANEL_CTES + """
SELECT origin_city, destination_city, product, count(*) AS months, avg(weight_share) AS mean_share,
       stddev_pop(weight_share) AS share_stddev, min(weight_share) AS min_share,
       max(weight_share) AS max_share
FROM panel GROUP BY origin_city, destination_city, product
"""

ROUTE_ENTRY_EXIT_SQL = SHARE_PANEL_CTES + """
SELECT * FROM (
  SELECT origin_city, destination_city, date,
         count(*) FILTER (WHERE product_trend = 'new') AS entries,
         coalesce(sum(weight_share) FILTER (WHERE product_trend = 'new'), 0.0) AS entry_share,
         count(*) FILTER (WHERE product_trend = 'disappeared') AS exits,
         coalesce(sum(weight_share_ma3) FILTER (WHERE product_trend = 'disappeared'), 0.0) AS exit_share
  FROM panel GROUP BY origin_city, destination_city, date)
WHERE entries > 0 OR exits > 0
"""

REVENUE_YIELD_TREND_SQL = SHARE_PANEL_CTES + """,
yields AS (
  SELECT product, origin_city, destination_city, date,
         CASE WHEN benchmark_chargeable_weight > 0
              THEN benchmark_revenue / benchmark_chargeable_weight ELSE 0.0 END AS revenue_per_chargeable_kg
  FROM panel
),
with_prev AS (
  SELECT *, lag(revenue_per_chargeable_kg) OVER (
           PARTITION BY origin_city, destination_city, product ORDER BY date) AS previous_yield
  FROM yields
)
SELECT product, origin_city, destination_city, date, revenue_per_chargeable_kg, previous_yield,
       CASE WHEN previous_yield > 0 THEN revenue_per_chargeable_kg / previous_yield - 1 END AS yield_change,
       coalesce(CASE WHEN previous_yield > 0
                     THEN revenue_per_chargeable_kg / previous_yield - 1 < -0.1 END, FALSE) AS eroding
FROM with_prev
"""

SERVICE_OPPORTUNITIES_SQL = _FEATURE_CTES + """,
newest AS (SELECT * FROM quartiles WHERE date = (SELECT max(date) FROM panel)),
routes AS (
  SELECT origin_city, destination_city, date, route_size_quartile, max(route_total_volume) AS volume
  FROM newest GROUP BY ALL
),
peers AS (
  SELECT route_size_quartile, product, count(*) AS peer_routes, avg(weight_share) AS peer_share
  FROM newest WHERE product IN (SELECT product_code FROM products) GROUP BY ALL
)
SELECT r.origin_city, r.destination_city, p.product, r.date, r.route_size_quartile, p.peer_routes, p.peer_share,
       p.peer_share * r.volume AS potential_weight
FROM routes r JOIN peers p USING (route_size_quartile)
WHERE p.peer_share > 0 AND NOT EXISTS (
  SELECT 1 FROM newest l WHERE l.origin_city = r.origin_city AND l.destination_city = r.destination_city
                           AND l.product = p.product AND l.weight_share > 0)
"""
