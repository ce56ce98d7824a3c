"""What late lines change in the share panel, load by load.

A load's late lines can only change panel rows of their own routes. For every load, the panel
of these routes alone is built twice: with the late lines and without them. Running sums over
the loads give the totals beneath, so no load is replayed, and the work grows with the late
lines rather than with loads times panel rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharecast import GRAIN, MEASURES, ROUTE
from sharecast.operators.panel import by_route, shares_in_place, trend_history
from sharecast.sources.tables import checkpoint

LATE_DAYS = 31
LOAD_ORDER = ("unlisted", "received_at", "batch_id")
# Smaller differences are rounding.
TOLERANCE = {**{m: 1e-3 for m in MEASURES}, "total_weight": 1e-3, "weight_share": 1e-12, "weight_share_ma3": 1e-12}
EXACT = ("product_trend", "active_count_ma3")


def late_line_impact(lines: DataFrame, loads: DataFrame, market_size: float, trend_threshold: float,
                     late_days: int = LATE_DAYS) -> DataFrame:
    """Per load of ``loads``: its late lines, and the panel rows these add, remove or change.

    ``lines`` are clean lines with ``batch_id``, ``loaded_at`` and ``day``; a line is late if it
    was loaded more than ``late_days`` days after its day. ``loads`` has the columns of
    ``LOAD_ORDER``. ``labels_changed`` counts changed rows with another trend label."""
    late = F.datediff(F.to_date("loaded_at"), "day") > late_days
    own = checkpoint(lines.groupBy("batch_id", *GRAIN).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"),
        *[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES],
        *[F.coalesce(F.sum(F.when(~late, F.col(m))), F.lit(0.0)).alias(f"timely_{m}") for m in MEASURES]
    ).join(loads, "batch_id"))
    panels = trend_history(shares_in_place(_totals_at_late_loads(own), market_size, ("batch_id", "with_late")),
                           trend_threshold, ("batch_id", "with_late"))
    row = F.struct(*TOLERANCE, *EXACT)
    pairs = panels.groupBy("batch_id", *GRAIN).agg(F.max(F.when(F.col("with_late"), row)).alias("after"),
                                                   F.max(F.when(~F.col("with_late"), row)).alias("before"))
    in_both = F.col("before").isNotNull() & F.col("after").isNotNull()
    changed = F.lit(False)
    for name in (*TOLERANCE, *EXACT):
        changed = changed | _differs(name)
    counts = pairs.groupBy("batch_id").agg(
        F.count_if(F.col("before").isNull()).alias("rows_added"),
        F.count_if(F.col("after").isNull()).alias("rows_removed"),
        F.count_if(in_both & changed).alias("rows_changed"),
        F.count_if(in_both & _differs("product_trend")).alias("labels_changed"))
    late_counts = own.groupBy("batch_id").agg(F.sum("late_lines").alias("late_lines"))
    return (loads.select("batch_id").join(late_counts, "batch_id", "left").join(counts, "batch_id", "left")
            .select("batch_id", *late_counts.columns[1:], *counts.columns[1:]).fillna(0))


def _totals_at_late_loads(own: DataFrame) -> DataFrame:
    """Monthly totals as of each load with late lines, for the routes of these lines.

    Every total comes with the load's late lines (``with_late``) and without them. Sums are
    rounded, so that lines which cancel out leave exactly 0 on both sides. Rows are shuffled by
    series and month for the sums, and once more by load and route before they double; both
    panels and their comparison then stay in place."""
    hits = own.where("late_lines > 0").select(*LOAD_ORDER, *ROUTE).distinct().withColumn("hit", F.lit(True))
    asked = hits.join(own.select(*GRAIN).distinct(), list(ROUTE))
    sums = ["lines", "late_lines", *MEASURES, *[f"timely_{m}" for m in MEASURES]]
    steps = own.unionByName(asked, allowMissingColumns=True).repartition(*GRAIN).groupBy(*LOAD_ORDER, *GRAIN).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.max("hit").alias("hit"))
    earlier = Window.partitionBy(*GRAIN).orderBy(*LOAD_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    known = steps.withColumns({f"earlier_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("lines", *MEASURES)})

    def side(with_late: bool) -> Column:
        lines = F.col("lines") if with_late else F.col("lines") - F.col("late_lines")
        return F.struct(F.lit(with_late).alias("with_late"), (F.col("earlier_lines") + lines).alias("lines"), *[
            F.round(F.col(f"earlier_{m}") + F.col(m if with_late else f"timely_{m}"), 6).alias(m) for m in MEASURES])

    asked_for = known.where("hit").select("batch_id", *GRAIN, side(True).alias("with"), side(False).alias("without"))
    return by_route(asked_for, ("batch_id",)).select(
        "batch_id", *GRAIN, F.inline(F.array("with", "without"))).where("lines > 0")


def _differs(name: str) -> Column:
    before, after = F.col(f"before.{name}"), F.col(f"after.{name}")
    if name in EXACT:
        return ~before.eqNullSafe(after)
    return F.coalesce(F.abs(after - before) >= TOLERANCE[name], before.isNull() != after.isNull())
