"""Feature scaling fitted with one aggregate and applied with one projection.

Min-max maps a column to 0-100 by its minimum and maximum (a constant column
maps to 0, nulls stay null, nothing is clipped). The domain scaler routes named
columns to groups: revenue (clip at 0, ln(1 + x), then min-max), shares and
flags (x 100), ratios (centre by median, divide by the interquartile range,
then min-max) and counts and weights (min-max). The robust step is affine, so
the min-max after it cancels it exactly; its median and quartiles are kept in
the fitted state for reporting but are not needed to transform.

Both scalers also scale the target, and ``inverse`` maps a scaled prediction
back to the target's own unit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharecast.operators.quantiles import column_stats

# Column groups of the domain scaler.
REVENUE_COLUMNS = ("benchmark_revenue", "total_revenue", "ma3_revenue", "lag1_revenue",
                   "weighted_revenue")
SHARE_COLUMNS = ("weight_share", "share_revenue", "lag1_share", "ma3_share_wt", "product_avg_share",
                 "similar_routes_performance", "market_concentration", "weight_share_ma3",
                 "ma3_share_rev", "top3_concentration")
RATIO_COLUMNS = ("revenue_per_kg", "revenue_per_chargeable_kg", "chargeability_ratio",
                 "route_growth_trend", "share_vs_peers")
COUNT_COLUMNS = ("product_rank", "route_diversity", "active_count_ma3", "route_maturity", "month",
                 "quarter", "t", "route_size_quartile")
WEIGHT_COLUMNS = ("benchmark_actual_weight", "benchmark_chargeable_weight", "total_weight",
                  "route_total_volume", "lag1_actual_wt", "lag1_chargeable_wt")
BINARY_COLUMNS = ("is_market_leader",)

# Columns min-max scaling leaves alone: keys, labels and the categorical size bucket.
SIMPLE_EXCLUDED = ("route_size_quartile",)


def log_clip(c: Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


def minmax(c: Column, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo) * 100, or 0 for a constant column; null stays null."""
    if lo is None or hi is None:
        return c.cast("double")
    span = hi - lo
    if span == 0:
        return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (c.cast("double") - F.lit(lo)) / F.lit(span) * F.lit(100.0)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [c for c, t in df.dtypes
            if t in ("double", "float", "int", "bigint", "smallint", "tinyint")
            and c not in exclude]


@dataclass
class FittedScaler:
    """Fitted scaling state: per column, its method and statistics."""
    methods: dict = field(default_factory=dict)   # column -> "minmax" | "log_minmax" | "percent"
    stats: dict = field(default_factory=dict)     # column -> {"min", "max", ...}

    def column(self, name: str, c: Column | None = None) -> Column:
        c = F.col(name) if c is None else c
        method = self.methods[name]
        st = self.stats.get(name, {})
        if method == "percent":
            return c.cast("double") * F.lit(100.0)
        if method == "log_minmax":
            return minmax(log_clip(c.cast("double")), st.get("min"), st.get("max"))
        return minmax(c, st.get("min"), st.get("max"))

    def transform(self, df: DataFrame) -> DataFrame:
        present = [c for c in self.methods if c in df.columns]
        return df.withColumns({c: self.column(c) for c in present})

    def inverse(self, name: str, scaled: Column) -> Column:
        """Map a value on ``name``'s scaled axis back to its original unit."""
        method = self.methods[name]
        st = self.stats.get(name, {})
        if method == "percent":
            return scaled / F.lit(100.0)
        lo, hi = st.get("min"), st.get("max")
        if lo is None or hi is None:
            return scaled
        if method == "log_minmax":
            return F.expm1(F.lit(lo) + scaled / F.lit(100.0) * F.lit(hi - lo))
        if hi == lo:
            return F.lit(lo)
        return F.lit(lo) + scaled / F.lit(100.0) * F.lit(hi - lo)


def _minmax_stats(df: DataFrame, exprs: dict) -> dict:
    """min and max of each named expression, in one aggregate."""
    if not exprs:
        return {}
    aggs = []
    for name, e in exprs.items():
        aggs += [F.min(e).alias(f"{name}__min"), F.max(e).alias(f"{name}__max")]
    row = df.agg(*aggs).first()
    return {name: {"min": row[f"{name}__min"], "max": row[f"{name}__max"]} for name in exprs}


class SimpleScaler:
    """Min-max to 0-100 for every numeric column (or the given ones)."""

    def __init__(self, columns=None, exclude=SIMPLE_EXCLUDED):
        self.columns = columns
        self.exclude = exclude

    def fit(self, df: DataFrame) -> FittedScaler:
        cols = list(self.columns) if self.columns else numeric_columns(df, self.exclude)
        stats = _minmax_stats(df, {c: F.col(c).cast("double") for c in cols})
        return FittedScaler({c: "minmax" for c in cols}, stats)


class DomainScaler:
    """Group-wise scaling of the named feature columns; others pass through.

    ``robust_stats`` also computes each ratio column's exact median and
    quartiles for the fitted state (two more passes over the data)."""

    def __init__(self, robust_stats: bool = False):
        self.robust_stats = robust_stats

    def fit(self, df: DataFrame) -> FittedScaler:
        cols = set(df.columns)
        methods = {}
        for c in REVENUE_COLUMNS:
            if c in cols:
                methods[c] = "log_minmax"
        for c in SHARE_COLUMNS + BINARY_COLUMNS:
            if c in cols:
                methods[c] = "percent"
        for c in RATIO_COLUMNS + COUNT_COLUMNS + WEIGHT_COLUMNS:
            if c in cols:
                methods[c] = "minmax"
        exprs = {c: (log_clip(F.col(c).cast("double")) if m == "log_minmax"
                     else F.col(c).cast("double"))
                 for c, m in methods.items() if m != "percent"}
        stats = _minmax_stats(df, exprs)
        if self.robust_stats:
            ratio = [c for c in RATIO_COLUMNS if c in cols]
            for c, st in column_stats(df, ratio).items():
                stats[c].update({"q1": st["quantiles"][0], "median": st["quantiles"][1],
                                 "q3": st["quantiles"][2]})
        return FittedScaler(methods, stats)


def robust_then_minmax(df: DataFrame, columns) -> DataFrame:
    """The ratio scaling written out step by step: (x - median) / IQR (IQR 0 -> 1)
    with exact interpolated quartiles, then min-max of the result."""
    stats = column_stats(df, columns)
    robust = {}
    for c in columns:
        q1, med, q3 = stats[c]["quantiles"]
        iqr = (q3 - q1) if q1 is not None and q3 is not None else 1.0
        iqr = iqr if iqr != 0 else 1.0
        med = med if med is not None else 0.0
        robust[c] = (F.col(c).cast("double") - F.lit(med)) / F.lit(iqr)
    step = df.withColumns(robust)
    mm = _minmax_stats(step, {c: F.col(c) for c in columns})
    return step.withColumns({c: minmax(F.col(c), mm[c]["min"], mm[c]["max"]) for c in columns})
