"""Exact, linearly interpolated quantiles of many groups at once, with bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer. Here approximate values just below and above each wanted rank
(``percentile_approx``, rank error at most n / accuracy) narrow the search first. A second
aggregate counts what lies below each such bracket and how often each value in it occurs;
running totals over those few values then find the exact ones. All of it happens in
Spark: only finished quantiles leave it.

Position convention: quantile p sits at p * (n - 1) in sorted order, linearly
interpolated between its neighbours (DuckDB ``quantile_cont``, pandas default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def group_quantiles(df: DataFrame, groups, value: str, probs=QUARTILES, accuracy: int = 10000,
                    weight: str | None = None) -> DataFrame:
    """One row per group: ``groups``, non_null, min, max and quantiles (an array as long as ``probs``).

    Null values don't count, and a group of nulls has no row. With ``weight``, a whole number,
    a row counts as that many. ``df`` is read twice, so it should be cheap to recompute."""
    groups = list(groups)
    rows = df.select(*groups, F.col(value).cast("double").alias("_v"), *([weight] if weight else [])).where("_v is not null")
    single = rows.withColumn("_one", F.explode(F.array_repeat(F.lit(1), F.col(weight).cast("int")))) if weight else rows
    margin = 3.0 / accuracy  # the error, and a rank for each neighbour
    edges = [max(0.0, p - margin) for p in probs] + [min(1.0, p + margin) for p in probs]
    found = single.groupBy(*groups).agg(
        F.count("_v").alias("non_null"), F.min("_v").alias("min"), F.max("_v").alias("max"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    k, few = len(probs), F.col("non_null") <= accuracy
    wanted = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(p) * (F.col("non_null") - 1)).alias("at"),
                                          F.when(few, F.col("min")).otherwise(F.col("_edges")[i]).alias("low"),
                                          F.when(few, F.col("max")).otherwise(F.col("_edges")[k + i]).alias("high"))
                                 for i, p in enumerate(probs)])).alias("_w")
    brackets = found.select(*groups, "non_null", "min", "max", wanted)
    key = [*groups, "non_null", "min", "max", "_w"]
    # Values below the bracket count together, under null, which comes first.
    cells = (rows.join(brackets, groups).where("_v <= _w.high")
             .groupBy(*key, F.when(F.col("_v") >= F.col("_w.low"), F.col("_v")).alias("_v"))
             .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")))
    so_far = Window.partitionBy(*key).orderBy(F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("_end", F.sum("_n").over(so_far))
    below, above = (F.min(F.when(F.col("_end") > rank, F.col("_v"))) for rank in (F.floor("_w.at"), F.ceil("_w.at")))
    exact = below + (F.max(F.col("_w.at")) - F.floor(F.max(F.col("_w.at")))) * (above - below)
    return (cells.groupBy(*key).agg(exact.alias("_q")).groupBy(*groups, "non_null", "min", "max")
            .agg(F.sort_array(F.collect_list(F.struct("_w.i", "_q")))["_q"].alias("quantiles")))


def column_stats(df: DataFrame, columns, probs=QUARTILES, accuracy: int = 10000) -> dict:
    """Per column: dict(min, max, non_null, quantiles=[...]) with exact quantiles."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(F.explode(pairs).alias("p")).select("p.*")
    none = {"min": None, "max": None, "non_null": 0, "quantiles": [None] * len(probs)}
    found = {r["column_name"]: {c: r[c] for c in none} for r in group_quantiles(
        long, ["column_name"], "value", probs, accuracy).collect()}
    return {c: found.get(c, none) for c in columns}


def approx_column_stats(df: DataFrame, columns, probs=QUARTILES, accuracy: int = 10000) -> dict:
    """As ``column_stats`` but quantiles straight from ``percentile_approx``
    (one pass; rank error at most non_null / accuracy)."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max"),
                 F.percentile_approx(x, list(probs), accuracy).alias(f"{c}__q")]
    row = df.agg(*aggs).first()
    return {c: {"min": row[f"{c}__min"], "max": row[f"{c}__max"], "non_null": row[f"{c}__n"],
                "quantiles": list(row[f"{c}__q"]) if row[f"{c}__q"] else [None] * len(probs)}
            for c in columns}
