"""Line-level cleaning of raw shipment records.

A clean line has its missing-value tokens nulled, no null key (product, both
city codes, day) and city codes of at most ``max_code_len`` characters; its day
becomes the first day of its month. Codes keep case and spaces as given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharecast import MEASURES
from sharecast.functions.columns import (MISSING_TOKENS, month_start, nan_to_null, null_tokens,
                                         strict_day)

KEY_TEXT = ("product", "origin_city", "destination_city", "date")


def null_missing_tokens(df: DataFrame, tokens=MISSING_TOKENS) -> DataFrame:
    """Null the key text columns that hold a missing token and NaN measures."""
    return df.withColumns(
        {c: null_tokens(c, tokens) for c in KEY_TEXT}
        | {m: nan_to_null(m) for m in MEASURES}
    )


def null_key_fault() -> Column:
    """True when any key is null (after token nulling)."""
    return (F.col("product").isNull() | F.col("origin_city").isNull()
            | F.col("destination_city").isNull() | F.col("date").isNull())


def long_code_fault(max_code_len: int = 3) -> Column:
    return ((F.length("origin_city") > max_code_len)
            | (F.length("destination_city") > max_code_len))


def clean_lines(shipments: DataFrame, max_code_len: int = 3, date_format: str = "yyyy-MM-dd",
                tokens=MISSING_TOKENS, carry=(), keep_day: bool = False) -> DataFrame:
    """Keep lines usable for share calculation, projected to key and measures.

    Repeats are kept (they count). The projection happens first so the parquet
    scan reads only the seven needed columns (plus the raw columns named in
    ``carry``); the key filters are pushed to the scan as ``IsNotNull``
    predicates. ``keep_day`` also keeps the parsed day as ``day``."""
    raw = shipments.select(*KEY_TEXT, *MEASURES, *carry).where(
        F.col("product").isNotNull() & F.col("origin_city").isNotNull()
        & F.col("destination_city").isNotNull() & F.col("date").isNotNull())
    df = null_missing_tokens(raw, tokens)
    clean = df.where(~null_key_fault() & ~long_code_fault(max_code_len))
    if keep_day:
        clean = clean.withColumn("day", strict_day("date", date_format))
    return clean.withColumn("date", month_start("date", date_format))


def quarantine_reason(max_code_len: int = 3, tokens=MISSING_TOKENS) -> Column:
    """Why share calculation drops a raw line: null_key, long_code or null (kept).

    Evaluated on the raw columns, tokens included."""
    keys = [null_tokens(c, tokens) for c in KEY_TEXT]
    null_key = keys[0].isNull() | keys[1].isNull() | keys[2].isNull() | keys[3].isNull()
    long_code = ((F.length(keys[1]) > max_code_len) | (F.length(keys[2]) > max_code_len))
    return (F.when(null_key, F.lit("null_key"))
             .when(long_code, F.lit("long_code"))
             .otherwise(F.lit(None).cast("string")))
