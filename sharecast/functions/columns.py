"""Column-expression helpers. All are built-in Spark expressions (no Python UDF),
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that raw feeds use for "missing"; matched exactly (case and spaces count).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "")

# Trend labels, in the order they are tested.
TREND_LABELS = ("new", "not_present", "disappeared", "stable", "growth", "decline")


def null_tokens(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """Null out a text value that is one of the missing-value tokens."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into SQL NULL so sums and comparisons ignore it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c.cast("double"))


def strict_day(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a day as text; a non-null text that is not a valid day fails the job,
    whatever the session's ANSI setting."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(text, fmt)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("invalid day: "), text))).otherwise(parsed)


def month_start(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a day as text (strictly, see ``strict_day``) and truncate it to the
    first day of its month."""
    return F.trunc(strict_day(text, fmt), "month")


def ratio_if_positive(num: Column | str, den: Column | str) -> Column:
    """num / den when den is strictly positive, else 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def finite_or(c: Column, default: float | None = 0.0) -> Column:
    """Replace null, NaN and +/-infinity by ``default``."""
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(default).cast("double")).otherwise(c)


def trend_label(share: Column | str, history: Column | str, threshold: float) -> Column:
    """Classify a share against its trailing active mean ``history``.

    First match wins: no history -> new (share > 0) or not_present; share 0 with
    positive history -> disappeared; within ``threshold`` -> stable; above ->
    growth; else decline."""
    s = F.col(share) if isinstance(share, str) else share
    h = F.col(history) if isinstance(history, str) else history
    return (
        F.when(h.isNull() & (s > 0), F.lit("new"))
        .when(h.isNull(), F.lit("not_present"))
        .when((s == 0) & (h > 0), F.lit("disappeared"))
        .when(F.abs(s - h) <= F.lit(threshold), F.lit("stable"))
        .when(s > h, F.lit("growth"))
        .otherwise(F.lit("decline"))
    )


def month_index(d: Column | str) -> Column:
    """Months since year 0 (year * 12 + month); consecutive months differ by 1."""
    d = F.col(d) if isinstance(d, str) else d
    return F.year(d) * 12 + F.month(d)
