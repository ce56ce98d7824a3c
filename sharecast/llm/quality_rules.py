"""Quality rules as a ledger: judge every rule once, decide later.

``rule_ledger`` measures each text once and stores the measurements with one bit per
failed rule. Keeping or dropping is a separate step: a policy is a named, versioned set
of rules, that is a bit mask, so ``apply_policy`` changes a decision without reading the
texts again, and ``rule_ablation`` tells from the stored bits what each rule costs.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType, StructField, StructType

from sharecast.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\r\x0b\x0c"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_letters")

# Rule name -> condition under which a text fails it. A rule's bit is its position here,
# so new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "capitals": "2 * n_upper > n_letters",
}

POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": tuple(RULES),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The MEASURES of one text. Words are runs of anything but ASCII white space.

    A null text measures 0 throughout."""
    if not text:
        return (0,) * len(MEASURES)
    # bytes.split() cuts at exactly the six ASCII white-space characters, str.split() at more
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [x for x in text.split("\n") if x.strip(ASCII_SPACE)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        covered = bytearray(n)
        for i, w in enumerate(windows):
            if times[w] > 1:
                covered[i:i + 3] = b"\1\1\1"
        repeated = sum(covered)
    upper = sum(map(str.isupper, text))
    return (n, len(text) - sum(map(text.count, ASCII_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), upper,
            upper + sum(map(str.islower, text)))


@pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES), dtype="int64")


def rule_mask(names) -> int:
    """Bit mask of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(n) for n in set(names))


def rule_ledger(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col``, the MEASURES and ``failed_rules``, one bit per failed rule.

    One row per input row, repeated rows included; other columns are left out, so their
    names cannot clash. Null and empty texts fail ``few_words`` alone."""
    measured = (docs.select(F.col(id_col), measures(F.col(text)).alias("_m"))
                .select(id_col, "_m.*"))
    return measured.withColumn("failed_rules", failed_bits())


def failed_bits(prefix: str = "") -> Column:
    """One bit per rule of RULES, set where its condition holds over the measures.

    ``prefix`` names the struct that holds the measures, if one does."""
    bits = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        condition = re.sub(r"\b(?=(n|word)_)", prefix, condition)
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)))
    return bits


def passes(policy: str) -> Column:
    """True where no rule of the policy failed."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """The ledger with ``kept`` under a policy of POLICIES."""
    return ledger.withColumn("kept", passes(policy))


def with_verdict(docs: DataFrame, policy: str, text: str = "text") -> DataFrame:
    """Every row and column of ``docs`` with ``_kept``, the policy's verdict on its text."""
    measured = docs.withColumn("_m", measures(F.col(text)))
    mask = F.lit(rule_mask(POLICIES[policy]))
    return measured.withColumn("_kept", failed_bits("_m.").bitwiseAND(mask) == 0).drop("_m")


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: rows that fail it, and rows that only it rejects.

    The ledger is first reduced to its distinct failure patterns (at most two to the
    number of rules), so the comparison costs one small aggregate. Columns: rule, failed,
    rejected_by_it_alone (what dropping the rule would bring back)."""
    names = POLICIES[policy]
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(rule_mask(names))).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(rule_mask([n])).alias("bit"))
                                for n in names])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0))
                 .alias("rejected_by_it_alone")))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and tell whether the current policy keeps it."""
    ledger = apply_policy(rule_ledger(read_table(spark, tables_dir, "documents")), "v1")
    return ledger.withColumn("base_failed", ~passes("base"))
