"""Record-level data quality: typing, quarantine, load audit, de-duplication and
corrections.

De-duplication and correction merging are aggregations keyed by shipment_id
with ``max_by``/``max`` over an ordering struct. They combine on the map side,
so a record sent many times never lands in one task as raw copies, and no
window has to sort a whole key group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharecast import MEASURES
from sharecast.functions.columns import MISSING_TOKENS, month_start, nan_to_null, null_tokens
from sharecast.operators.cleaning import KEY_TEXT, quarantine_reason

DEDUPED_COLUMNS = ("shipment_id", "batch_id", "awb", "product", "origin_city", "destination_city",
                   "date", *MEASURES, "pieces", "loaded_at")

RECORD_FIELDS = ("product", "origin_city", "destination_city", "date", *MEASURES)

CORRECTED_FIELDS = {
    "product": "new_product",
    "benchmark_actual_weight": "new_actual_weight",
    "benchmark_chargeable_weight": "new_chargeable_weight",
    "benchmark_revenue": "new_revenue",
}


def assert_unique(df: DataFrame, keys, what: str = "table") -> DataFrame:
    """Fail if any combination of ``keys`` occurs twice; returns ``df`` unchanged.

    One aggregation with map-side combining; the check stops at the first
    duplicate found."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what} has a repeated key {[dup[0][k] for k in keys]}")
    return df


def typed_lines(shipments: DataFrame, date_format: str = "yyyy-MM-dd",
                tokens=MISSING_TOKENS) -> DataFrame:
    """Every raw line, typed: tokens null in the key text, date as its month's
    first day (an invalid day fails the job), NaN measures null."""
    return shipments.select(
        "shipment_id", "batch_id",
        *[null_tokens(c, tokens).alias(c) for c in KEY_TEXT[:3]],
        month_start(null_tokens("date", tokens), date_format).alias("date"),
        *[nan_to_null(m).alias(m) for m in MEASURES],
        "loaded_at")


def quarantined_lines(shipments: DataFrame, max_code_len: int = 3) -> DataFrame:
    """Raw lines that share calculation drops, unchanged, with the reason."""
    return (shipments.withColumn("reason", quarantine_reason(max_code_len))
            .where(F.col("reason").isNotNull())
            .select("shipment_id", "batch_id", "product", "origin_city", "destination_city",
                    "date", "benchmark_actual_weight", "loaded_at", "reason"))


def audit_loads(shipments: DataFrame, batches: DataFrame, max_code_len: int = 3) -> DataFrame:
    """Lines present, declared and rejected per load, with a status."""
    per_batch = (shipments.withColumn("_rej", quarantine_reason(max_code_len).isNotNull())
                 .groupBy("batch_id")
                 .agg(F.count(F.lit(1)).alias("loaded_rows"),
                      F.sum(F.col("_rej").cast("long")).alias("rejected_rows")))
    manifest = batches.select("batch_id", "source", "received_at", "declared_rows",
                              F.lit(True).alias("_in_manifest"))
    joined = manifest.join(per_batch, "batch_id", "full_outer")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0).cast("long"))
    status = (F.when(F.col("_in_manifest").isNull(), F.lit("missing_manifest"))
              .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
              .when(F.col("declared_rows") != loaded, F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return joined.select(
        "batch_id", "source", "received_at", "declared_rows",
        loaded.alias("loaded_rows"),
        F.coalesce(F.col("rejected_rows"), F.lit(0).cast("long")).alias("rejected_rows"),
        status.alias("status"))


def latest_versions(shipments: DataFrame, columns=DEDUPED_COLUMNS) -> DataFrame:
    """One line per shipment_id: latest loaded_at, then highest batch_id.

    Lines tied on both are copies of one record; so that repeated runs pick the
    same one, the remaining columns break the tie (largest value, null lowest)."""
    rest = [c for c in columns if c != "shipment_id"]
    order = ["loaded_at", "batch_id"] + [c for c in rest if c not in ("loaded_at", "batch_id")]
    pick = F.max_by(F.struct(*rest), F.struct(*order))
    return (shipments.groupBy("shipment_id").agg(pick.alias("_v"))
            .select("shipment_id", *[F.col(f"_v.{c}").alias(c) for c in rest]))


def correction_summary(corrections: DataFrame) -> DataFrame:
    """Per shipment_id: any delete, the number of corrections and, per field,
    the last non-null replacement by (corrected_at, correction_id)."""
    order = ("corrected_at", "correction_id")
    latest = {
        f"_new_{field}": F.max(F.when(F.col(src).isNotNull(),
                                      F.struct(*order, F.col(src).alias("v")))).getField("v")
        for field, src in CORRECTED_FIELDS.items()
    }
    return corrections.groupBy("shipment_id").agg(
        F.max((F.col("action") == "delete").cast("int")).alias("_deleted"),
        F.count(F.lit(1)).cast("int").alias("corrections_applied"),
        *[expr.alias(name) for name, expr in latest.items()])


def apply_corrections(base: DataFrame, corrections: DataFrame,
                      known_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge corrections into one-record-per-id ``base``.

    Returns (live records, corrections naming no base record). Deleted records
    are removed; replaced fields take the latest non-null replacement.
    ``known_ids`` (a shipment_id column) finds the unmatched corrections without
    recomputing ``base``; by default the ids of ``base`` are used."""
    summary = correction_summary(corrections)
    merged = base.join(summary, "shipment_id", "left")
    live = (merged.where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
            .withColumns({field: F.coalesce(F.col(f"_new_{field}"), F.col(field))
                          for field in CORRECTED_FIELDS})
            .withColumn("corrections_applied",
                        F.coalesce(F.col("corrections_applied"), F.lit(0)))
            .select("shipment_id", "batch_id", "product", "origin_city", "destination_city",
                    "date", *MEASURES, "loaded_at", "corrections_applied"))
    ids = base.select("shipment_id") if known_ids is None else known_ids
    orphans = corrections.join(ids, "shipment_id", "left_anti")
    return live, orphans


def record_history(shipments: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every version of each record, with the span of time in which it was the current one.

    At any time a record is its latest line so far with the latest replacement so far of each
    field, whether that came before or after the line. A delete ends it for good. ``valid_to``
    is null for what is still current. Lines and corrections that change no field add no
    version. Events at one instant are combined before the shuffle, then sorted per record."""
    rest = [c for c in DEDUPED_COLUMNS if c not in ("shipment_id", "batch_id", "loaded_at")]
    lines = shipments.groupBy("shipment_id", F.col("loaded_at").alias("at")).agg(
        F.max_by(F.struct(*RECORD_FIELDS), F.struct("batch_id", *rest)).alias("line"))
    replaced = {f: F.max(F.when(F.col(new).isNotNull(), F.struct("correction_id", F.col(new).alias("v")))).getField("v")
                for f, new in CORRECTED_FIELDS.items()}
    changes = corrections.groupBy("shipment_id", F.col("corrected_at").alias("at")).agg(
        F.max(F.col("action") == "delete").alias("deleted"), *[v.alias(f"new_{f}") for f, v in replaced.items()])
    order = Window.partitionBy("shipment_id").orderBy("at")
    # a line and a correction of the same instant are two events; both see all of that instant
    so_far = order.rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(name: str):
        return F.last(name, ignorenulls=True).over(so_far)

    fields = [F.coalesce(latest(f"new_{f}"), latest("line").getField(f)).alias(f) if f in CORRECTED_FIELDS
              else latest("line").getField(f).alias(f) for f in RECORD_FIELDS]
    states = lines.unionByName(changes, allowMissingColumns=True).select(
        "shipment_id", "at", latest("line").isNotNull().alias("known"),
        F.when(~F.coalesce(F.max("deleted").over(so_far), F.lit(False)), F.struct(*fields)).alias("now"))
    first = F.row_number().over(order) == 1
    changed = states.where("known").withColumn("new", first | ~F.col("now").eqNullSafe(F.lag("now").over(order)))
    spans = changed.where("new").withColumns({"valid_to": F.lead("at").over(order),
                                              "version": F.row_number().over(order)})
    return spans.where("now is not null").select("shipment_id", "version", "now.*", F.col("at").alias("valid_from"),
                                                 "valid_to")
