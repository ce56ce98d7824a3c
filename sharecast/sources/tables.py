"""Readers, writers and the shared work folder.

Tables that jobs keep, and their progress, lie in Spark's warehouse folder, one set
per input folder. Scratch data goes under the session's checkpoint folder. On a
cluster both must be shared storage that all executors reach. A local session with
no checkpoint folder gets a fresh temporary one; a cluster session without one is
refused rather than silently writing to a machine-local disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.functions.columns import MISSING_TOKENS
from sharecast.sources.schemas import SHIPMENTS, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema when one is known."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))


def read_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shipments")


def read_shipments_text(spark: SparkSession, path: str, sep: str = "\t",
                        tokens=MISSING_TOKENS) -> DataFrame:
    """Read headed delimited shipment files (tab-separated by default).

    Columns are bound by header name, not position; missing ones are null and extra ones
    are dropped. A field that is exactly a missing-value token is null; all other text is
    kept as written, spaces and line breaks within quotes included. A line with more fields
    than the header fails the job. All files must have the same header."""
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("lineSep", "\n").option("multiLine", True).option("mode", "FAILFAST")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("columnPruning", False).csv(path))
    present = set(raw.columns)

    def field(name: str, kind) -> Column:
        if name not in present:
            return F.lit(None).cast(kind).alias(name)
        c = F.col(f"`{name}`")
        return F.when(~c.isin(list(tokens)), c).cast(kind).alias(name)

    return raw.select(*[field(f.name, f.dataType) for f in SHIPMENTS.fields])


def require_rows(df: DataFrame, what: str = "input") -> DataFrame:
    """Fail fast on empty input instead of producing an empty result downstream."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by this library."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sharecast-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job keeps a named table or its progress for the input folder ``tables_dir``.

    It lies in Spark's warehouse folder (``spark.sql.warehouse.dir``), which outlives the
    application: a later run finds the same path and replaces or continues what is there.
    Every input folder has its own outputs."""
    source = tables_dir.rstrip("/")
    key = f"{source.rpartition('/')[2]}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{warehouse}/sharecast/{key}/{name}"


def table_version(spark: SparkSession, tables_dir: str, name: str) -> int:
    """A number that changes when files of the table are added, removed or rewritten.

    Only the files' names, sizes and times are read."""
    files = read_table(spark, tables_dir, name).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64("*")), F.lit(0))).first()[0]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused location for intermediate data of one run."""
    return f"{work_root(spark)}/scratch/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as parquet, replacing what was there, and return it read back.

    Reading back cuts the lineage, so later stages restart from the written
    files rather than recomputing the plan after a lost executor. With
    ``partition_by`` the table gets one folder per value (readers filtering on
    it skip the other folders); it is read back with its own schema and column
    order."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read
    if partition_by:
        back = back.schema(df.schema)
    return back.parquet(path).select(*df.columns)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap. Above the
    bound the join is left to the planner (sort-merge, or AQE's own size-checked
    broadcast)."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage into the shared checkpoint folder.

    The rows are cached while the checkpoint is written, so the plan runs once
    rather than twice; the checkpoint keeps the plan's partitioning, so later
    windows keyed the same way do not shuffle again."""
    work_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
