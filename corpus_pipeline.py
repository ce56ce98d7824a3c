"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, is written as Parquet and read
again, so a lost executor or a restart never repeats the stages before it. Stages that filter
carry each document whole in one column, so no column of theirs clashes with its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.encoding import tokenizer_text
from sharecast.llm.near_duplicates import near_duplicate_classes
from sharecast.llm.packing import pack_documents
from sharecast.llm.quality_model import learn_quality, score_quality
from sharecast.llm.quality_rules import with_verdict
from sharecast.sources.tables import read_table, scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a rule of the current policy."""
    whole = docs.select("text", F.struct("*").alias("document"))
    return with_verdict(whole, "v1").where("_kept").select("document.*")


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the model, trained on the labelled ones among them, finds poor."""
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    whole = docs.select("text", F.struct("*").alias("document"))
    return score_quality(whole, model).where("score >= 0.5").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates.

    Different texts that share an id or have none are documents of their own. One without an
    id is kept only where no other of its class has one."""
    key = F.struct(F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text")).alias("key")
    keyed = docs.select(key, "doc_id", "text")
    classes = near_duplicate_classes(keyed, id_col="key").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    heads = keyed.select("key", "doc_id").join(classes, "key").groupBy("class_id").agg(first).select("first.key")
    whole = docs.select(key, F.struct("*").alias("document"))
    return whole.join(heads, "key", "semi").dropDuplicates(["key"]).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 ids, one row per piece."""
    return pack_documents(docs, tokenizer_text("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
