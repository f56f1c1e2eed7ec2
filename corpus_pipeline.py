"""Prepares a corpus for training: quality rules, near duplicates, secrets, then packing.

Each stage takes (spark, docs, data folder) and returns a DataFrame, which is
written and read back before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm.packing import pack_documents
from quoteloom.llm.quality import judge_documents
from quoteloom.llm.secrets import redact_secrets
from quoteloom.llm.simhash import near_duplicate_groups
from quoteloom.plans.storage import written


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds a key that only equal rows share; it never is null, unlike doc_id."""
    return docs.withColumn("row_key", F.concat_ws(":", F.xxhash64(*docs.columns), F.xxhash64(F.reverse(F.col("text").cast("string")), "doc_id")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep; equal rows are judged alike, so all or none of them stay."""
    verdicts = judge_documents(_keyed(docs).select("row_key", "text", "lang", "source")).where("kept")
    return _keyed(docs).join(verdicts.select("row_key").distinct(), "row_key", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, and one copy of it."""
    groups = near_duplicate_groups(_keyed(docs).select("doc_id", "row_key", "text"))
    # Groups whose documents all lack a doc_id go by their fingerprint.
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("#"), "fingerprint"))
    first = groups.groupBy(group.alias("group")).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    kept = written(spark, first.select("first.row_key"), "kept_documents")
    rows = _keyed(docs).join(kept, "row_key", "left_semi")
    return rows.dropDuplicates(["row_key"]).select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials replaced in their texts and n_chars counted anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), name)
    return docs
