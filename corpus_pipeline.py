"""Clean a documents table for training: one stage after the other, each over all rows the last one kept.

Toxic documents go, one document of each group of near duplicates stays, documents
that hold benchmark passages go, secrets are replaced by a mark, and what is left is encoded.
Every stage's result is written as Parquet to the session's shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.llm import bpe, decontaminate, near_duplicates, secret_scan, toxicity
from supplyscore.llm.corpus import corpus_table
from supplyscore.sources.storage import reliable_checkpoint, run_dir


def in_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents that are ("left_semi") or aren't ("left_anti") among `rows`, which hold a doc_id and a text's hash."""
    rows = rows.toDF("id", "hash")
    same = docs["doc_id"].eqNullSafe(rows["id"]) & (F.xxhash64(docs["text"]) == rows["hash"])
    return docs.join(rows, same, how)


def keep_clean_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents whose toxicity score reaches 0.5. The model learns from the labels of the corpus folder."""
    model = toxicity.train(docs, corpus_table(spark, root, "labels"))
    return docs.where(toxicity.score_toxicity(model) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near duplicates, and all texts without words.

    Where a group has several rows with that doc_id, or no row with one, one of them stays.
    """
    groups = reliable_checkpoint(near_duplicates.group_near_duplicates(docs).where("kept OR group_key IS NULL"))
    rows = groups.groupBy("group_key", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("times"))
    first = F.min(F.struct("doc_id", "text_hash", "times")).alias("first")
    chosen = rows.where("group_key IS NOT NULL").groupBy("group_key").agg(first).select("first.*")
    once = chosen.where("times = 1").drop("times").union(rows.where("group_key IS NULL").select("doc_id", "text_hash"))
    kept = in_rows(docs, once, "left_semi")
    repeated = chosen.where("times > 1").drop("times")
    if repeated.isEmpty():
        return kept
    return kept.union(in_rows(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark table of the corpus folder."""
    found = decontaminate.find_overlaps(docs, corpus_table(spark, root, "benchmark"))
    return in_rows(docs, found.where("contaminated").select("doc_id", "text_hash"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces every secret by a mark and counts the characters anew. No document goes."""
    masked = docs.withColumn("text", secret_scan.redact_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document (32-bit little-endian), with their number and a digest of the decoded text."""
    encoded = bpe.encode_texts(docs)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", keep_clean_language),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of a corpus folder."""
    docs, folder = corpus_table(spark, root), run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
