"""Ready-to-run jobs over a corpus folder: each takes (spark, folder) and returns a DataFrame.

They apply the operators of this package to the whole `documents` table and put digests
in the place of long texts, so that results stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscore.llm import bpe, decontaminate, fingerprint, licences, near_duplicates, secret_scan, toxicity
from supplyscore.llm.corpus import corpus_table
from supplyscore.llm.repeated_bytes import remove_repeated_bytes
from supplyscore.llm.repeated_words import remove_repeated_words
from supplyscore.llm.simhash_groups import group_by_simhash
from supplyscore.llm.token_files import read_token_files, write_token_files
from supplyscore.sources.storage import run_dir


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that stand earlier in the corpus, and a digest of the rest."""
    found = remove_repeated_bytes(corpus_table(spark, root))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates.group_near_duplicates(corpus_table(spark, root))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as files of token ids, and returns what a reader finds in them."""
    path = run_dir(spark, "token-files")
    write_token_files(corpus_table(spark, root), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return decontaminate.find_overlaps(corpus_table(spark, root), corpus_table(spark, root, "benchmark"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of documents, and how they tell an edited text from another document."""
    return fingerprint.compare_with_edits(corpus_table(spark, root))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, by a model learnt from part of the labels."""
    return toxicity.score_documents(corpus_table(spark, root), corpus_table(spark, root, "labels"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials and random-looking strings in each document."""
    return secret_scan.scan_secrets(corpus_table(spark, root))


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licences.scan_licences(corpus_table(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that earlier documents hold in the same order, and a digest of the rest."""
    found = remove_repeated_words(corpus_table(spark, root))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return bpe.encode_digests(corpus_table(spark, root))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Similarity fingerprint of each document, and the group that close fingerprints form."""
    return group_by_simhash(corpus_table(spark, root))
