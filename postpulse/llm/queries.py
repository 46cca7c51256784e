"""The operators applied to the standard tables: functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from .collocations import find_collocations
from .common import hash_bucket, read_parquet
from .decontamination import benchmark_overlap
from .exact_duplicates import exact_duplicate_groups
from .filter_audit import audit_filters
from .language_id import predict_language, train_language_model
from .licenses import LICENCE_FILE, scan_licences
from .near_duplicates import near_duplicate_groups
from .ngram_model import score_texts
from .packing import pack_documents
from .quality_rules import clean_documents
from .token_files import read_token_files, write_token_files
from .toxicity import score_toxicity, train_toxicity_model

END_ID = 2


def language_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = read_parquet(spark, base, "documents")
    model = train_language_model(docs, hash_bucket("doc_id", 4) != 2)
    return predict_language(docs, model).select(
        "doc_id", (hash_bucket("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def benchmark_words_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats ten-word windows of benchmark items, and of which."""
    found = benchmark_overlap(read_parquet(spark, base, "documents"), read_parquet(spark, base, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def token_file_digests(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each document."""
    folder = f"{new_run_dir(spark, 'token-files')}/files"
    write_token_files(read_parquet(spark, base, "documents"), folder, "word_bpe_49k.json", END_ID)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence of every document, its source and language being its directories.

    A source such as ``github.com/a/b/LICENSE`` or ``https://a.org/licence.html`` is a licence file. Documents from
    its directory and below have its licence, unless they state their own.
    """
    docs = read_parquet(spark, base, "documents")
    source = F.coalesce("source", F.lit("unknown"))
    licence_file = F.contains(source, F.lit("/")) & F.element_at(F.split(source, "/"), -1).rlike(LICENCE_FILE)
    path = F.when(licence_file, F.concat_ws(".", source, "doc_id")).otherwise(
        F.concat_ws("/", source, F.coalesce("lang", F.lit("und")), "doc_id"))
    return scan_licences(docs.select(path.alias("path"), "text")).select(
        F.regexp_extract("path", r"-?[0-9]+$", 0).cast("long").alias("doc_id"), "path", "licence", "cosine", "inherited_from")


def document_log_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    docs = read_parquet(spark, base, "documents")
    return score_texts(docs, hash_bucket("doc_id", 7) != 2).withColumn("held_out", hash_bucket("doc_id", 7) == 2)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules for every document."""
    return clean_documents(read_parquet(spark, base, "documents")).drop("cleaned")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs, labels = read_parquet(spark, base, "documents"), read_parquet(spark, base, "labels")
    model = train_toxicity_model(docs, labels, hash_bucket("doc_id", 5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", (hash_bucket("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "matches")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return pack_documents(read_parquet(spark, base, "documents"), "byte_bpe_50k.json", END_ID, with_ids=False).drop("ids")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_parquet(spark, base, "documents"), shingle_words=3, threshold=0.85)


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five text filters keep, remove, repeat and lose per source, in each of their 120 orders."""
    return audit_filters(read_parquet(spark, base, "documents"), read_parquet(spark, base, "labels"))


def exact_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents with the same text but for the case of A-Z; the one with the greatest id stays."""
    return exact_duplicate_groups(read_parquet(spark, base, "documents"))


def phrases_by_language(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return find_collocations(read_parquet(spark, base, "documents"))
