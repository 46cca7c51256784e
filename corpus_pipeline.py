"""A training corpus from raw documents: safe, clean, distinct, free of benchmark text, and packed.

``run(spark, folder)`` takes ``documents`` through the stages in order. Each stage gets what
the one before kept, written as Parquet and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import read_parquet, save_and_read
from postpulse.llm.decontamination import benchmark_overlap
from postpulse.llm.near_duplicates import near_duplicate_groups
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality_rules import keep_clean
from postpulse.llm.toxicity import keep_harmless, train_toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below one half, by a model learned from ``labels``."""
    model = train_toxicity_model(read_parquet(spark, folder, "documents"), read_parquet(spark, folder, "labels"), F.lit(True))
    return keep_harmless(docs, model)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sound documents, without the lines that fail the quality rules."""
    return keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    groups = near_duplicate_groups(docs)
    surplus = groups.where("NOT kept").select("doc_id").distinct()
    repeated = groups.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id")
    alone = docs.join(surplus.union(repeated), "doc_id", "left_anti").select(docs.columns)
    return alone.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any ten-word window of a benchmark item."""
    found = benchmark_overlap(docs, read_parquet(spark, folder, "benchmark")).where("n_hit > 0")
    texts = found.select(F.xxhash64("text").alias("text_hash")).distinct()
    return docs.join(texts, F.xxhash64(docs["text"]) == texts["text_hash"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of every document and their places in sequences of 1,024 tokens."""
    return pack_documents(docs, "byte_bpe_50k.json", end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_parquet(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_and_read(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
