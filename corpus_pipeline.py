"""Clean a corpus for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame. The folder
holds the tables `labels` and `benchmark` that two stages read. All but the
last return the columns of documents: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framewise.llm import byte_bpe, decontamination, simhash, substring_dedup, toxicity
from framewise.llm.common import read_table, settle


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    scores = toxicity.score(docs, toxicity.train(docs, read_table(spark, folder, "labels")))
    return docs.join(scores.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents the one with the smallest doc_id."""
    groups = simhash.near_duplicate_groups(docs)
    return docs.join(groups.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that earlier ones have; those left without words go."""
    kept = substring_dedup.remove_repeated_passages(docs).where("n_words > n_removed or n_words = 0")
    return kept.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its exact text."""
    decoded = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks())
    return decoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, folder), name)
    return docs
