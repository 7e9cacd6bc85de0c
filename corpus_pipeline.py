"""From raw documents to shuffled training shards, one written stage after the other.

Every stage reads what its predecessor wrote, so each result can be inspected:
quality rules, near-duplicate removal, benchmark decontamination, mixing of
sources, sharding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.llm import decontaminate, mixing, quality_rules, sharding, simhash
from ferrule.session import read_table, scratch_path

SHARDS = 24


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash.keep_one(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark under ``root``."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that each source has its share of the words; some repeat."""
    return mixing.mix(docs, mixing.cyclic_weights(docs)).drop("mix_shard")


def sharded_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All remaining documents with their shard and their place in it."""
    return sharding.shard_rows(docs, SHARDS)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("source mix", mixed_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``; each result is a Parquet table in the shared scratch folder."""
    docs = read_table(spark, root, "documents")
    folder = scratch_path(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
