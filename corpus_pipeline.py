"""From raw documents to training tokens: keep good texts, one of each near-duplicate group, no benchmark
passages, sources mixed to their weights, ids written as compressed files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridedemand.llm.common import stored, table
from ridedemand.llm.decontaminate import passages
from ridedemand.llm.mixing import mix
from ridedemand.llm.quality import score_quality, training_labels
from ridedemand.llm.simhash import near_duplicate_groups
from ridedemand.llm.token_files import token_digests
from ridedemand.session import run_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules score at 0.5 or more."""
    bad = score_quality(docs, training_labels(spark, sf_dir)).where("score < 0.5").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest doc_id of every near-duplicate group; rows may share a doc_id or have none."""
    rows = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "corpus/keyed-rows")
    groups = near_duplicate_groups(rows.select(F.col("row_key").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_key"), "component_id").join(rows.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row_key")
    return rows.join(first, "row_key", "left_semi").drop("row_key")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; rows are told apart by their text, as ids may be shared or missing."""
    key = F.xxhash64("text")
    found = passages(docs.select(key.alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    held = found.select(F.col("doc_id").alias("text_key")).distinct()
    return docs.withColumn("text_key", key).join(held, "text_key", "left_anti").drop("text_key")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of the sources; a document drawn twice has two rows."""
    return mix(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place, token count and checksum of each row in the written token files, which keep the mix's order."""
    return token_digests(docs.withColumn("mix_place", F.monotonically_increasing_id()), order_by="mix_place")


STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
    ("token output", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
