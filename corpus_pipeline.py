"""From raw documents to training shards.

Each stage gets the documents that the one before kept, and its own result is
stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import benchmarks, jaccard, mixing, quality, sharding
from civicflow.llm.jobs import SHARDS
from civicflow.llm.storage import stored
from civicflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_copy(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold text of a benchmark."""
    return benchmarks.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    return mixing.mix_documents(docs, mixing.cycled_weights())


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the training shard that each document belongs to."""
    return docs.withColumn("shard", sharding.rendezvous_shard([F.col("doc_id")], [1.0] * SHARDS))


STAGES = [
    ("quality", keep_good_texts),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
