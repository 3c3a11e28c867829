"""Runnable corpus jobs: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations`` as ``{name}.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import benchmarks, compression, fingerprints, jaccard, language_model, mixing, pii, quality, search, sharding, toxicity, trie, urls
from civicflow.llm.training import held_out
from civicflow.sources.tables import read_table

SHARDS = 24
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
TOXIC_FROM = 0.5
LM_FOLDS, LM_HELD_OUT = 7, 2


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the component of near copies that they belong to."""
    return jaccard.near_copies(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix weighted by source takes from each document."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, mixing.cycled_weights())
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", taken, "source")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and its slot there, and its shard if there were one more."""
    docs = read_table(spark, folder, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = [F.col("doc_id")]
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        sharding.rendezvous_shard(key, [1.0] * SHARDS).alias("shard"),
        sharding.rendezvous_shard(key, [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.number_within_shards(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all texts, and how far they survive the loss of half the text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = fingerprints.fingerprint_with_edits(docs, fingerprints.entropy_ranks(docs))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL allowed or blocked, by list rules and by the link graph."""
    judged = urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark text in the documents: words hit and items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = benchmarks.find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all texts under a model of the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % LM_FOLDS == LM_HELD_OUT, F.lit(False))
    model = language_model.train(docs.where(~held))
    scored = language_model.score_texts(docs.withColumn("held_out", held), model)
    total = F.lit(model.total).cast("long").alias("train_tokens")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", total, "base_score", "score")


def score_text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all texts, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def locate_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text: counts by kind and the places."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(pii.KINDS)],
        F.sha2(pii.written_spans(F.col("base")), 256).alias("base_sha256"),
        pii.written_spans(F.col("spans")).alias("spans"),
    )


def score_text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all texts, learned from the labelled ones that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, read_table(spark, folder, "labels")))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def build_prefix_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of a conversation, with what it shares with others."""
    paths = trie.conversation_paths(read_table(spark, folder, "conversations"))
    return trie.with_end_digests(trie.prefix_trie(paths))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judge_by_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Texts that are too short, too repetitive or too random for prose, with the counts behind it."""
    return compression.judge_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
