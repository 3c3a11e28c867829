"""The corpus pipeline stage by stage, and the digests that the corpus jobs return."""

import hashlib
import math
import os
import re
import struct
import zlib

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from civicflow.llm import jobs, quality, sharding
from civicflow.sources.tables import read_table
from tests.llm.rows import words

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def drawn_shard(doc_id, shards):
    """The winner of a draw in plain Python; a null leaves the hash's seed as it is."""
    seed = 42 if doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
    draws = [(xxhash.xxh64_intdigest(struct.pack("<i", i), seed) >> 11) + 0.5 for i in range(shards)]
    costs = [-math.log(d / 2**53) for d in draws]
    return costs.index(min(costs))


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def windows(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return found, {tuple(found[i : i + 10]) for i in range(max(1, len(found) - 9))} if found else set()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The smallest tables with rows made up for the test: no text, a text without words, benchmark text and a near copy."""
    docs = read_table(spark, SMALL, "documents")
    item = read_table(spark, SMALL, "benchmark").where("size(split(text, ' ')) > 12").orderBy("item_id").first()
    top = docs.agg(F.max("doc_id")).first()[0]
    copied = words(21, 80)
    texts = [None, " \n", " ".join(words(20, 30)) + " " + item.text, " ".join(copied), " ".join(copied[:79] + ["z"]), "a@b.example and +1 555 010 9999 é"]
    extra = spark.createDataFrame([(top + 1 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    made = tmp_path_factory.mktemp("corpus")
    docs.unionByName(extra, allowMissingColumns=True).write.parquet(f"{made}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, SMALL, name).write.parquet(f"{made}/{name}.parquet")
    return str(made)


def test_each_stage_keeps_columns_and_does_its_work(spark, folder):
    docs = read_table(spark, folder, "documents").withColumn("label", F.lit("x")).withColumn("labelled", F.lit(None).cast("int"))
    docs = docs.unionByName(docs.where("doc_id % 50 = 0"))  # some rows repeat
    every = {r.doc_id: r for r in docs.collect()}

    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    assert good.columns == docs.columns
    scores = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))
    assert sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in scores.collect() if r.score >= quality.THRESHOLD)

    single = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert single.columns == docs.columns
    kept = {r.doc_id: shingles(r.text) for r in single.collect()}
    sets = {i: shingles(r.text) for i, r in every.items()}
    near = lambda a, b: bool(a) and 100 * len(a & b) >= 80 * len(a | b)
    assert not any(near(a, b) for i, a in kept.items() for j, b in kept.items() if i < j)
    tied = {i for i, a in sets.items() if any(near(a, b) for j, b in sets.items() if i != j)}
    assert tied and set(sets) - tied <= set(kept)

    clean = corpus_pipeline.drop_benchmark_text(spark, docs, folder)
    assert clean.columns == docs.columns
    listed = {f" {' '.join(w)} " for r in read_table(spark, folder, "benchmark").collect() for w in windows(r.text)[1]}
    spaced = {i: f" {' '.join(windows(r.text)[0])} " for i, r in every.items()}
    assert {r.doc_id for r in clean.collect()} == {i for i, text in spaced.items() if not any(w in text for w in listed)} != set(every)

    mixed = corpus_pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())

    placed = corpus_pipeline.assign_shards(spark, docs, folder)
    assert placed.columns == [*docs.columns, "shard"]
    assert all(r.shard == drawn_shard(r.doc_id, jobs.SHARDS) for r in placed.collect())


def test_all_stages_in_a_row(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*read_table(spark, folder, "documents").columns, "shard"]
    assert 0 < found.select("doc_id").distinct().count() < read_table(spark, folder, "documents").count()


def test_a_null_key_draws_like_any_other(spark):
    rows = spark.createDataFrame([(None,), (-5,), (2**40,)], "doc_id long").withColumn("shard", sharding.rendezvous_shard([F.col("doc_id")], [1.0] * 9))
    assert all(r.shard == drawn_shard(r.doc_id, 9) for r in rows.collect())


def test_digests_of_shards(spark, folder):
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    for r in jobs.shard_documents(spark, folder).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert (r.shard, r.grown_shard) == (drawn_shard(r.doc_id, jobs.SHARDS), drawn_shard(r.doc_id, jobs.SHARDS + 1))


def test_digests_of_edited_texts(spark, folder):
    rows = sorted((r.doc_id, r.text or "") for r in read_table(spark, folder, "documents").collect())
    edited = {i: t[: len(t) - len(t) // 2] + after[: len(t) // 2] for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1])}
    found = {r.doc_id: r.edited_sha256 for r in jobs.fingerprint_documents(spark, folder).collect()}
    assert found == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in edited.items()}


def test_digests_of_benchmark_items(spark, folder):
    items = {str(r.item_id): windows(r.text)[1] for r in read_table(spark, folder, "benchmark").collect()}
    texts = {r.doc_id: f" {' '.join(windows(r.text)[0])} " for r in read_table(spark, folder, "documents").collect()}
    for r in jobs.find_contamination(spark, folder).collect():
        inside = sorted(i for i, found in items.items() if any(f" {' '.join(w)} " in texts[r.doc_id] for w in found))
        assert (r.n_items, r.items_sha256) == (len(inside), hashlib.sha256(",".join(inside).encode()).hexdigest())


def test_digests_of_personal_data(spark, folder):
    rows = read_table(spark, folder, "documents").collect()
    found = {r.doc_id: r for r in jobs.locate_personal_data(spark, folder).collect()}
    last = found[max(r.doc_id for r in rows)]
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone) == (1, 0, 0, 1)
    assert last.base_sha256 == hashlib.sha256(b"email:0:11,phone:16:31").hexdigest()
