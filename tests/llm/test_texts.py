"""Fingerprints, benchmark text and language-model scores against plain Python."""

import math
import pickle
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import benchmarks, fingerprints, language_model
from tests.llm.rows import DOCS, odd_documents, words


def test_fingerprints_of_equal_texts_are_equal_and_edits_are_those_of_the_next_document(spark):
    rows = {i: t for i, t in enumerate([" ".join(words(i, 40 * i)) for i in range(30)] + [None, "", "short", "short"])}
    docs = spark.createDataFrame([(i, t) for i, t in rows.items()], "doc_id long, text string").repartition(5)
    ranks = fingerprints.entropy_ranks(docs)
    found = {r.doc_id: r for r in fingerprints.fingerprint_with_edits(docs, ranks).collect()}
    assert len(found) == len(rows)
    for i, text in rows.items():
        own, after = text or "", rows[(i + 1) % len(rows)] or ""
        half = len(own) // 2
        assert (found[i].n_chars, found[i].edited_text) == (len(own), own[: len(own) - half] + after[:half])
        if i > 3 and i < 29:
            assert found[i].near_edited > 0.3 > found[i].near_next
    assert found[32].fingerprint == found[33].fingerprint != ""
    assert found[32].near_next == 1.0


def test_entropy_levels_match_counting_each_window():
    data = np.frombuffer(("aaaa" * 20 + "".join(words(1, 60))).encode(), np.uint8)
    found = fingerprints.entropy_levels(data)
    for i in range(len(data) - 31):
        counts = Counter(data[i : i + 32].tolist()).values()
        assert found[i] == sum(round(8 * c * math.log2(c)) for c in counts)


def test_odd_and_missing_documents_have_fingerprints(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    ranks = fingerprints.entropy_ranks(docs)
    assert fingerprints.fingerprint_with_edits(docs, ranks).count() == docs.count()
    assert fingerprints.fingerprint_with_edits(docs.limit(0), ranks).count() == 0
    assert fingerprints.fingerprint_with_edits(docs.limit(1), ranks).count() == 1


def test_documents_without_an_id_spread_over_many_tasks(spark):
    rows = [(None, " ".join(words(i, 5))) for i in range(3_000)] + [(i, f"text {i}") for i in range(1_000)]
    dealt = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id")
    found = [(r.range, r.peek, r.place, r.tie, r.text) for r in dealt.collect()]
    own = sorted((place, tie, text, part) for part, peek, place, tie, text in found if not peek)
    assert len(own) == len(rows) and max(Counter(part for *_, part in own).values()) < 300
    # Ranges follow each other, and each one also has the first row of the next.
    assert [part for *_, part in own] == sorted(part for *_, part in own)
    peeks = {part: (place, tie) for part, peek, place, tie, _ in found if peek}
    after = {a[3]: b[:2] for a, b in zip(own, own[1:] + own[:1]) if a[3] != b[3]}
    assert peeks == after


def alphanumeric(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("part_bytes", [benchmarks.PART_BYTES, 60])
def test_benchmark_hits_match_a_search_word_by_word(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(benchmarks, "PART_BYTES", part_bytes)  # 60: several broadcast parts
    long = words(9, 25)
    items = [(1, " ".join(long)), (2, "tiny item"), (3, " ".join(long[5:17])), (4, None), (5, "--"), (10, "tiny item")]
    rows = odd_documents() + [
        (90, " ".join(words(4, 30) + long[3:16] + words(6, 5)), "s", None, None, None),
        (91, "A TINY, item! tiny-item tiny other item", "s", None, None, None),
        (92, " ".join(long[:9]), "s", None, None, None),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    found = benchmarks.find_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = Counter((r.doc_id, r.n_words, tuple(i for h in r.hits for i in range(h.start, h.end)), tuple(r["items"])) for r in found.collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        own, hit, ids = alphanumeric(text), set(), set()
        for item, item_text in items:
            target = alphanumeric(item_text)
            size = min(10, len(target))
            grams = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in grams:
                    hit |= set(range(i, i + size))
                    ids.add(str(item))
        want[doc_id, len(own), tuple(sorted(hit)), tuple(sorted(ids))] += 1
    assert got == want
    kept = benchmarks.drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns and {90, 91} & {r.doc_id for r in kept.collect()} == set()
    assert benchmarks.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == len(rows)


def test_only_texts_go_to_python_when_looking_for_benchmark_text(spark):
    # Python has no counterpart of calendar intervals, so rows that hold one must stay in Spark.
    docs = spark.createDataFrame([(1, "one two"), (2, "three")], "doc_id long, text string").withColumn("kept", F.make_interval(months=F.lit(1)))
    kept = benchmarks.drop_contaminated(docs, spark.createDataFrame([(7, "Two")], "item_id long, text string"))
    assert [tuple(r) for r in kept.select("doc_id", F.col("kept").cast("string")).collect()] == [(2, "1 months")]


def test_benchmark_text_without_an_item_id_is_hit(spark):
    docs = spark.createDataFrame([(1, "some tiny item here"), (2, "other text")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "tiny item"), (7, "item here")], "item_id long, text string")
    found = {r.doc_id: ([tuple(h) for h in r.hits], r["items"]) for r in benchmarks.find_benchmark_text(docs, items).collect()}
    assert found == {1: ([(1, 4)], ["7"]), 2: ([], [])}
    assert [r.doc_id for r in benchmarks.drop_contaminated(docs, items.where("item_id is null")).collect()] == [2]


def test_a_set_of_ngrams_takes_little_more_memory_than_its_text():
    items = [(str(i), " ".join(words(i, 2_000))) for i in range(50)]
    size = sum(len(text.encode()) for _, text in items)
    assert len(pickle.dumps(benchmarks.NgramSet(items * 3, 10))) < 10 * size


def white(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lower) if w] + [None]


@pytest.mark.parametrize("share", [1e-6, 0.01])
def test_single_word_scores_are_exact(spark, monkeypatch, share):
    monkeypatch.setattr(language_model, "WORD_SHARE", share)  # 0.01: most words take the join
    rows = odd_documents()
    docs = spark.createDataFrame(rows, DOCS)
    model = language_model.train(docs.where("doc_id % 2 = 0"))
    counts = Counter(w for r in rows if r[0] is not None and r[0] % 2 == 0 for w in white(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.total, model.distinct) == (total, distinct)
    found = language_model.score_texts(docs, model).collect()
    got = Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found)
    base = lambda text: sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in white(text))
    assert got == Counter((r[0], len(white(r[1])), sum(w in counts for w in white(r[1])), round(base(r[1]), 4)) for r in rows)


def test_pairs_raise_the_score_of_unseen_texts_in_known_order(spark):
    line = words(1, 40)
    texts = [(i, " ".join(line + words(i, 10))) for i in range(50)]
    model = language_model.train(spark.createDataFrame(texts, "doc_id long, text string"))
    new = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(sorted(line)))], "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(new, model).collect()}
    assert found[1].base_score == pytest.approx(found[2].base_score)
    assert found[1].score > found[2].score + 10


@pytest.mark.parametrize("share, part", [(1e-6, 1 << 22), (0.01, 1 << 22), (0.01, 150)])
def test_every_pair_counts_even_if_found_once(spark, monkeypatch, share, part):
    monkeypatch.setattr(language_model, "WORD_SHARE", share)  # 0.01: most words are counted in the filters
    monkeypatch.setattr(language_model, "PART_TOKENS", part)  # 150: many filters
    texts = [" ".join(words(i % 20, 30) + words(100 + i, 20)) for i in range(50)] + ["", None, "a a a a a a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    train = docs.where("doc_id % 5 <> 0")
    found = language_model.score_texts(docs, language_model.train(train)).collect()
    assert len(found) == len(texts)

    pairs_of = lambda text: list(zip([None] + white(text), white(text)))
    seen = [text for i, text in enumerate(texts) if i % 5]
    counts, pairs = Counter(w for text in seen for w in white(text)), Counter(p for text in seen for p in pairs_of(text))
    single = lambda b: (counts[b] + 1) / (sum(counts.values()) + len(counts) + 1)
    prior = language_model.PRIOR
    share_of = lambda a, b: (pairs[a, b] + prior * single(b)) / (counts[a] + prior)
    for row in found:
        own = pairs_of(texts[row.doc_id])
        # Counts read from a filter are right to half a level of its scale.
        error = 0.02 if share < 0.01 else math.log10(language_model.STEP) / 2
        assert row.score == pytest.approx(sum(math.log10(share_of(*p)) for p in own), abs=error * len(own))


def test_an_empty_corpus_scores(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.train(empty)
    row = language_model.score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0.0)


def test_the_filter_returns_counts_to_their_level():
    keys = np.arange(1, 2001, dtype=np.uint32)
    counts = 1 + keys.astype(np.int64) ** 2 % 5000
    held = language_model.LogFrequencyFilter.build(keys.astype(np.uint64), counts)
    ratio = held.counts(keys) / counts
    assert np.mean((ratio > 0.85) & (ratio < 1.2)) > 0.97
    assert np.mean(held.counts(keys + np.uint32(10**9)) > 0) < 0.03
    ones = language_model.LogFrequencyFilter.build(keys.astype(np.uint64), np.repeat([1, 2], 1000))
    assert np.mean(ones.counts(keys) == np.repeat([1, 2], 1000)) > 0.97
