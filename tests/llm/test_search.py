"""Lexical search against scoring every document in plain Python."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from civicflow.llm import search
from tests.llm.rows import DOCS, odd_documents, words


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(rows, items, most):
    """``(item, rank, document, score)`` for documents with an id."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in rows]
    total_docs = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    having = Counter(t for _, c in counts for t in c)
    found = Counter()
    for item, text in items:
        scores = []
        for doc_id, own in counts:
            length = 50 + 50 * sum(own.values()) * total_docs // max(1, total)
            weight = lambda t: math.floor(1000 * math.log((2 * total_docs + 2) / (2 * having[t] + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in set(terms(text)) if t in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found.update((item, place + 1, doc_id, -score) for place, (score, doc_id) in enumerate(sorted(scores)[:most]))
    return found


@pytest.mark.parametrize("part_bytes, partitions", [(search.PART_BYTES, 3), (200, 1)])
def test_results_match_scoring_every_document(spark, monkeypatch, part_bytes, partitions):
    monkeypatch.setattr(search, "PART_BYTES", part_bytes)  # 200: items are searched for in several parts
    rows = odd_documents() + [(100 + i, " ".join(words(i % 90, 5 + i % 40)), "s", None, None, None) for i in range(400)]
    items = [(i, " ".join(words(i, 12))) for i in range(12)] + [(20, None), (21, ""), (22, "nowhere-found"), (None, "one two"), (5, " ".join(words(5, 12)))]
    docs = spark.createDataFrame(rows, DOCS).repartition(partitions)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")  # several blocks a task, so later ones are skipped through
    try:
        found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), most=7).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == plain_search([r[:2] for r in rows], items, 7)


def test_nothing_is_found_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "text")], "item_id string, text string")
    assert [tuple(r)[:3] for r in search.search(docs, items).collect()] == [("a", 1, 1)]
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0


def test_pair_bounds_hold_and_are_closer_than_single_maxima():
    pick = np.random.default_rng(1)
    docs = [np.sort(pick.choice(60, 25, replace=False)) for _ in range(6)]
    impacts = [pick.integers(1, 100, 25) for _ in docs]
    begins = np.arange(7) * 25
    block = search.Block(np.arange(6), begins, np.concatenate(docs), np.concatenate(impacts))
    joint = block.joint_maxima(np.array([[0, 1], [2, 3], [4, 5]]), 60)
    most = search.bounds(list(range(6)), [0, 1, 2], block.highest, joint)
    scores = np.zeros(60, np.int64)
    for i in range(6):
        scores[docs[i]] += impacts[i]
        assert scores.max() <= most[i + 1] <= sum(block.highest[t] for t in range(i + 1))
    assert most[6] < sum(block.highest.values())
    least = int(np.sort(scores)[-5])
    found, of = search.search_block(block, 60, list(range(6)), most, least)
    assert dict(zip(found.tolist(), of.tolist())) == {d: s for d, s in enumerate(scores.tolist()) if s >= least}
