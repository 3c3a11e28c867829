import re
from collections import Counter, defaultdict

import numpy as np

from civicflow.llm import components, jaccard, mixing
from civicflow.llm.components import connected_components
from civicflow.llm.jaccard import CountTree, keep_one_copy, links, near_copies
from tests.llm.rows import DOCS, odd_documents, words


def expected(rows):
    """Sizes and components by comparing every pair."""
    sets = []
    for _, text in rows:
        w = [x for x in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode().lower()) if x]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = defaultdict(list)
    for r, (doc_id, _) in zip(root, rows):
        least[r] += [doc_id] if doc_id is not None else []
    return Counter((d, len(s), min(least[r]) if s and least[r] else d) for (d, _), s, r in zip(rows, sets, root))


def check(spark, rows):
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected(rows)


def test_odd_rows_match_comparing_every_pair(spark):
    check(spark, [r[:2] for r in odd_documents()])


def test_a_large_group_of_near_copies_matches_comparing_every_pair(spark):
    # Over 256 documents share a passage, so both kinds of piece are cut.
    passage, rows = words(5, 50), []
    for i in range(400):
        text = list(passage)
        for k in range(i % 4):
            text[(7 * i + 13 * k) % 50] = f"w{i}x{k}"
        rows.append((i, " ".join(text + words(i, 3 + 40 * (i % 9 == 0)))))
    check(spark, rows)


def test_a_shared_passage_ties_a_document_with_much_text_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "FREQUENT", 3)
    passage = list(range(32))
    rows = [(i, passage) for i in range(5)] + [(5, passage[:14] + list(range(100, 118)))]
    found = defaultdict(set)
    for row in jaccard._block_keys(spark.createDataFrame(rows, "node long, keys array<long>")).collect():
        found[row.node].add(row.key)
    assert found[0] & found[5]


def test_the_tree_never_misses_a_point_within_the_bound():
    draw = np.random.default_rng(0)
    points = draw.poisson(2, (300, 64))
    points[100:] = np.abs(points[np.arange(200) % 100] + (draw.random((200, 64)) < 0.05))
    sizes = points.sum(1)
    tree = CountTree(points, sizes)
    for i in range(0, 300, 17):
        bound = np.minimum(points, points[i]).sum(1)
        assert set(tree.search(points[i], sizes[i])) == set(np.flatnonzero(180 * bound >= 80 * (sizes + sizes[i])))


def test_a_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_copy_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    kept = keep_one_copy(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id for r in kept.collect() if r.doc_id is not None))
    assert ids == [0, 0, 1, 3, 4, 5, 6, 7, 9, 10, 11, 12]  # id 0 stands for two texts; the copy in capitals has other words, as only A-Z are lower-cased
    assert keep_one_copy(docs.limit(0)).count() == 0


def test_links_without_points_are_none():
    assert links([np.zeros(64, np.uint16)], np.array([1]), None, None) == []


def test_copies_of_one_row_are_compared_once(spark, monkeypatch):
    compared, ties = [], jaccard._ties

    def counted(members, contents, piece, verified):
        compared.append(contents.count() if verified else None)
        return ties(members, contents, piece, verified)

    monkeypatch.setattr(jaccard, "_ties", counted)
    text = words(7, 60)
    rows = [(4, " ".join(text))] * 2_000 + [(2, " ".join(text[:59] + ["z"]))]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.component_id) for r in found.collect()) == {(4, 2): 2_000, (2, 2): 1}
    assert compared == [None, 2]


def test_work_for_a_group_of_near_copies_grows_with_its_size(spark, monkeypatch):
    blocks, dealt = [], jaccard._dealt

    def counted(*args):
        found = dealt(*args)
        blocks.append([len(r.members) for r in found.select("members").collect()])
        return found

    monkeypatch.setattr(jaccard, "_dealt", counted)
    # 30 sets of one block: 24 are near copies of each other, 6 have a half or more of their own.
    base = np.arange(100)
    sets = [np.concatenate((base[i % 5 :], 1000 * (i + 1) + np.arange(i % 5))) for i in range(24)]
    sets += [np.concatenate((base[:50], 1000 * (30 + i // 2) + np.arange(50))) for i in range(6)]
    members = spark.createDataFrame([(7, i) for i in range(30)], "block long, node long")
    contents = spark.createDataFrame([(i, [int(x) for x in s]) for i, s in enumerate(sets)], "node long, shingles array<long>")
    ties = jaccard._ties(members, contents, 6, verified=True)
    found = defaultdict(set)
    for r in connected_components(ties).collect():
        found[r.component].add(r.node)
    assert sorted(map(sorted, found.values())) == [list(range(24)), [24, 25], [26, 27], [28, 29]]
    first, second = blocks
    assert sum(first) <= 30 + 5  # everyone once, and the head in every piece
    assert sum(second) <= 24 + 6 * 5 + 6  # the tied ones meet one piece of loose ones


def test_tables_that_grow_with_the_corpus_are_never_broadcast(spark, monkeypatch):
    plans, store = [], jaccard.stored
    plan = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    for module in (components, jaccard):
        monkeypatch.setattr(module, "stored", lambda df, label: plan(df) or store(df, label))
    docs = spark.createDataFrame(odd_documents(), DOCS)
    plan(keep_one_copy(docs))
    plan(mixing.mix_documents(docs, mixing.cycled_weights()))
    assert sum("SortMergeJoin" in p for p in plans) >= 8
    assert not any("BroadcastExchange" in p for p in plans)
