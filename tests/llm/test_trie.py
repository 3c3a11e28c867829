"""The prefix trie against building every node in plain Python."""

import hashlib
import re
from collections import defaultdict

import pytest

from civicflow.llm import trie

TURNS = "conv_id long, turn long, role string, text string, path string, under int"


def made_up_turns() -> list[tuple]:
    """Chats invented for the test: shared beginnings, equal chats, one long one, nulls and repeated rows."""
    rows = []
    for c in range(120):
        said = ["hello there", "how are you", f"topic {c % 7}", f"detail {c % 30}", "bye"][: 1 + c % 5]
        rows += [(c, t, "user" if t % 2 == 0 else "assistant", text) for t, text in enumerate(said)]
    rows += [(c, 0, "user", "the same short chat") for c in range(500, 600)]
    rows += [(700, t, "user", "again " * (t % 3)) for t in range(300)] + [(701, t, "user", "again " * (t % 3)) for t in range(290)]
    rows += [(800, None, None, None), (800, 1, "user", None), (801, 1, None, ""), (802, 0, "use", "rhello there"), (803, 0, "user", "twice"), (803, 0, "user", "twice")]
    return [(*row, "p", 1) for row in rows] + [(None, 0, "user", "nobody's", "p", 1)]


def plain_nodes(rows: list[tuple]) -> set[tuple]:
    turns, members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv_id]))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                below[path[: depth - 1]].add(path[:depth])
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[p] for p in below[path])
    digest = lambda path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    above = lambda path: min(members[path[:-1]]) if path else None
    return {(min(m), len(p), above(p), len(m), len(below[p]), leaves[p], saved[p], digest(p)) for p, m in members.items()}


@pytest.mark.parametrize("shard_turns, per_row", [(trie.SHARD_TURNS, trie.ENDS_PER_ROW), (20, 3)])
def test_every_node_matches_plain_python(spark, monkeypatch, shard_turns, per_row):
    monkeypatch.setattr(trie, "ENDS_PER_ROW", per_row)  # 3: ends of a skeleton node come in many pieces
    rows = made_up_turns()
    turns = spark.createDataFrame(rows, TURNS).repartition(7)
    found = trie.with_end_digests(trie.prefix_trie(trie.conversation_paths(turns), shard_turns))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    got = [tuple(r) for r in found.select(*columns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_nodes(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    paths = spark.createDataFrame([(4, b"", []), (2, b"", [])], "conv_id long, path binary, words array<long>")
    (root,) = trie.with_end_digests(trie.prefix_trie(paths)).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (2, 0, None, 2, 0, 1)
    assert root.ends_sha256 == hashlib.sha256(b"2,4").hexdigest()
    assert trie.with_end_digests(trie.prefix_trie(paths.limit(0))).count() == 0
