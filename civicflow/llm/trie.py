"""The prefix trie of conversations, built in sorted shards around a shared skeleton.

A conversation is a path of turns.  Splitters cut the sorted paths into shards of
like size.  A node that lies on no splitter's path has all its conversations in one
shard, which finishes it alone.  The few nodes that splitters pass, the skeleton, may
span shards: every shard sends what it has of them, and the parts are added up.  So a
first turn that a third of all conversations share costs each shard one row.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.mixing import word_count
from civicflow.llm.storage import stored

WIDTH = 16  # bytes of a turn's hash
SHARD_TURNS = 1_000_000  # turns of a shard, about
SAMPLES_PER_SHARD = 16  # conversations that a splitter is chosen from
ENDS_PER_ROW = 1 << 16  # ends of one skeleton node that a shard sends in a row
ROWS_PER_BATCH = 1 << 14

_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PIECE = "conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", ends array<long>, shared int, under int"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``path`` (the hashes of its turns) and ``words`` (of each turn).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in ascending
    order, null first; those of equal number by role, then by their hash.  A null role
    or text is empty, and repeated rows are turns of their own.  Rows without a
    ``conv_id`` are left out.  Other columns are ignored.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn"),
        role.alias("role"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("key"),
        word_count(text).alias("words"),
    )
    ordered = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))


class Skeleton:
    """The splitters, and the trie of their paths; its root is node 0 and parents come first."""

    def __init__(self, splitters: list[tuple[bytes, int, list[int]]]):
        self.cuts = [(path, conv_id) for path, conv_id, _ in splitters]
        self.nodes: dict[tuple[int, bytes], int] = {}
        self.parents, self.depths, self.words = [-1], [0], [0]
        for path, _, words in splitters:
            node = 0
            for depth, count in enumerate(words):
                step = node, path[depth * WIDTH : (depth + 1) * WIDTH]
                if step not in self.nodes:
                    self.nodes[step] = len(self.parents)
                    self.parents.append(node)
                    self.depths.append(depth + 1)
                    self.words.append(count)
                node = self.nodes[step]


def _skeleton(paths: DataFrame, shard_turns: int) -> Skeleton:
    """Splitters from an even choice of paths by their ids' hashes.  They decide how evenly
    shards are filled and nothing else, so every path counts in the result."""
    size = paths.agg(F.count(F.lit(1)).alias("convs"), F.sum(F.size("words")).alias("turns")).first()
    shards = 1 + max((size.turns or 0) // shard_turns, paths.sparkSession.sparkContext.defaultParallelism)
    one_in = max(1, size.convs // (shards * SAMPLES_PER_SHARD))
    chosen = sorted((bytes(r.path), r.conv_id, r.words) for r in paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(one_in)) == 0).collect())
    return Skeleton([chosen[len(chosen) * i // shards] for i in range(1, shards)] if len(chosen) >= shards else chosen)


def _common(a: bytes, b: bytes) -> int:
    """Turns that both paths start with."""
    turns = min(len(a), len(b)) // WIDTH
    if a[: turns * WIDTH] == b[: turns * WIDTH]:
        return turns
    x, y = (np.frombuffer(p, np.uint64, 2 * turns) for p in (a, b))
    return int(np.argmax(x != y)) // 2


class _Node:
    __slots__ = ("above", "depth", "words", "shared", "conv_id", "ends", *_COUNTS)

    def __init__(self, above: _Node | None, words: int, shared: int | None):
        self.above, self.words, self.shared = above, words, shared
        self.depth = above.depth + 1 if above else 0
        self.conv_id = None
        self.ends: list[int] = []
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0

    def add(self, conv_id: int | None, n: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n


class _Shard:
    """Grows the nodes of paths that come in order.  Only the current path is open, so what
    is held is that path and the finished nodes below its first one outside the skeleton."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.open = [_Node(None, 0, 0)]
        self.waiting: list[_Node] = []  # finished, but the smallest conversation of the node above isn't known yet
        self.rows: list[tuple] = []
        self.last = b""

    def add(self, path: bytes, conv_id: int, words: list[int]) -> None:
        same = _common(path, self.last)
        self.close(same + 1)
        for depth in range(same, len(words)):
            above = self.open[-1]
            step = above.shared, path[depth * WIDTH : (depth + 1) * WIDTH]
            self.open.append(_Node(above, words[depth], self.skeleton.nodes.get(step) if above.shared is not None else None))
        top = self.open[-1]
        top.add(conv_id, 1)
        top.ends.append(conv_id)
        if top.shared is not None and len(top.ends) == ENDS_PER_ROW:
            self.rows.append((None, top.depth, None, 0, 0, 0, 0, top.ends, top.shared, None))
            top.ends = []
        self.last = path

    def close(self, kept: int) -> None:
        """Finish all open nodes but the first ``kept``."""
        while len(self.open) > kept:
            node = self.open.pop()
            above = node.above
            if above:
                above.add(node.conv_id, node.n_convs)
            if node.shared is not None:
                self.rows.append(self._row(node, None))
                continue
            node.n_leaves = node.n_leaves or 1
            node.saved_tokens += (node.n_convs - 1) * node.words
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved_tokens += node.saved_tokens
            self.waiting.append(node)
            if above.shared is not None:
                self.rows += [self._row(n, n.above.conv_id if n.above.shared is None else None) for n in self.waiting]
                self.waiting = []

    @staticmethod
    def _row(node: _Node, parent: int | None) -> tuple:
        counts = (getattr(node, c) for c in _COUNTS)
        return (node.conv_id, node.depth, parent, *counts, node.ends, node.shared, node.above.shared if node.above else None)


@dataclass
class PrefixTrie:
    """``nodes`` has a row per node; ``ends`` are the conversations that end there, ascending.
    Those of skeleton nodes, which may be very many, are in ``shared_ends`` (``conv_id`` and
    ``depth`` of the node, and ``ends`` in pieces) and null in ``nodes``."""

    nodes: DataFrame
    shared_ends: DataFrame


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> PrefixTrie:
    """All distinct beginnings of the conversations in ``paths`` (``conv_id``, ``path``, ``words``).

    A node is named by its smallest member ``conv_id`` and its ``depth``; the root has
    depth 0, and conversations without turns end there.  ``n_convs`` counts members,
    ``n_children`` the nodes below it, ``n_leaves`` the childless ones of its subtree,
    itself included.  ``saved_tokens`` are the words that storing each node of the subtree
    once saves.  Without conversations there are no nodes.  A conversation's path, and a
    subtree outside the skeleton, must fit a task's memory.
    """
    spark = paths.sparkSession
    paths = stored(paths.select("conv_id", "path", "words"), "paths")
    skeleton = _skeleton(paths, shard_turns)
    known = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist())
            shard = pa.array([bisect_right(known.value.cuts, key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=["conv_id", "path", "words", "shard"])

    names = [part.split()[0] for part in _PIECE.split(", ")]
    types = [pa.list_(pa.int64()) if n == "ends" else pa.int32() if n in ("shared", "under") else pa.int64() for n in names]

    def packed(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(rows), ROWS_PER_BATCH):
            columns = zip(types, zip(*rows[i : i + ROWS_PER_BATCH]))
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for kind, values in columns], names=names)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            shard = shard or _Shard(known.value)
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "words"))):
                shard.add(*row)
            rows, shard.rows = shard.rows, []
            yield from packed(rows)
        if shard:
            shard.close(0)
            yield from packed(shard.rows)

    dealt = paths.mapInArrow(deal, "conv_id long, path binary, words array<long>, shard int")
    sorted_shards = dealt.repartitionById(len(skeleton.cuts) + 1, "shard").sortWithinPartitions("path", "conv_id")
    pieces = stored(sorted_shards.mapInArrow(grow, _PIECE), "trie-pieces")

    spans = spark.createDataFrame(_joined(skeleton, pieces), "shared int, conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS))
    above = F.broadcast(spans.select(F.col("shared").alias("under"), F.col("conv_id").alias("above")))
    own = pieces.where("shared is null").join(above, "under", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends"]
    nodes = own.select(*columns).unionByName(spans.withColumn("ends", F.lit(None).cast("array<long>")).select(*columns))
    ends = pieces.where("shared is not null and size(ends) > 0").select("shared", "ends")
    return PrefixTrie(nodes, ends.join(F.broadcast(spans.select("shared", "conv_id", "depth")), "shared").select("conv_id", "depth", "ends"))


def _joined(skeleton: Skeleton, pieces: DataFrame) -> list[tuple]:
    """The skeleton's nodes with the shards' parts added up, from the deepest to the root."""
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    parts = {r.shared: r for r in pieces.where("shared is not null").groupBy("shared").agg(F.min("conv_id").alias("conv_id"), *sums).collect()}
    children, leaves, saved = ([getattr(parts[i], c) if i in parts else 0 for i in range(len(skeleton.parents))] for c in _COUNTS[1:])
    rows = []
    for node in reversed(range(len(skeleton.parents))):
        if node not in parts:
            continue
        part, parent = parts[node], skeleton.parents[node]
        leaves[node] = leaves[node] or 1
        saved[node] += (part.n_convs - 1) * skeleton.words[node]
        if node:
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        above = parts[parent].conv_id if node else None
        rows.append((node, part.conv_id, skeleton.depths[node], above, part.n_convs, children[node], leaves[node], saved[node]))
    return rows


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """The nodes with ``ends_sha256`` in place of ``ends``: the SHA-256 of the ids joined by commas.

    One task hashes the ends of a skeleton node piece by piece, so it never holds them all.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for conv_id, depth, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if (conv_id, depth) != node:
                    if node:
                        yield row(node, state)
                    node, state = (conv_id, depth), None
                text = ",".join(map(str, ends)).encode()
                if state is None:
                    state = hashlib.sha256(text)
                else:
                    state.update(b"," + text)
        if node:
            yield row(node, state)

    def row(node: tuple[int, int], state) -> pa.RecordBatch:
        columns = [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int64()), pa.array([state.hexdigest()])]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "digest"])

    pieces = trie.shared_ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("ends")[0])
    digests = F.broadcast(pieces.mapInArrow(digest, "conv_id long, depth long, digest string"))
    own = F.sha2(F.array_join(F.coalesce("ends", F.array().cast("array<long>")), ",").cast("binary"), 256)
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("digest", own)).drop("ends", "digest")
