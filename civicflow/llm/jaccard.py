"""Near copies by an n-gram Jaccard join on count vectors.

A document's set holds its distinct 5-word shingles.  Shingles are hashed into
groups, and the counts per group are the document's point.  Two sets share at most
the sum of the smaller counts of each group, and that bound also holds for the
corner of a box around many points.  So a tree of boxes (an R-tree) finds the few
points that can be similar enough, and only those are compared shingle by shingle.

One tree over a whole corpus would prune nothing: in a few dimensions unrelated
documents of equal length lie close together.  Documents are therefore dealt into
blocks first, by their lowest-hashed shingles: of the 32 lowest ones two sets with a
similarity of 0.8 or more share all but a few, and miss each other altogether with
a chance below 1 in 10^9.  In three steps,

1. equal sets become one point, and blocks are searched with count vectors alone,
   which ties documents that may be similar to candidate groups,
2. the shingles of each candidate group are brought together once, and pairs that
   pass the bound are verified, unless a chain of verified pairs already ties them,
3. verified links give the connected components.

Blocks and groups of any size are cut into pieces that share one document.  Those that
a piece ties to it are done; only the others meet the other pieces, two pieces at a
time, so no task holds more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.components import connected_components
from civicflow.llm.storage import matched, stored
from civicflow.llm.text import LOWER, NOT_WHITE, Texts, run_hashes, slices, window_hashes

SHINGLE = 5
LOWEST = 32  # shingles by which a document is dealt into blocks
FREQUENT = 256  # documents with a shingle from which on it counts as a shared passage
PASSAGE_KEYS = 13  # such shingles used for a document whose other ones may not tie it
ENOUGH = 23  # other ones among the lowest that do: so many are all unshared with a chance below 1 in 10^9
GROUPS = 64  # dimensions of a point in the tree
BLOCK_PIECE = 512
GROUP_PIECE = 100
FANOUT = 16


def shingles(part: Texts) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one, an empty one has none."""
    starts, ends, firsts = part.words(NOT_WHITE)
    words = run_hashes(LOWER[part.data], starts, ends)
    windows = window_hashes(words, SHINGLE).view(np.int64)
    for a, b in zip(firsts[:-1], firsts[1:]):
        if b - a >= SHINGLE:
            yield np.unique(windows[a : b - SHINGLE + 1])
        else:
            yield window_hashes(words[a:b], b - a).view(np.int64) if b > a else np.zeros(0, np.int64)


def count_vector(found: np.ndarray) -> np.ndarray:
    """Shingles per hash group.  Longer sets get more groups, always a multiple of :data:`GROUPS`."""
    groups = max(GROUPS, 1 << int(len(found) // 4).bit_length())
    return np.bincount(found & (groups - 1), minlength=groups).astype(np.uint16)


def folded(vector: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """The same counts in fewer groups."""
    return vector.reshape(-1, groups).sum(0, dtype=np.int64)


def similar(common: int, a: int, b: int) -> bool:
    """Whether ``common`` shingles make sets of these sizes similar: 100 * intersection >= 80 * union."""
    return 100 * common >= 80 * (a + b - common)


class CountTree:
    """An R-tree over points, packed by size; a box is its upper corner and its smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, least = self.levels[-1]
            cuts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Points whose sets may be similar: the summed minima allow enough common shingles."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            bound = np.minimum(corners[at], point).sum(1)
            at = at[180 * bound >= 80 * (size + least[at])]
            if depth:
                below = len(self.levels[depth - 1][1])
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < below]
        return self.order[at]


def links(vectors: list[np.ndarray], sizes: np.ndarray, sides: np.ndarray | None, sets: list[np.ndarray] | None) -> list[tuple[int, int]]:
    """Similar pairs that tie all similar ones together, by their places in the lists.

    With ``sides``, only pairs of different sides are looked at.  Without ``sets``,
    pairs that pass the bound count as similar.
    """
    points = np.array([folded(v) for v in vectors])
    tree = CountTree(points, sizes)
    root = np.arange(len(sizes))
    found = []
    for i in range(len(sizes)):
        near = tree.search(points[i], sizes[i])
        near = near[near < i]
        if sides is not None:
            near = near[sides[near] != sides[i]]
        for j in near[root[near] != root[i]]:
            if root[i] == root[j]:
                continue
            if sets is None:
                groups = min(len(vectors[i]), len(vectors[j]))
                common = np.minimum(folded(vectors[i], groups), folded(vectors[j], groups)).sum()
            else:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if similar(common, sizes[i], sizes[j]):
                found.append((i, int(j)))
                root[root == root[i]] = root[j]
    return found


def _points(docs: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import blake2b

        for batch in batches:
            n, digest, keys, vectors = [], [], [], []
            for part in slices(batch.column("text")):
                for found in shingles(part):
                    n.append(len(found))
                    digest.append(blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    keys.append(found[:LOWEST])
                    vectors.append(count_vector(found).tobytes() if len(found) else None)
            ends = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            lowest = pa.ListArray.from_arrays(ends, np.concatenate(keys) if keys else np.zeros(0, np.int64))
            columns = [batch.column(c) for c in ("place", "doc_id", "text_hash")]
            columns += [pa.array(n, pa.int64()), pa.array(digest, pa.binary()), lowest, pa.array(vectors, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["place", "doc_id", "text_hash", "n_shingles", "digest", "keys", "vector"])

    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    schema = "place long, doc_id long, text_hash long, n_shingles long, digest binary, keys array<long>, vector binary"
    return stored(rows.mapInArrow(measure, schema), "shingle-points")


def _dealt(members: DataFrame, contents: DataFrame, own: Column, others: Column) -> DataFrame:
    """Bring each member to the pieces that it meets: ``block``, ``split`` (whether two pieces meet) and ``members``."""
    dealt = matched(members.withColumn("side", own).withColumn("other", F.explode(others)), contents, "node")
    pair = (F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"))
    return (
        dealt.groupBy("block", *pair)
        .agg(F.max("head").alias("head"), F.collect_list(F.struct("side", "node", *[c for c in contents.columns if c != "node"])).alias("members"))
        .where("size(members) > 1")
        .select("block", "head", (F.col("a") != F.col("b")).alias("split"), "members")
    )


def _ties(members: DataFrame, contents: DataFrame, piece: int, verified: bool) -> DataFrame:
    """Edges ``a``, ``b`` that tie all nodes of a block that are, or without ``verified`` may be, similar.

    ``members`` has ``block`` and ``node``, ``contents`` what is compared of each node.
    A large block is cut into pieces, and its head, one of its nodes, is in each of
    them.  Nodes tied to the head within their piece are thereby tied to each other.
    Only the loose ones still have to meet the other pieces, so the work for a group
    of near copies grows in proportion to its size.
    """
    sizes = members.groupBy("block").agg(F.count(F.lit(1)).alias("members"), F.min("node").alias("head")).where("members > 1")
    sizes = sizes.withColumn("head", F.when(F.col("members") > piece, F.col("head")))  # null: one piece, nothing left over
    pieces = F.ceil(F.col("members") / piece).cast("int")
    own = F.when(F.col("node") == F.col("head"), F.sequence(F.lit(0), pieces - 1)).otherwise(F.array(_piece(pieces)))
    cut = matched(members, sizes, "block").withColumn("own", F.explode(own))
    found = stored(_linked(_dealt(cut, contents, F.col("own"), F.array("own")), verified), "ties")

    loose = found.where("loose").select("block", F.col("a").alias("node"), "loose")
    left = loose.groupBy("block").agg(F.count(F.lit(1)).alias("left"))
    # Tied nodes are in the first pieces, loose ones in those after them.
    tied_pieces = F.ceil((F.col("members") - F.col("left")) / piece).cast("int")
    loose_pieces = F.ceil(F.col("left") / piece).cast("int")
    is_loose = F.col("loose").isNotNull()
    side = F.when(is_loose, tied_pieces + _piece(loose_pieces)).otherwise(_piece(tied_pieces))
    others = F.sequence(F.when(is_loose, F.lit(0)).otherwise(tied_pieces), tied_pieces + loose_pieces - 1)
    unfinished = matched(sizes, left, "block").withColumn("head", F.lit(None).cast("long"))
    again = matched(matched(members, unfinished, "block"), loose, ["block", "node"], "left")
    return found.select("a", "b").unionByName(_linked(_dealt(again, contents, side, others), verified).select("a", "b"))


def _piece(pieces: Column) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(1)), pieces).cast("int")


def _linked(blocks: DataFrame, verified: bool) -> DataFrame:
    """Edges within each block; where it has a head, also a ``loose`` row for each node that they don't tie to it."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            lists = batch.column("members")
            for block, head, split, members in zip(*(batch.column(c).to_pylist() for c in ("block", "head", "split")), lists):
                members = members.values
                nodes = members.field("node").to_numpy()
                if verified:
                    sets = [s.values.to_numpy() for s in members.field("shingles")]
                    vectors = [count_vector(s) for s in sets]
                    sizes = np.array([len(s) for s in sets])
                else:
                    sets = None
                    vectors = [np.frombuffer(v.as_buffer(), dtype=np.uint16) for v in members.field("vector")]
                    sizes = members.field("n_shingles").to_numpy()
                sides = members.field("side").to_numpy() if split else None
                found = links(vectors, sizes, sides, sets)
                edges += [(block, nodes[i], nodes[j], False) for i, j in found]
                if head is not None:
                    root = np.arange(len(nodes))
                    for i, j in found:
                        root[root == root[i]] = root[j]
                    edges += [(block, n, n, True) for n in nodes[root != root[nodes == head].max(initial=-1)]]
            columns = zip(*edges) if edges else ((), (), (), ())
            types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["block", "a", "b", "loose"])

    return blocks.mapInArrow(link, "block long, a long, b long, loose boolean")


def _block_keys(sets: DataFrame) -> DataFrame:
    """The shingles by which each set is dealt into blocks: ``node`` and ``key``.

    Shingles of passages that many documents share say little.  They are left out
    where a document has enough others: of the lowest shingles of two similar sets, at
    most a fifth is expected in only one of them, so some of the others are in both.
    """
    keys = sets.select("node", F.size("keys").alias("lowest"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    found = matched(keys, shared, "key").groupBy("node", "lowest").agg(F.sort_array(F.collect_list(F.struct("key", "documents"))).alias("keys"))
    rare = F.filter("keys", lambda k: k["documents"] <= FREQUENT)
    frequent = F.filter("keys", lambda k: k["documents"] > FREQUENT)
    few = F.col("lowest") - F.size(frequent) < ENOUGH
    chosen = F.when(few, F.concat(rare, F.slice(frequent, 1, PASSAGE_KEYS))).otherwise(rare)
    return found.select("node", F.explode(chosen).alias("key")).select("node", "key.key")


def near_copies(docs: DataFrame) -> DataFrame:
    """Tie documents whose shingle sets are similar, over any chain of such pairs.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row a document: ``doc_id``,
    ``text_hash`` (xxhash64 of the text), ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of its component) and ``component`` (a number that tells
    components apart even where ids are null or repeat).  Null texts and texts
    without words have an empty set and are tied to nothing.  Repeated rows and rows
    without an id each keep their row; a component without any id has a null
    ``component_id``.  Other columns are ignored, and an empty table gives an empty one.
    """
    points = _points(docs)
    sets = stored(
        points.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("place").alias("node"),
            F.min("doc_id").alias("least_id"),
            F.min_by(F.struct("doc_id", "text_hash"), "place").alias("first"),
            F.any_value(F.struct("n_shingles", "keys", "vector")).alias("set"),
        )
        .select("digest", "node", "least_id", "first", "set.*"),
        "shingle-sets",
    )
    blocks = stored(_block_keys(sets).select(F.col("key").alias("block"), "node"), "blocks")
    may_be = _ties(blocks, sets.select("node", "n_shingles", "vector"), BLOCK_PIECE, verified=False)
    groups = stored(connected_components(may_be).select(F.col("component").alias("block"), "node"), "candidate-groups")

    wanted = matched(sets, groups, "node", "left_semi").select("node", "first.*")
    same_text: Column = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    texts = docs.select(F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"), "text")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s for part in slices(batch.column("text")) for s in shingles(part)]
            ends = np.concatenate(([0], np.cumsum([len(s) for s in found]))).astype(np.int32)
            values = pa.ListArray.from_arrays(ends, np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("node"), values], names=["node", "shingles"])

    once = matched(texts, wanted, same_text).select("node", "text").dropDuplicates(["node"])  # rows may repeat
    full = stored(once.mapInArrow(gather, "node long, shingles array<long>"), "candidate-shingles")
    labels = connected_components(_ties(groups, full, GROUP_PIECE, verified=True))

    labelled = stored(
        matched(sets.select("digest", "node", "least_id"), labels, "node", "left").select("digest", "least_id", F.coalesce("component", "node").alias("component")),
        "set-components",
    )
    ids = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    of_set = matched(labelled, ids, "component").select("digest", "component", "component_id")
    out = matched(points.select("place", "doc_id", "text_hash", "n_shingles", "digest"), of_set, "digest", "left")
    alone = F.col("n_shingles") == 0
    return out.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("place")).otherwise(F.col("component")).alias("component"),
    )


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """One document of each component, that with the smallest id (null last), with its columns.

    Texts without words all stay.  Of rows that repeat both id and text one stays.
    """
    found = near_copies(docs).where("n_shingles > 0")
    first = found.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias("kept"))
    first = first.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    words = F.coalesce(F.col("doc.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    same = F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_hash") == F.col("kept_hash"))
    kept = matched(rows.where(words), first, same, "left_semi").dropDuplicates(["own_id", "own_hash"])
    return kept.unionByName(rows.where(~words)).select("doc.*")
