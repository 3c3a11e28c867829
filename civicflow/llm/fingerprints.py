"""Document fingerprints of improbable byte windows.

Every window of 32 bytes has an entropy, and how rare that entropy is in the corpus
ranks the window.  The rarest window of each neighbourhood is a feature, found again
wherever the same passage stands.  Features go into a chain of small Bloom filters,
which is the fingerprint.  Two fingerprints are compared by the bits that their
filters share beyond what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.text import Texts, mix, powers, slices

WINDOW = 32
REACH = 16  # a feature is the rarest window among those that start this near on either side
BITS = 2048
PROBES = 5
FEATURES = 192  # in one filter; more go to the next of the chain

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# c * log2(c) in eighths, and by how much it grows with the c-th equal byte.
_MASS = np.round(8 * np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1))).astype(np.int64)
_GROWTH = np.concatenate(([0], np.diff(_MASS)))
LEVELS = int(_MASS[-1]) + 1


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """For each window of ``data`` the sum of ``c * log2(c)`` over its byte counts, in eighths.

    0 is the highest entropy, with all bytes distinct.  Sliding a window on by one
    byte takes one byte away and adds one, and what that changes depends only on how
    many equal bytes stand within a window's length before or after it.
    """
    if len(data) < WINDOW:
        return np.zeros(0, dtype=np.int64)
    order = np.argsort(data, kind="stable")
    places = data[order].astype(np.int64) * (len(data) + WINDOW) + order
    index = np.arange(len(data))
    lost, gained = np.empty(len(data), dtype=np.int64), np.empty(len(data), dtype=np.int64)
    lost[order] = _GROWTH[np.searchsorted(places, places + WINDOW) - index]
    gained[order] = _GROWTH[index - np.searchsorted(places, places - WINDOW, side="right") + 1]
    total = np.cumsum(gained)[WINDOW - 1 :]
    total[1:] -= np.cumsum(lost)[: len(total) - 1]
    return total


def _window_starts(part: Texts) -> np.ndarray:
    """Which windows of a slice lie inside one text."""
    inside = np.ones(max(0, len(part.data) - WINDOW + 1), dtype=bool)
    for end in part.offsets[1:-1]:
        inside[max(0, end - WINDOW + 1) : end] = False
    return inside


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """The rank of every entropy level, rarest first, over all windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                counts += np.bincount(entropy_levels(part.data)[_window_starts(part)], minlength=LEVELS)
        level = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(counts[level])], names=["level", "windows"])

    found = docs.select("text").mapInArrow(count, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    windows = np.zeros(LEVELS, dtype=np.int64)
    for row in found.collect():  # one row a level at most
        windows[row.level] = row.windows
    ranks = np.empty(LEVELS, dtype=np.uint64)
    ranks[np.lexsort((np.arange(LEVELS), windows))] = np.arange(LEVELS, dtype=np.uint64)
    return ranks


def _features(part: Texts, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every feature of a slice, in order."""
    sums = np.zeros(len(part.data) + 1, dtype=np.uint64)
    np.cumsum((part.data.astype(np.uint64) + np.uint64(1)) * powers(len(part.data), _BASE), out=sums[1:])
    inverse = powers(len(part.data) + 1, _INVERSE)
    chosen = np.zeros(0, dtype=np.int64)
    hashes = np.zeros(0, dtype=np.uint64)
    if len(part.data) >= WINDOW:
        hashes = mix((sums[WINDOW:] - sums[:-WINDOW]) * inverse[: len(sums) - WINDOW])
        value = (ranks[entropy_levels(part.data)] << np.uint64(52)) | (hashes >> np.uint64(12))
        last = np.uint64(2**64 - 1)
        value[~_window_starts(part)] = last
        lowest = np.concatenate((np.full(REACH, last), value, np.full(REACH, last)))
        for step in (1, 2, 4, 8, 16):  # the minimum of 32 neighbours, then of 33
            lowest = np.minimum(lowest[:-step], lowest[step:])
        lowest = np.minimum(lowest[:-1], lowest[1:])
        chosen = np.flatnonzero((value == lowest) & (value != last))
    sizes = np.diff(part.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < WINDOW))  # a shorter text is one feature
    begins, ends = part.offsets[short], part.offsets[short + 1]
    whole = mix((sums[ends] - sums[begins]) * inverse[begins] + sizes[short].astype(np.uint64))
    texts = np.concatenate((np.searchsorted(part.offsets, chosen, side="right") - 1, short))
    order = np.argsort(texts, kind="stable")
    return texts[order], np.concatenate((hashes[chosen], whole))[order]


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """The filter chain of each text, as rows of bytes; an empty text has none."""
    out = []
    for part in slices(texts):
        owners, hashes = _features(part, ranks)
        counts = np.bincount(owners, minlength=len(part))
        filters = -(-counts // FEATURES)
        firsts = np.concatenate(([0], np.cumsum(filters)))
        nth = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
        row = firsts[owners] + nth // FEATURES
        bits = np.zeros((firsts[-1], BITS), dtype=bool)
        for probe in range(PROBES):
            bits[row, (hashes >> np.uint64(11 * probe)) & np.uint64(BITS - 1)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """From 0 to 1: how much of the shorter chain the other one holds.

    Each filter counts with its best partner: common bits beyond those expected by
    chance, over the most there could be.  Two empty fingerprints are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    own = np.bitwise_count(short).sum(1, dtype=np.int64)[:, None]
    other = np.bitwise_count(long).sum(1, dtype=np.int64)[None, :]
    common = np.array([np.bitwise_count(f & long).sum(1, dtype=np.int64) for f in short])
    chance = own * other / BITS
    score = (common - chance) / np.maximum(np.minimum(own, other) - chance, 1e-9)
    return float(np.clip(np.average(score.max(1), weights=own[:, 0]), 0, 1))


def encoded(chain: np.ndarray) -> str:
    return base64.b64encode(chain.tobytes()).decode()


def with_next(docs: DataFrame, order: str) -> DataFrame:
    """Deal ``docs`` to ranges of ``order``, each followed by the first row of the next range.

    Adds ``range``, ``peek`` (true for that extra row) and ``place`` (the order, null
    first) and sorts each partition by them, so a task sees every row with its
    successor.  After the last range comes the first one.  Rows of equal ``order``
    follow each other by ``tie``, a hash of the text, which also spreads them over
    several ranges if they are many.
    """
    spark = docs.sparkSession
    rows = docs.withColumns({"place": F.coalesce(F.col(order), F.lit(-(2**63))).cast("long"), "tie": F.xxhash64("text")})
    count = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.sort(np.array(rows.approxQuantile("place", [i / count for i in range(1, count)], 0.1 / count), dtype=np.int64))

    def ranges(place: pd.Series, tie: pd.Series) -> np.ndarray:
        # A frequent place is a bound several times, and gets as many ranges.
        first = np.searchsorted(bounds, place.to_numpy(), side="left")
        several = np.searchsorted(bounds, place.to_numpy(), side="right") - first
        nth = ((tie.to_numpy() / 2.0**64 + 0.5) * several).astype(np.int64)
        return first + np.minimum(nth, np.maximum(several - 1, 0))

    @F.pandas_udf("int")
    def range_of(place: pd.Series, tie: pd.Series) -> pd.Series:
        return pd.Series(ranges(place, tie).astype(np.int32))

    firsts = rows.groupBy(range_of("place", "tie").alias("range")).agg(F.min(F.struct("place", "tie")).alias("first")).orderBy("range").collect()
    before = {tuple(row.first): firsts[i - 1].range for i, row in enumerate(firsts)}  # one entry a range

    @F.pandas_udf("array<struct<range:int,peek:boolean>>")
    def places(place: pd.Series, tie: pd.Series) -> pd.Series:
        extra = (before.get(key) for key in zip(place, tie))
        return pd.Series([[{"range": int(r), "peek": False}] + ([] if e is None else [{"range": e, "peek": True}]) for r, e in zip(ranges(place, tie), extra)])

    dealt = rows.withColumn("at", F.explode(places("place", "tie")))
    dealt = dealt.select(*rows.columns, "at.range", "at.peek")
    return dealt.repartition("range").sortWithinPartitions("range", "peek", "place", "tie", "text")


def fingerprint_with_edits(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Fingerprints of all texts and of an edit of each, to see how far an edit carries them.

    The edit replaces the last half of a text's characters by as many first ones of
    the next document's (by ``doc_id``; after the last comes the first).  Returns
    ``doc_id``, ``text``'s ``n_chars`` and ``fingerprint``, ``edited_text``,
    ``edited_fingerprint``, and the likeness of the text's fingerprint to the edited
    one (``near_edited``) and to the next document's (``near_next``).  Null texts
    are empty.  Rows without an id come first; rows of one id follow each other by
    a hash of their text; a lone row is followed by itself.  Other columns are left out, and an empty
    table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far, which needs the next one
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            chains = fingerprints(batch.column("text"), ranks)
            rows = list(zip(batch.column("range").to_pylist(), batch.column("peek").to_pylist(), batch.column("doc_id").to_pylist(), texts, chains))
            rows = ([waiting] if waiting else []) + rows
            waiting = rows[-1] if rows else None
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
            edits = [a[3][: len(a[3]) - len(a[3]) // 2] + b[3][: len(a[3]) // 2] for a, b in pairs]
            edited = fingerprints(pa.array(edits, pa.large_string()), ranks)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array([a[2] for a, _ in pairs], pa.int64()),
                    "n_chars": pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                    "edited_text": pa.array(edits, pa.string()),
                    "fingerprint": pa.array([encoded(a[4]) for a, _ in pairs], pa.string()),
                    "edited_fingerprint": pa.array([encoded(e) for e in edited], pa.string()),
                    "near_edited": pa.array([likeness(a[4], e) for (a, _), e in zip(pairs, edited)], pa.float64()),
                    "near_next": pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                }
            )

    schema = "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), "doc_id").mapInArrow(run, schema)
