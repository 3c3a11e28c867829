"""Benchmark decontamination by a broadcast hash set of test n-grams.

Test items and documents are split into lower-cased alphanumeric words.  Every
``window`` consecutive words of an item, or the whole of a shorter item, is a
test n-gram.  The set of their hashes goes to all executors; each document's word
windows are looked up in it, hits are verified word by word, and every word in an
occurrence counts as hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import ALPHANUMERIC, LOWER, run_hashes, slices, window_hashes, windows_inside

WINDOW = 10
PART_BYTES = 32 << 20  # item text that one broadcast set may hold
HITS = "array<struct<start:int,end:int>>"


class NgramSet:
    """The n-grams of some test items, in about five times the memory of their text.

    ``text`` holds the items' words with single spaces between them.  ``grams`` has,
    by length, the sorted hashes of the n-grams and for each its item and where in
    ``text`` it starts and how long it is.  An n-gram is there once an item.
    """

    def __init__(self, items: list[tuple], window: int):
        self.names = list(dict.fromkeys(name for name, _ in items))
        code = {name: i for i, name in enumerate(self.names)}
        owners = np.array([code[name] for name, _ in items], dtype=np.int32)
        texts, found, size = [np.zeros(0, np.uint8)], defaultdict(list), 0
        for part in slices(pa.array([text for _, text in items], pa.string())):
            lower, inside = LOWER[part.data], ALPHANUMERIC[part.data]
            kept = inside | np.concatenate(([False], inside))[:-1]
            place = size + np.cumsum(kept) - 1
            texts.append(np.where(inside, lower, np.uint8(0x20))[kept])
            size += len(texts[-1])
            starts, ends, firsts = part.words(ALPHANUMERIC)
            hashes = run_hashes(lower, starts, ends)
            lengths = np.minimum(np.diff(firsts), window)
            for length in np.unique(lengths[lengths > 0]).tolist():
                at, begins = windows_inside(firsts, length)
                item = np.repeat(np.arange(len(part)), np.diff(begins))
                at, item = at[lengths[item] == length], item[lengths[item] == length]
                start = place[starts[at]]
                long = place[ends[at + length - 1] - 1] + 1 - start
                found[length].append((window_hashes(hashes, length)[at], owners[part.first + item], start.astype(np.uint32), long.astype(np.uint32)))
        self.text = np.concatenate(texts)
        self.grams = {}
        for length, parts in sorted(found.items()):
            columns = [np.concatenate(column) for column in zip(*parts)]
            order = np.lexsort((columns[1], columns[0]))
            hashes, item = columns[0][order], columns[1][order]
            new = np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1])))
            self.grams[length] = tuple(column[order[new]] for column in columns)

    def candidates(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Places of ``hashes`` that are in the set."""
        known = self.grams[length][0]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.flatnonzero(known[at] == hashes)

    def items_with(self, key: np.uint64, words: bytes, length: int) -> set:
        """Items in which exactly these words stand; ``key`` is their hash."""
        hashes, item, start, long = self.grams[length]
        same = range(np.searchsorted(hashes, key, side="left"), np.searchsorted(hashes, key, side="right"))
        return {self.names[item[i]] for i in same if self.text[start[i] : start[i] + long[i]].tobytes() == words}

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set]]:
        """For each text its number of words, the hit word ranges and the items found."""
        for part in slices(texts):
            lower = LOWER[part.data]
            starts, ends, firsts = part.words(ALPHANUMERIC)
            hashes = run_hashes(lower, starts, ends)
            ranges, items = defaultdict(list), defaultdict(set)
            for length in self.grams:
                places, begins = windows_inside(firsts, length)
                windows = window_hashes(hashes, length)[places]
                for hit in self.candidates(windows, length):
                    at = places[hit]
                    words = b" ".join(lower[starts[i] : ends[i]].tobytes() for i in range(at, at + length))
                    same = self.items_with(windows[hit], words, length)
                    if same:
                        doc = int(np.searchsorted(begins, hit, side="right")) - 1
                        ranges[doc].append((int(at - firsts[doc]), int(at - firsts[doc]) + length))
                        items[doc] |= same - {None}
            for doc in range(len(part)):
                yield int(firsts[doc + 1] - firsts[doc]), ranges[doc], items[doc]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _parts(items: DataFrame) -> list[int]:
    """Numbers of the parts, of at most about ``PART_BYTES`` of text, that the items are dealt to."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return list(range(1 + size // PART_BYTES))


def _look_up(ngrams: Broadcast) -> Callable[..., Column]:
    """A function of a text, its hits and items so far, which adds what ``ngrams`` finds and counts the words."""

    @F.arrow_udf(f"n_words int, hits {HITS}, items array<string>")
    def look(texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        rows = list(ngrams.value.scan(texts))
        ranges = [merged([(h["start"], h["end"]) for h in old] + new) for old, (_, new, _) in zip(hits.to_pylist(), rows)]
        ids = [sorted(set(old) | new) for old, (_, _, new) in zip(items.to_pylist(), rows)]
        columns = [
            pa.array([n for n, _, _ in rows], pa.int32()),
            pa.array([[{"start": a, "end": b} for a, b in doc] for doc in ranges], hits.type),
            pa.array(ids, items.type),
        ]
        return pa.StructArray.from_arrays(columns, names=["n_words", "hits", "items"])

    return look


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``hits`` (word ranges, end exclusive) and ``items`` (ids found) to ``docs``.

    ``items`` has ``item_id`` and ``text``.  The broadcast set holds a bounded
    amount of item text.  More items are dealt to parts, which look at the documents
    one after the other, so every item is looked for at any size.  Null texts have
    no words.  Text of items without an id is hit too, but adds nothing to ``items``.
    Repeated documents each get their result; without items nothing is hit.  Existing
    columns with the added names are replaced; columns other than the text don't go to Python.
    """
    added = ("n_words", "hits", "items")
    kept = [c for c in docs.columns if c not in added]
    found = docs.select(F.struct(*kept).alias("row"), F.array().cast(HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    parts = _parts(items)
    for part in parts:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(len(parts))) == part)
        pairs = [(None if r.item_id is None else str(r.item_id), r.text) for r in rows.select("item_id", "text").toLocalIterator()]
        ngrams = docs.sparkSession.sparkContext.broadcast(NgramSet(pairs, window))
        found = found.select("row", _look_up(ngrams)("row.text", "hits", "items").alias("found")).select("row", "found.*")
        if part != parts[-1]:
            found = stored(found, "benchmark-hits")  # so that a worker never holds two sets
    return found.select("row.*", *added)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no test n-gram occurs, with their columns."""
    marked = find_benchmark_text(docs.select(F.struct(*docs.columns).alias("doc"), "text"), items, window)
    return marked.where(F.size("hits") == 0).select("doc.*")
