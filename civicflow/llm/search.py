"""Ranked lexical search by MaxScore with bounds for pairs of terms.

The documents are indexed in blocks.  A block holds, for each term that queries use,
the documents with it and what the term adds to their scores, its impacts.  It also
holds the highest joint impact of every two terms that a query can treat together.

A query skips what can't reach its worst result so far.  Its common terms together add
at most the sum of their highest impacts; as two common terms seldom peak in one
document, their joint maximum is a closer bound.  Only documents with one of the other
terms are then scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.language_model import places
from civicflow.llm.storage import stored
from civicflow.llm.text import ALPHANUMERIC, LOWER, Texts, run_hashes, slices

PART_BYTES = 4 << 20  # query text that is searched for at once
SATURATION = 20  # how slowly repeats of a term stop to count
LENGTH_PERCENT = 50  # how far long documents count less
_INDEX = "doc_ids array<long>, terms array<int>, begins array<int>, docs array<int>, impacts array<long>, joint array<long>"


def term_hashes(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of letters and digits, and each text's first (and the last one's end)."""
    starts, ends, firsts = part.words(ALPHANUMERIC)
    return run_hashes(LOWER[part.data], starts, ends), firsts


@dataclass
class Queries:
    """Queries as numbers of their terms, the commonest first, and the pairs of neighbours in that order."""

    vocabulary: np.ndarray  # hashes of all terms, sorted
    terms: list[np.ndarray]
    pairs: np.ndarray
    pair_numbers: list[np.ndarray]
    weights: np.ndarray
    total_docs: int = 0
    total_terms: int = 0

    @staticmethod
    def read(texts: list[str | None]) -> Queries:
        found = []
        for part in slices(pa.array(texts, pa.string())):
            hashes, firsts = term_hashes(part)
            found += [np.unique(hashes[a:b]) for a, b in zip(firsts[:-1], firsts[1:])]
        vocabulary = np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)
        return Queries(vocabulary, [np.searchsorted(vocabulary, own) for own in found], np.zeros((0, 2), np.int64), [], np.zeros(len(vocabulary)))

    def weigh(self, frequencies: dict[int, int], total_docs: int, total_terms: int) -> None:
        """Weigh terms by the documents that have them, and pair up each query's terms."""
        self.total_docs, self.total_terms = total_docs, total_terms
        weight = lambda df: math.floor(1000 * math.log((2 * total_docs + 2) / (2 * df + 1)))
        self.weights = np.array([weight(frequencies.get(t, 0)) for t in range(len(self.vocabulary))], np.int64)
        self.terms = [own[np.lexsort((own, self.weights[own]))] for own in self.terms]
        paired = [own[: len(own) // 2 * 2].reshape(-1, 2) for own in self.terms]
        self.pairs, numbers = np.unique(np.concatenate(paired or [self.pairs]), axis=0, return_inverse=True)
        self.pair_numbers = np.split(numbers.reshape(-1), np.cumsum([len(p) for p in paired])[:-1]) if paired else []


def postings(part: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, and for each term of the vocabulary that it has: the text, the term and how often."""
    hashes, firsts = term_hashes(part)
    sizes = np.diff(firsts)
    at, held = places(vocabulary, hashes)
    keys = np.repeat(np.arange(len(part)), sizes)[held] * max(1, len(vocabulary)) + at[held]
    keys, times = np.unique(keys, return_counts=True)
    return sizes, *np.divmod(keys, max(1, len(vocabulary))), times


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[dict[int, int], int, int]:
    """Documents with each term, documents with any term, and all terms, over the whole corpus."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, with_terms, all_terms = np.zeros(len(known.value), np.int64), 0, 0
        for batch in batches:
            for part in slices(batch.column("text")):
                sizes, _, terms, _ = postings(part, known.value)
                own += np.bincount(terms, minlength=len(own))
                with_terms, all_terms = with_terms + int((sizes > 0).sum()), all_terms + int(sizes.sum())
        found = np.flatnonzero(own)
        columns = [pa.array([*found, -1, -2], pa.int64()), pa.array([*own[found], with_terms, all_terms], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "n"])

    counts = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return counts, counts.pop(-1, 0), counts.pop(-2, 0)


class Block:
    """Postings of some documents, by term: which documents, and the impacts there."""

    def __init__(self, terms: np.ndarray, begins: np.ndarray, docs: np.ndarray, impacts: np.ndarray):
        self.at = dict(zip(terms.tolist(), zip(begins[:-1].tolist(), begins[1:].tolist())))
        self.docs, self.impacts = docs, impacts
        self.highest = dict(zip(terms.tolist(), np.maximum.reduceat(impacts, begins[:-1]).tolist())) if len(terms) else {}

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        begin, end = self.at.get(term, (0, 0))
        return self.docs[begin:end], self.impacts[begin:end]

    def joint_maxima(self, pairs: np.ndarray, n_docs: int) -> np.ndarray:
        """For each pair of terms the highest sum of their impacts in one document with both."""
        out, own, current = np.zeros(len(pairs), np.int64), np.zeros(n_docs, np.int64), -1
        for i, (first, second) in enumerate(pairs.tolist()):
            if first not in self.at or second not in self.at:
                continue
            if first != current:
                own[:] = -1
                docs, impacts = self.of(first)
                own[docs], current = impacts, first
            docs, impacts = self.of(second)
            both = own[docs]
            out[i] = np.max(both + impacts, where=both >= 0, initial=0)
        return out


def _index(docs: DataFrame, queries: Queries) -> DataFrame:
    """The documents in blocks, one a batch, with impacts and joint maxima for these queries."""
    known = docs.sparkSession.sparkContext.broadcast(queries)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = known.value
        for batch in batches:
            found = []
            for part in slices(batch.column("text")):
                sizes, texts, terms, times = postings(part, q.vocabulary)
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes[texts] * q.total_docs // max(1, q.total_terms)
                found.append((terms, texts + part.first, q.weights[terms] * (1_000_000_000 * times // (1000 * times + SATURATION * length))))
            terms, texts, impacts = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            order = np.argsort(terms, kind="stable")
            own, begins = np.unique(terms[order], return_index=True)
            begins = np.append(begins, len(terms))
            joint = Block(own, begins, texts[order], impacts[order]).joint_maxima(q.pairs, batch.num_rows)
            columns = [batch.column("doc_id").to_numpy(zero_copy_only=False), own, begins, texts[order], impacts[order], joint]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            arrays = [pa.ListArray.from_arrays(np.array([0, len(c)], np.int32), pa.array(c.astype(k.to_pandas_dtype()))) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in _INDEX.split(", ")])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(rows.mapInArrow(build, _INDEX), "search-index")


class Results:
    """The best documents of one query so far."""

    def __init__(self, most: int):
        self.most = most
        self.scores = self.doc_ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a further document must reach."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 0

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = np.concatenate((self.scores, scores)), np.concatenate((self.doc_ids, doc_ids))
        best = np.lexsort((doc_ids, -scores))[: self.most]
        self.scores, self.doc_ids = scores[best], doc_ids[best]


def bounds(terms: list[int], pairs: list[int], highest: dict[int, int], joint: np.ndarray) -> list[int]:
    """The most that the first 0, 1, 2 and so on of ``terms`` can add to a document's score."""
    out = [0]
    for i, term in enumerate(terms):
        own = highest.get(term, 0)
        if i % 2:
            out.append(out[i - 1] + max(int(joint[pairs[i // 2]]), own, highest.get(terms[i - 1], 0)))
        else:
            out.append(out[i] + own)
    return out


def search_block(block: Block, n_docs: int, terms: list[int], most: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may reach ``least``, and their scores; ``most`` are the bounds of ``terms``."""
    needed = 0
    while needed < len(terms) and most[needed + 1] < least:
        needed += 1
    scores = np.zeros(n_docs, np.int64)
    for term in terms[needed:]:
        docs, impacts = block.of(term)
        scores[docs] += impacts
    found = np.flatnonzero(scores)
    for i in reversed(range(needed)):
        found = found[scores[found] + most[i + 1] >= least]
        docs, impacts = block.of(terms[i])
        at, held = places(docs, found)
        scores[found[held]] += impacts[at[held]]
    found = found[scores[found] >= max(1, least)]
    return found, scores[found]


def _best_of_blocks(index: DataFrame, queries: Queries, most: int) -> DataFrame:
    """Each task's best documents of every query."""
    known = index.sparkSession.sparkContext.broadcast(queries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = known.value
        queries = [(terms.tolist(), pairs.tolist(), Results(most)) for terms, pairs in zip(q.terms, q.pair_numbers)]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, own, begins, docs, impacts, joint = (column[row].values.to_numpy() for column in batch.columns)
                block = Block(own, begins, docs, impacts)
                for terms, pairs, best in queries:
                    found, scores = search_block(block, len(doc_ids), terms, bounds(terms, pairs, block.highest, joint), best.least)
                    if len(found):
                        best.add(scores, doc_ids[found])
        number = np.repeat(np.arange(len(queries)), [len(best.scores) for *_, best in queries])
        columns = [number, *(np.concatenate([getattr(best, c) for *_, best in queries] or [number]) for c in ("doc_ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return index.mapInArrow(look, "query long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents of each item.

    ``docs`` has ``doc_id`` (a number) and ``text``, ``items`` has ``item_id`` and ``text``; other columns are
    ignored.  A document's score adds up each distinct term of the item by its rarity, its
    repeats and the document's length, in whole numbers.  Equal scores are ranked by
    ``doc_id``.  Documents that share no term with the item aren't returned, so null and
    empty texts find nothing and aren't found.  Documents without an id count in the
    statistics only; repeated rows are documents and items of their own.  Many items are
    searched for in parts of bounded size, one after the other.
    """
    spark = docs.sparkSession
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    out = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text").collect()
        queries = Queries.read([r.text for r in rows])
        queries.weigh(*_statistics(docs, queries.vocabulary))
        best = _best_of_blocks(_index(docs, queries), queries, most)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
        ranked = best.withColumn("rank", place).where(F.col("rank") <= most).join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")
        out = ranked if out is None else out.unionByName(ranked)
    return out
