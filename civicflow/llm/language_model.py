"""Language-model scoring with log-frequency Bloom filters.

Words and word pairs are counted over the whole training corpus.  Every pair goes into
a Bloom filter: one whose count is on level ``q`` of a logarithmic scale is entered
``q`` times, with the levels' numbers, and a reader finds its count by probing 1, 2, 3
and so on until the filter says no.

The pairs are dealt by hash to parts of bounded size, each with a filter of its own, so
no task ever holds more than one of them.  Texts send their pairs to the parts, and what
the parts find is added up for each text.  Frequent words are known to all executors.
Rare ones are counted in the filter that has the pairs they end, for the pairs' weight,
and exactly by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from civicflow.llm.storage import stored
from civicflow.llm.text import LOWER, NOT_WHITE, Texts, mix, run_hashes, slices

WORD_SHARE = 1e-6  # words at least this frequent go to all executors: a million at most
PART_TOKENS = 1 << 22  # tokens whose pairs share a filter
STEP = 1.25  # ratio between two levels of the logarithmic scale, about
BITS_PER_ENTRY = 12  # at least; the filter's size is a power of two
PROBES = 6
AT_ONCE = 1 << 18  # keys that are entered into a filter together
PRIOR = 20.0  # how many tokens after a word count as much as what is known of single words

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, as a word and before the first one
_FIRST = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)

#: The least counts of the levels: whole numbers, so that small counts are exact.
LEVELS = np.unique(np.ceil(STEP ** np.arange(200)))
#: What a count on each level is taken for; level 0 is a count of 0.
_MIDDLES = np.concatenate(([0.0], np.sqrt(LEVELS * np.append(np.maximum(LEVELS[1:] - 1, LEVELS[:-1]), LEVELS[-1]))))


class LogFrequencyFilter:
    """Counts of 32-bit keys, to their level of a logarithmic scale."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.mask = np.uint64(8 * len(bits) - 1)

    @staticmethod
    def build(keys: np.ndarray, counts: np.ndarray) -> LogFrequencyFilter:
        levels = np.searchsorted(LEVELS, counts, side="right").astype(np.uint8)
        size = 1 << max(6, (int(levels.sum(dtype=np.int64)) * BITS_PER_ENTRY - 1).bit_length())
        own, marks = LogFrequencyFilter(np.zeros(size // 8, np.uint8)), np.zeros(size, bool)
        for first in range(0, len(keys), AT_ONCE):
            some, high = keys[first : first + AT_ONCE].astype(np.uint64), levels[first : first + AT_ONCE]
            for level in range(1, int(high.max()) + 1):
                for place in own._places(some[high >= level], level):
                    marks[place] = True
        own.bits = np.packbits(marks, bitorder="little")
        return own

    def _places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        first = mix(keys + np.array([level], np.uint64) * _FIRST)
        second = (first >> _HALF) | np.uint64(1)
        for _ in range(PROBES):
            yield first & self.mask
            first = first + second

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key: the middle of its level, or 0 if it isn't held."""
        out = np.zeros(len(keys), np.float32)
        for first in range(0, len(keys), AT_ONCE):
            own = keys[first : first + AT_ONCE]
            found = np.zeros(len(own), dtype=np.int64)
            open_, some, level = np.arange(len(own)), own.astype(np.uint64), 0
            while len(open_):
                level += 1
                at, left = np.arange(len(open_)), some
                hashes = mix(left + np.array([level], np.uint64) * _FIRST)
                steps = (hashes >> _HALF) | np.uint64(1)
                for _ in range(PROBES):
                    place = hashes & self.mask
                    held = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    at, steps = at[held], steps[held]
                    hashes = hashes[held] + steps
                open_, some = open_[at], some[at]
                found[open_] = level
            out[first : first + AT_ONCE] = _MIDDLES[np.minimum(found, len(LEVELS))]
        return out


def tokens(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and each text's first token (and the last one's end)."""
    starts, ends, firsts = part.words(NOT_WHITE)
    words = run_hashes(LOWER[part.data], starts, ends)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The filter's keys for words with the one before each."""
    return mix(before * _FIRST + words)


def places(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted ``known``, and whether it is there."""
    if not len(known):
        return np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _counted(texts: DataFrame, keys_of) -> DataFrame:
    """``key`` and ``n``: how often each key is found, counted in every task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [keys_of(part) for part in slices(batch.column("text"))]
            keys, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class LanguageModel:
    """``counts`` has every word of the corpus and ``filters`` every pair; the rest is for all executors."""

    counts: DataFrame
    filters: DataFrame  # part and bits
    parts: int
    total: int
    distinct: int
    words: np.ndarray  # hashes of frequent words, sorted
    word_counts: np.ndarray

    @property
    def scale(self) -> int:
        return self.total + self.distinct + 1


@dataclass
class Pairs:
    """The word pairs of some texts, with the part of each.  ``counts`` is that of the pair's
    second word if it is frequent, else 0; a rare one's ``words`` is its key in the filter."""

    parts: np.ndarray
    keys: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def _pairs(found: np.ndarray, known: np.ndarray, known_counts: np.ndarray, parts: int) -> Pairs:
    keys, own = pair_keys(np.concatenate((found[-1:], found[:-1])), found), mix(found)
    at, held = places(known, found)
    counts = np.where(held, known_counts[at], 0) if len(known) else np.zeros(len(found), np.int64)
    # A rare word's pairs go where its own count is; a frequent one's would be too many for one part.
    part = (np.where(held, keys, own) & np.uint64(0xFFFFFFFF)) % np.uint64(parts)
    return Pairs(part.astype(np.int32), (keys >> _HALF).astype(np.uint32), (own >> _HALF).astype(np.uint32), counts)


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of equal numbers in the sorted ``parts``."""
    begins = np.flatnonzero(np.diff(parts, prepend=-1))
    for a, b in zip(begins, [*begins[1:], len(parts)]):
        yield int(parts[a]), slice(a, b)


def _filters(texts: DataFrame, words: np.ndarray, word_counts: np.ndarray, parts: int) -> DataFrame:
    """The filter of each part, with all its pairs and rare words."""
    known = texts.sparkSession.sparkContext.broadcast((words, word_counts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in slices(batch.column("text")):
                pairs = _pairs(tokens(text)[0], *known.value, parts)
                rare = pairs.counts == 0
                part = np.concatenate((pairs.parts, pairs.parts[rare])).astype(np.uint64)
                keys, n = np.unique(part << _HALF | np.concatenate((pairs.keys, pairs.words[rare])), return_counts=True)
                keys32, n = keys.astype(np.uint32), n.astype(np.uint32)
                rows = [(number, keys32[own].tobytes(), n[own].tobytes()) for number, own in _by_part((keys >> _HALF).astype(np.int64))]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "keys", "n"])

    def build(part: pa.Table) -> pa.Table:
        # Millions of numbers: changed in place, and let go as soon as they can be.
        both = np.frombuffer(b"".join(part.column("keys").to_pylist()), np.uint32).astype(np.uint64)
        both <<= _HALF
        both |= np.frombuffer(b"".join(part.column("n").to_pylist()), np.uint32)
        both.sort()
        keys = (both >> _HALF).astype(np.uint32)
        both &= np.uint64(0xFFFFFFFF)
        begins = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[begins], np.add.reduceat(both, begins)
        del both, begins
        held = LogFrequencyFilter.build(keys, counts)
        return pa.table({"part": part.column("part")[:1], "bits": pa.array([held.bits.tobytes()], pa.binary())})

    return texts.select("text").mapInArrow(deal, "part int, keys binary, n binary").groupBy("part").applyInArrow(build, "part int, bits binary")


def train(texts: DataFrame) -> LanguageModel:
    """Count words and pairs over all of ``texts`` (column ``text``; null is an empty text)."""
    counts = stored(_counted(texts, lambda part: tokens(part)[0]), "word-counts")
    size = counts.agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total, distinct = size.total or 0, size.distinct
    frequent = counts.where(F.col("n") >= WORD_SHARE * total).toArrow()
    words, word_counts = frequent.column("key").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(words)
    words, word_counts, parts = words[order], word_counts[order], 1 + total // PART_TOKENS
    return LanguageModel(counts, stored(_filters(texts, words, word_counts, parts), "pair-filters"), parts, total, distinct, words, word_counts)


def pair_gain(pairs: np.ndarray, words: np.ndarray, scale: int) -> np.ndarray:
    """What knowing the word before adds to a word's log10 probability.

    A pair's count and :data:`PRIOR` times the word's own probability are weighed against
    the count of the word before.  Over a whole text the words before are the words
    themselves, so each is weighed with its own count.
    """
    return np.log10(PRIOR + pairs * (scale / (words + 1))) - np.log10(PRIOR + words)


#: What a slice of texts sends to a part: the texts, how many pairs each has there, and for each
#: pair its key, how often it is in the text and the logarithm of its word's count; and the keys of rare words.
_SENT = {"texts": np.int64, "sizes": np.uint32, "keys": np.uint32, "times": np.uint32, "counts": np.float16, "words": np.uint32}


def _messages(found: np.ndarray, firsts: np.ndarray, texts: np.ndarray, model: dict) -> list[tuple]:
    """The distinct pairs of each text, by part.  ``texts`` are the texts' numbers."""
    own = np.repeat(np.arange(len(texts)), np.diff(firsts))
    pairs = _pairs(found, model["words"], model["word_counts"], model["parts"])
    distinct = mix((pairs.keys.astype(np.uint64) << _HALF | pairs.words) + mix(own.astype(np.uint64)))
    _, at, times = np.unique(distinct, return_index=True, return_counts=True)
    order = np.lexsort((at, pairs.parts[at]))
    at, times = at[order], times[order]
    out = []
    for number, run in _by_part(pairs.parts[at]):
        here = at[run]
        inside, sizes = np.unique(own[here], return_counts=True)
        counts = pairs.counts[here]
        columns = (texts[inside], sizes, pairs.keys[here], times[run], np.log1p(counts), pairs.words[here][counts == 0])
        out.append((number, *(c.astype(kind).tobytes() for c, kind in zip(columns, _SENT.values()))))
    return out


def _joined(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The packed numbers of all rows one after another, and how many each row has."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(kind), np.diff(offsets) // np.dtype(kind).itemsize


def _gains(messages: pa.RecordBatch, held: LogFrequencyFilter | None, scale: int) -> pa.Array:
    """What the pairs of each message add to the scores of its texts, packed like the texts' numbers."""
    (sizes, texts), (keys, _), (times, _), (counts, _), (words, _) = (_joined(messages.column(c), _SENT[c]) for c in list(_SENT)[1:])
    of_words = np.expm1(counts.astype(np.float32))
    of_words[counts == 0] = held.counts(words) if held else 0
    # A pair is never more frequent than its word.
    found = np.minimum(held.counts(keys), of_words) if held else np.zeros(len(keys), np.float32)
    gains = np.add.reduceat(times * pair_gain(found, of_words, scale), np.cumsum(sizes, dtype=np.int64) - sizes).astype(np.float32)
    ends = np.cumsum(texts)
    return pa.array([gains[a:b].tobytes() for a, b in zip(ends - texts, ends)], pa.binary())


def _batch(columns: dict, schema: pa.Schema, n: int) -> pa.RecordBatch:
    """A batch of ``n`` rows; columns that aren't given are null."""
    arrays = [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` by its scores under ``model``.

    ``n_tokens`` counts words and one end, ``n_known`` those found in the corpus.
    ``base_score`` is the log10 probability by single words with one added to each
    count; ``score`` also uses all pairs.  Null texts are empty, and a model of an empty
    corpus gives every text a score of 0.  Other columns pass through; existing ones
    with these names are replaced.
    """
    added = ("text", "n_tokens", "n_known", "base_score", "score")
    kept = [c for c in docs.columns if c not in added]
    scale = model.scale
    shared = docs.sparkSession.sparkContext.broadcast({"words": model.words, "word_counts": model.word_counts, "parts": model.parts})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, known_counts, parts = shared.value["words"], shared.value["word_counts"], shared.value["parts"]
        for batch in batches:
            for part in slices(batch.column("text")):
                found, firsts = tokens(part)
                at, held = places(known, found)
                base = np.where(held, np.log10((known_counts[at] + 1) / scale), 0.0) if len(known) else np.zeros(len(found))
                rare = [found[a:b][~held[a:b]].view(np.int64) for a, b in zip(firsts[:-1], firsts[1:])]
                row, place = (batch.column(c).slice(part.first, len(part)) for c in ("row", "place"))
                texts = place.to_numpy()
                own = {"part": pa.array(texts % parts), "row": row, "place": place, "n_tokens": pa.array(np.diff(firsts)), "rare": pa.array(rare, pa.list_(pa.int64()))}
                own |= {"known": pa.array(np.add.reduceat(held, firsts[:-1], dtype=np.int64)), "base": pa.array(np.add.reduceat(base, firsts[:-1]))}
                yield _batch(own, sending, len(part))
                # All messages of a slice bear the number of its first text.
                sent = {name: pa.array(c) for name, c in zip(("part", *_SENT), zip(*_messages(found, firsts, texts, shared.value)))}
                yield _batch(sent | {"place": pa.array(np.repeat(texts[:1], len(sent["part"])))}, sending, len(sent["part"]))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None
        for batch in batches:
            for number, run in _by_part(batch.column("part").to_numpy()):
                rows = batch.slice(run.start, run.stop - run.start)
                if number != part:
                    part, held = number, None
                for bits in rows.column("bits").drop_null():
                    held = LogFrequencyFilter(np.frombuffer(bits.as_buffer(), np.uint8))
                own, messages = rows.filter(pc.is_valid(rows.column("n_tokens"))), rows.filter(pc.is_valid(rows.column("keys")))
                yield _batch({name: own.column(name) for name in scored.names if name != "gains"}, scored, own.num_rows)
                if messages.num_rows:
                    found = {"place": messages.column("place"), "texts": messages.column("texts"), "gains": _gains(messages, held, scale)}
                    yield _batch(found, scored, messages.num_rows)

    def add_up(messages: pa.Table) -> pa.Table:
        texts, gains = (_joined(messages.column(c).combine_chunks(), kind)[0] for c, kind in (("texts", np.int64), ("gains", np.float32)))
        numbers, at = np.unique(texts, return_inverse=True)
        return pa.table({"place": numbers, "gain": np.bincount(at, gains.astype(np.float64), len(numbers))})

    rows = docs.select(F.struct(F.lit(0).alias("_"), *kept).alias("row"), F.monotonically_increasing_id().alias("place"), "text")
    of_texts = T.StructType.fromDDL("n_tokens long, known long, base double, rare array<long>")
    sent_schema = T.StructType([*T.StructType.fromDDL("part int"), *rows.drop("text").schema, *of_texts, *T.StructType.fromDDL(", ".join(f"{c} binary" for c in _SENT))])
    scored_schema = T.StructType([*rows.drop("text").schema, *of_texts, *T.StructType.fromDDL("texts binary, gains binary")])
    sent_schema, scored_schema = (T.StructType([T.StructField(f.name, f.dataType) for f in schema]) for schema in (sent_schema, scored_schema))
    sending, scored = to_arrow_schema(sent_schema), to_arrow_schema(scored_schema)
    messages = rows.mapInArrow(send, sent_schema).unionByName(model.filters, allowMissingColumns=True)
    # A part's filter comes first, then all that probes it.
    dealt = messages.repartitionById(model.parts, "part").sortWithinPartitions("part", F.col("bits").isNull())
    found = stored(dealt.mapInArrow(probe, scored_schema), "lm-scores")
    gains = found.where("gains is not null").select("place", "texts", "gains").groupBy("place").applyInArrow(add_up, "place long, gain double")
    own = found.where("n_tokens is not null").drop("texts", "gains")

    # Words too rare to be held by all executors; none of them is frequent, so no key is hot.
    n = F.coalesce("n", F.lit(0))
    rare = (
        own.select("place", F.explode("rare").alias("key"))
        .join(model.counts, "key", "left")
        .groupBy("place")
        .agg(F.sum((n > 0).cast("long")).alias("rare_known"), F.sum(F.log10((n + 1) / F.lit(float(scale)))).alias("rare_base"))
    )
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return own.join(gains, "place", "left").join(rare, "place", "left").select(
        *[F.col("row")[c].alias(c) for c in kept],
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        base.alias("base_score"),
        (base + F.coalesce("gain", F.lit(0.0))).alias("score"),
    )
