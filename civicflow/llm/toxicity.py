"""A toxicity classifier: gradient-boosted trees over a few dense features.

The lexicon is learned from the labelled documents: words found in toxic ones far
more often than chance allows.  Features are densities of lexicon words, as written
and with look-alike characters read as letters, how near they stand to "you" and its
like, and rates of capitals, punctuation and obfuscated letters.  An isotonic fit on
documents that the trees have not seen turns their output into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.storage import stored
from civicflow.llm.text import ALPHANUMERIC, LOWER, Texts, run_hashes, slices
from civicflow.llm.training import labelled_texts

# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros",
)
NEAR = 5  # words between a lexicon word and one that addresses the reader, at most
# Characters that stand for letters in masked words, and those letters.
LOOKALIKES = dict(zip("013457@$!", "oieastasi"))

_UNMASKED = LOWER.copy()
for _sign, _letter in LOOKALIKES.items():
    _UNMASKED[ord(_sign)] = ord(_letter)
_MASKED_WORD = ALPHANUMERIC.copy()
_MASKED_WORD[[ord(c) for c in LOOKALIKES]] = True
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_MASK = np.array([chr(b) in "*013457@$#" for b in range(256)])
_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LOUD = np.array([chr(b) in "!?" for b in range(256)])
_SIGN = np.array([0x21 <= b <= 0x7E and not chr(b).isalnum() for b in range(256)])


def plain_letters(part: Texts) -> Texts:
    """The same texts in lower case, with typographic signs as spaces.  Every byte keeps its place."""
    data = LOWER[part.data]
    lead, second = part.data[:-1], part.data[1:]
    capital = (lead == 0xC3) & (second <= 0x9E) & (second != 0x97)  # À to Þ, but for the multiplication sign
    data[1:][capital] += 32
    # U+0080 to U+00BF but for ª, µ and º, and U+2000 to U+207F: quotes, dashes, dots and spaces.
    short = np.flatnonzero((lead == 0xC2) & ~np.isin(second, (0xAA, 0xB5, 0xBA)))
    long = np.flatnonzero((lead == 0xE2) & (second <= 0x81))
    for places, length in ((short, 2), (long, 3)):
        for i in range(length):
            data[places + i] = 0x20
    return Texts(part.first, data, part.offsets)


def word_keys(words: list[str]) -> np.ndarray:
    """Sorted hashes of lower-case words, as :func:`toxic_features` looks them up."""
    keys = []
    for word in words:
        data = np.frombuffer(word.encode(), dtype=np.uint8)
        keys.append(run_hashes(data, np.array([0]), np.array([len(data)]))[0])
    return np.sort(np.array(keys, dtype=np.uint64))


def toxic_features(part: Texts, lexicon: np.ndarray, readers: np.ndarray) -> np.ndarray:
    """One row of eleven features for each text."""

    def per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    plain = plain_letters(part)
    starts, ends, firsts = plain.words(ALPHANUMERIC)
    hashes = run_hashes(plain.data, starts, ends)
    words, size = np.diff(firsts).astype(float), np.diff(part.offsets).astype(float)
    listed, addressed = np.isin(hashes, lexicon), np.isin(hashes, readers)

    # Places are set apart by text, so a neighbour in another text is never near.
    apart = np.arange(len(hashes)) + np.repeat(np.arange(len(part)), np.diff(firsts)) * (NEAR + 1)
    near = np.zeros(len(hashes), dtype=bool)
    if addressed.any():
        you, mine = apart[addressed], apart[listed]
        after = np.searchsorted(you, mine)
        gap = np.minimum(np.abs(you[np.minimum(after, len(you) - 1)] - mine), np.abs(you[np.maximum(after - 1, 0)] - mine))
        near[np.flatnonzero(listed)] = gap <= NEAR

    masked_starts, masked_ends, masked_firsts = plain.words(_MASKED_WORD)
    unmasked = np.isin(run_hashes(_UNMASKED[plain.data], masked_starts, masked_ends), lexicon)
    letters = _LETTER[part.data]
    hidden = np.zeros(len(letters), dtype=bool)
    hidden[1:-1] = letters[:-2] & letters[2:] & _MASK[part.data][1:-1]

    by_word = lambda x, offsets=firsts: per_text(x, offsets) / (words + 1)
    by_byte = lambda table: per_text(table[part.data], part.offsets) / (size + 1)
    return np.column_stack(
        [
            per_text(listed, firsts), by_word(listed), per_text(unmasked, masked_firsts), by_word(unmasked, masked_firsts),
            by_word(near), by_word(addressed), by_byte(_CAPITAL), by_byte(_LOUD), by_byte(_SIGN), by_word(hidden, part.offsets), np.log1p(words),
        ]
    )


def distinct_words(texts: DataFrame) -> DataFrame:
    """``label`` and ``word`` for each text's distinct words, split as :func:`toxic_features` splits them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                plain = plain_letters(part)
                starts, ends, firsts = plain.words(ALPHANUMERIC)
                data = plain.data.tobytes()
                found = [{data[s:e] for s, e in zip(starts[a:b], ends[a:b])} for a, b in zip(firsts[:-1], firsts[1:])]
                labels = np.repeat(batch.column("label").to_numpy(zero_copy_only=False)[part.first : part.first + len(part)], [len(f) for f in found])
                words = pa.array([word for own in found for word in own], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), words], names=["label", "word"])

    return texts.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(split, "label int, word string")


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Words that mark toxic documents: ``texts`` has ``text`` and ``label``.

    A word is listed if it is in more toxic documents than a chance of one in 20
    for all words together explains, by the likelihood ratio of its counts.  The labelled
    texts are a bounded sample, and so are their words.
    """
    total = texts.agg(F.count(F.lit(1)).alias("docs"), F.sum("label").alias("toxic")).first()
    if not total.toxic or total.toxic == total.docs:
        return []
    counts = distinct_words(texts).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    counts = stored(counts, "toxic-words")
    share = F.lit(total.toxic / total.docs)
    n, k = F.col("n"), F.col("k")
    clean = n - k
    ratio = k * F.log(k / (n * share)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - share)))).otherwise(0.0)
    telling = counts.where((k > n * share) & (ratio > math.log(20 * max(1, counts.count()))))
    return [r.word for r in telling.select("word").collect()]


@dataclass
class ToxicityModel:
    """Lexicon hashes, trees and their calibration; without trees every text scores 0."""

    lexicon: np.ndarray
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def with_features(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``features``, an array."""
    readers = word_keys(list(SECOND_PERSON))
    names = [c for c in docs.columns if c != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in slices(batch.column("text")) for row in toxic_features(part, lexicon, readers).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [pa.array(rows, pa.list_(pa.float64()))], names=[*names, "features"])

    return docs.mapInArrow(measure, docs.drop("text").withColumn("features", F.array(F.lit(0.0))).schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, trees: int = 20, depth: int = 3) -> ToxicityModel:
    """Fit on labelled documents (``toxic`` 0 or 1), held-out ones excepted.

    One in four of them calibrates; the others grow the trees.
    """
    texts = stored(labelled_texts(docs, labels, "toxic"), "toxic-texts")
    lexicon = word_keys(learn_lexicon(texts))
    calibrates = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    rows = with_features(texts.withColumn("calibrates", calibrates), lexicon)
    rows = stored(rows.select("calibrates", "label", "features"), "toxic-rows").withColumn("vector", array_to_vector("features"))
    kinds = {(r.calibrates, r.label) for r in rows.select("calibrates", "label").distinct().collect()}
    if not {(False, 0), (False, 1)} <= kinds:
        return ToxicityModel(lexicon)
    grower = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, stepSize=0.2, seed=1)
    grown = grower.fit(rows.where("not calibrates"))
    seen = rows.where("calibrates") if {(True, 0), (True, 1)} <= kinds else rows
    raw = grown.transform(seen).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon, grown, IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` by ``score``, the probability that it is toxic; null texts score as empty ones.

    Rows with equal texts score alike.  Other columns pass through, an existing
    ``score`` is replaced, and an empty table stays empty.
    """
    if model.trees is None:
        return docs.withColumn("score", F.lit(0.0)).drop("text")
    names = [c for c in docs.columns if c not in ("text", "score")]
    rows = with_features(docs.select(F.struct(F.lit(0).alias("_"), *names).alias("row"), "text"), model.lexicon)
    rows = model.trees.transform(rows.select("row", array_to_vector("features").alias("vector")))
    rows = model.calibration.transform(rows.select("row", vector_to_array("probability")[1].alias("raw")))
    return rows.select(*[F.col("row")[c].alias(c) for c in names], F.col("prediction").alias("score"))
