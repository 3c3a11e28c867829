"""A text quality classifier: regularised quadratic discriminant analysis.

Each class of labelled documents gets the mean and the covariance of transformed
document statistics.  Covariances are shrunk towards their diagonal, and their
Cholesky factors are kept.  A document's score is the difference of its log
densities under both classes, from the Mahalanobis distances, as a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.text import LOWER, NOT_WHITE, Texts, run_hashes, slices
from civicflow.llm.training import MOST_LABELLED, labelled_texts

SHRINKAGE = 0.1
FURTHEST = 3.0  # standard deviations that one statistic may stray, so that no single one decides alone
THRESHOLD = 0.3

_KIND = np.array(
    [
        0 if b >= 0x80 or chr(b).islower()  # letters, with all characters beyond ASCII
        else 1 if chr(b).isupper()
        else 2 if chr(b).isdigit()
        else 3 if chr(b) in ".,;:'\"-?()"  # signs of ordinary prose
        else 4 if 0x21 <= b <= 0x7E  # other signs
        else 5
        for b in range(256)
    ],
    dtype=np.uint8,
)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


PRIOR = 30.0  # characters or words of ordinary text that every document is taken to have besides its own


def document_counts(part: Texts) -> np.ndarray:
    """Ten counts for each text.

    Words, distinct words, words that are a lone sign, words that end in an unusual
    sign, lines; visible characters, and of these capitals, digits, signs of prose
    and other signs.
    """
    starts, ends, firsts = part.words(NOT_WHITE)
    kinds = _KIND[part.data]
    by_kind = [_per_text(kinds == k, part.offsets) for k in range(5)]
    hashes = run_hashes(LOWER[part.data], starts, ends)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(firsts[:-1], firsts[1:])])
    alone = _per_text(np.isin(kinds[starts], (3, 4)) & (ends - starts == 1), firsts)
    signed = _per_text(kinds[ends - 1] == 4, firsts)
    lines = _per_text(part.data == 10, part.offsets)
    return np.column_stack([np.diff(firsts), distinct, alone, signed, lines, sum(by_kind), *by_kind[1:]]).astype(float)


def statistics(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Logs of rates by word and by character, drawn towards the ``usual`` ones in short texts."""
    words, shown = counts[:, :1], counts[:, 5:6]
    whole = np.hstack([words] * 4 + [words] + [shown] * 4)
    parts = np.delete(counts, 0, axis=1)
    return np.log((parts + PRIOR * usual) / (whole + PRIOR) + 0.01)


@dataclass
class QuadraticDiscriminant:
    """Per class: log prior, mean, inverse Cholesky factor and half the log determinant.

    Without documents of both labels there is nothing to tell apart: every text
    then gets ``constant``.
    """

    usual: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    classes: list[tuple[float, np.ndarray, np.ndarray, float]]
    constant: float = 0.5

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(0), np.zeros(0), np.zeros(0), [], float(labels.mean()) if len(labels) else 0.5)
        good = counts[labels == 1].sum(0)
        usual = np.delete(good, 0) / np.array([good[0] + 1] * 5 + [good[5] + 1] * 4)
        usual[0] = 1.0  # in a short text nearly all words differ
        rows = statistics(counts, usual)
        center, scale = rows.mean(0), rows.std(0) + 1e-6
        scaled, classes = np.clip((rows - center) / scale, -FURTHEST, FURTHEST), []
        for label in (0, 1):
            own = scaled[labels == label]
            spread = np.cov(own, rowvar=False, bias=True)
            spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread) + 0.1)
            factor = np.linalg.cholesky(spread)
            classes.append((np.log(len(own) / len(rows)), own.mean(0), np.linalg.inv(factor), np.log(np.diag(factor)).sum()))
        return cls(usual, center, scale, classes)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The probability of label 1."""
        if not self.classes:
            return np.full(len(counts), self.constant)
        scaled = np.clip((statistics(counts, self.usual) - self.center) / self.scale, -FURTHEST, FURTHEST)
        bad, good = (
            prior - half - 0.5 * (((scaled - mean) @ inverse.T) ** 2).sum(1) for prior, mean, inverse, half in self.classes
        )
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on labelled documents (``quality`` 0 or 1), held-out ones excepted."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for part in slices(batch.column("text")) for row in document_counts(part).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column("label")], names=["row", "label"])

    found = labelled_texts(docs, labels, "quality").mapInArrow(measure, "row array<double>, label int").limit(MOST_LABELLED).collect()
    return QuadraticDiscriminant.fit(np.array([r["row"] for r in found]), np.array([r["label"] for r in found]))


def score_quality(docs: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Add ``score``, the probability that a text is good; null texts score as empty ones.

    Rows with equal texts score alike, whatever their other columns hold.  An existing
    ``score`` is replaced, and an empty table stays empty.  Only texts go to Python and only
    scores come back, so its memory doesn't depend on the other columns.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [model.score(document_counts(part)) for part in slices(texts)]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())

    return docs.select(*[c for c in docs.columns if c != "score"], score("text").alias("score"))
