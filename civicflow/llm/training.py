"""Training rows for classifiers: a bounded, repeatable choice of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 20_000  # labelled documents that a classifier is fitted on at most


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept for testing: the crc32 of its id as text is divisible by ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """``text`` and ``label`` of the documents of at most ``most`` labels that aren't held out.

    The labels are chosen by the hash of their document's id, so a rerun picks the
    same.  They are few enough to broadcast, and the texts stay where they are.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")))
    chosen = usable.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("labelled"), "labelled", "label").limit(most)
    texts = docs.select(F.col("doc_id").alias("own_id"), "text")  # other columns may have any name
    return texts.join(F.broadcast(chosen), F.col("own_id") == F.col("labelled")).select("text", "label")
