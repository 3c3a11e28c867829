"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from civicflow.sources.tables import new_work_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    What follows neither repeats the work nor depends on an executor that
    may be lost.  The folder is left to the cluster's clean-up of
    ``spark.checkpoint.dir``.
    """
    path = f"{new_work_folder(df.sparkSession, label)}/{label}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matched(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join tables that both grow with the corpus.

    Ids and hashes take little room in files and much more in memory, so a table that
    looks small enough to broadcast may not fit the driver.  Here both sides are
    always shuffled.
    """
    return left.join(right.hint("merge"), on, how)
