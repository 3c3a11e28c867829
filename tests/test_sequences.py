"""Day-bucketed neighbour lookups equal a plain window over each key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.operators.sequences import bucketed, with_next_and_position, with_previous
from tests.compare import spark_rows


def _events(spark):
    # Made-up events: one busy key over several days with gaps, two small keys.
    start = dt.datetime(2024, 1, 1, 0, 0)
    rows = []
    for i in range(300):
        rows.append(("hot", start + dt.timedelta(hours=7 * i + (i % 3)), i, f"s{i % 4}"))
    rows += [("a", start + dt.timedelta(days=3), 1, "x"), ("a", start + dt.timedelta(days=40), 2, "y")]
    rows += [("b", start, 1, "z")]
    return spark.createDataFrame(rows, "k string, t timestamp_ntz, seq long, v string")


def test_previous_matches_a_plain_window(spark):
    events = _events(spark)
    got = with_previous(bucketed(events, "k", F.to_date("t")), "k", ["t", "seq"], ["v"]).select("k", "t", "seq", "v", "prev_v")
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = events.withColumn("prev_v", F.lag("v").over(w))
    assert spark_rows(got) == spark_rows(want)


def test_next_and_position_match_a_plain_window(spark):
    events = _events(spark)
    got = with_next_and_position(bucketed(events, "k", F.to_date("t")), "k", ["t", "seq"], ["t"]).select(
        "k", "t", "seq", "next_t", "position"
    )
    w = Window.partitionBy("k").orderBy("t", "seq")
    want = events.select("k", "t", "seq", F.lead("t").over(w).alias("next_t"), F.row_number().over(w).alias("position"))
    assert spark_rows(got) == spark_rows(want)
