from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civicflow.llm import mixing, sharding
from tests.llm.rows import DOCS, odd_documents


def filled(sizes: dict, weights: dict) -> dict:
    """Targets by sharing out, capping and sharing the excess again."""
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            return target | share
        target |= {s: 3.0 * sizes[s] for s in full}
        free, left = free - full, left - sum(3 * sizes[s] for s in full)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 5, "d": 1}, {"a": 7}, {"a": 1, "b": 1, "c": 100}, {"a": 3, "b": 3}])
def test_targets_match_sharing_the_excess_again(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(rows, mixing.cycled_weights()).collect()}
    assert found == pytest.approx(filled(sizes, dict(zip(sorted(sizes), (5, 2, 1, 5)))))


def mixed(spark, rows, partitions=4):
    docs = spark.createDataFrame(rows, "id long, source string, size long").repartition(partitions)
    return mixing.mix_sources(docs, mixing.cycled_weights())


def test_words_meet_the_targets_and_reruns_agree(spark):
    # A third of all rows are equal, some have no words, and one source has no name.
    rows = [(i, ("a", "b", None)[i % 3], i * 37 % 200) for i in range(600)] + [(1, "a", 50)] * 300
    found = mixed(spark, rows).collect()
    assert Counter((r.id, r.source, r.size) for r in found) == Counter(rows)
    taken, target = defaultdict(int), {}
    for r in found:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert all(abs(taken[s] - target[s]) <= 200 for s in target)  # within one document
    assert Counter(found) == Counter(mixed(spark, rows, 7).collect())


def test_documents_keep_their_probability(spark):
    # Documents of every size get the share of their source; an unfair draw would favour some.
    found = mixed(spark, [(i, "ab"[i % 2], 1 + i % 7) for i in range(8000)]).where("source = 'b'")
    means = [r.copies for r in found.groupBy("size").agg(F.avg("copies").alias("copies")).collect()]
    assert max(means) - min(means) < 0.12


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    found = mixing.mix_documents(docs, mixing.cycled_weights())
    assert found.columns == docs.columns
    assert set(found.collect()) <= set(docs.collect())
    assert mixing.mix_documents(docs.limit(0), mixing.cycled_weights()).count() == 0


def test_slots_are_gapless_and_growth_moves_rows_only_into_the_new_shard(spark):
    key = [F.col("doc_id")]
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.lit(1).alias("piece"))
    rows = rows.withColumn("shard", sharding.rendezvous_shard(key, [1.0, 1.0, 2.0]))
    rows = rows.withColumn("grown", sharding.rendezvous_shard(key, [1.0, 1.0, 2.0, 1.0]))
    found = sharding.number_within_shards(rows).collect()
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r.slot)
        assert r.grown in (r.shard, 3)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    known = Counter(r.shard for r in found if r.doc_id is not None)
    assert len({r.shard for r in found if r.doc_id is None}) == 1
    assert known[2] == pytest.approx(1000, abs=100) and known[0] == pytest.approx(500, abs=90)
    assert sharding.number_within_shards(rows.limit(0)).count() == 0


def test_a_shard_without_weight_is_refused():
    with pytest.raises(ValueError):
        sharding.rendezvous_shard([], [1.0, 0.0])
