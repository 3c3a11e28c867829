"""Mixing sources to target weights by pivotal dependent rounding.

A source's target words over its size is the number of copies that each of its
documents should get.  The whole part is certain; the fraction is a probability.
Rounding each fraction alone would miss the target by chance.  Here documents
are paired instead: one gains words of expected text that the other loses, in a
random direction, until one of the two is decided.  The undecided one meets the
next document.  Every document keeps its probability, and the words of a source
stay as they are up to the last open document.

Groups of documents are folded in parallel, and what stays open in each group
goes up to the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from civicflow.llm.storage import matched, stored

GROUP = 64  # mean number of documents folded together
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Words between white space (space and control characters 9 to 13); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, most: int = MOST_COPIES) -> DataFrame:
    """The words that each source should give to the mix.

    ``sizes`` has one row a source with ``source_size``.  All words are shared
    out by ``weight``; a source stops at ``most`` times its size and the excess
    goes to the others by weight.  That is the level ``x`` at which the sum of
    ``min(most * size, x * weight)`` is the total: sources are taken in the
    order in which they reach their cap, and the first level that stays below
    the next source's cap, which is also the highest such, is the answer.
    """
    cap = F.lit(float(most)) * F.col("source_size")
    rows = sizes.withColumn("weight", weight.cast("double")).withColumn("full_at", cap / F.col("weight"))
    everything = W.partitionBy()
    # One row a source: the ordered sums below cover the list of sources, not the documents.
    order = W.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    rest = order.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))
    levels = rows.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (
        levels.withColumn("at", level)
        .withColumn("target", F.coalesce(F.least(cap, F.col("at") * F.col("weight")), cap))
        .select("source", "source_size", "target")
    )


def _uniform(*parts: Column) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits + F.lit(0.5)) / F.lit(float(2**53))


def _meet(state: Column, new: Column) -> Column:
    """Let the open document meet the next one; one of them is decided."""
    old = state["open"]
    old_words, new_words = old["p"] * old["size"], new["p"] * new["size"]
    old_room, new_room = old["size"] - old_words, new["size"] - new_words
    up, down = F.least(old_room, new_words), F.least(new_room, old_words)
    rises = F.coalesce(F.try_divide(down, up + down), old["p"]) > _uniform(old["draw"], new["draw"])
    old_done = F.when(rises, old_room <= new_words).otherwise(old_words <= new_room)
    old_p = F.when(rises, old["p"] + up / old["size"]).otherwise(old["p"] - down / old["size"])
    new_p = F.when(rises, new["p"] - up / new["size"]).otherwise(new["p"] + down / new["size"])

    def after(doc: Column, p: Column) -> Column:
        fields = [doc["id"].alias("id"), doc["draw"].alias("draw"), doc["size"].alias("size")]
        return F.struct(*fields, F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p"))

    # A document that rises is decided with a copy, one that sinks without.
    old_end = after(old, F.when(rises, 1.0).otherwise(0.0))
    new_end = after(new, F.when(rises, 0.0).otherwise(1.0))
    return F.struct(
        F.when(old_done, after(new, new_p)).otherwise(after(old, old_p)).alias("open"),
        F.concat(state["done"], F.array(F.when(old_done, old_end).otherwise(new_end))).alias("done"),
    )


def round_copies(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Whole copies for each document, so that each source's words meet its target.

    ``documents`` has ``id`` (any type, may repeat), ``source`` and ``size``;
    ``targets`` comes from :func:`source_targets`.  Returns ``id``, ``source``,
    ``size``, ``source_size``, ``target`` and ``copies``, one row for each row
    of ``documents``.

    Equal rows are counted first: their probabilities add up to some certain
    copies and at most one open document, so they never crowd a group.  Draws
    are hashed from the ids, so a rerun agrees whatever the partitioning.
    A document without words has no words to move: it stays in once.
    """
    same = documents.groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("repeats"))
    key = F.col("source").eqNullSafe(F.col("of_source"))
    plan = targets.withColumnRenamed("source", "of_source")
    units = same.join(plan, key).drop("of_source")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    units = units.withColumn("base", F.floor(wanted)).withColumn("mass", F.col("repeats") * (wanted - F.col("base")))
    units = units.withColumn("extra", F.floor("mass")).withColumn("p", F.col("mass") - F.col("extra"))
    units = stored(units.drop("mass").withColumn("draw", F.xxhash64("id", "source", "size")), "mix-units")

    undecided = units.where("p > 0").select("source", F.struct("id", "draw", F.col("size").cast("double").alias("size"), "p").alias("doc"))
    counts = undecided.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / GROUP).alias("groups"))
    most = counts.agg(F.max("groups")).first()[0]
    decided = None
    level = 0
    while most:
        groups = counts.withColumnRenamed("source", "of_source")
        bucket = F.pmod(F.xxhash64("doc.draw", F.lit(level)), F.col("groups"))
        folded = (
            undecided.join(groups, key)
            .groupBy("source", bucket.alias("bucket"))
            .agg(F.sort_array(F.collect_list(F.struct("doc.draw", "doc"))).alias("docs"))
        )
        first = F.struct(F.col("docs")[0]["doc"].alias("open"), F.slice("docs.doc", 1, 0).alias("done"))
        fold = F.aggregate(F.slice("docs.doc", 2, F.size("docs")), first, _meet)
        folded = stored(folded.select("source", fold.alias("fold")), f"mix-level-{level}")
        if most == 1:  # the root: its open document is drawn by its own probability
            last = F.col("fold.open")
            drawn = (last["p"] > _uniform(last["draw"])).cast("double")
            root = F.struct(last["id"].alias("id"), last["draw"].alias("draw"), last["size"].alias("size"), drawn.alias("p"))
            done = folded.select("source", F.explode(F.concat("fold.done", F.array(root))).alias("doc"))
        else:
            done = folded.select("source", F.explode("fold.done").alias("doc"))
        decided = done if decided is None else decided.unionByName(done)
        undecided = folded.select("source", F.col("fold.open").alias("doc"))
        counts = counts.withColumn("groups", F.ceil(F.col("groups") / GROUP))
        most = 0 if most == 1 else -(-most // GROUP)
        level += 1

    if decided is not None:
        drawn = decided.select(
            F.col("doc.id").alias("of_id"), F.col("source").alias("of_source"), F.col("doc.size").cast("long").alias("of_size"), F.col("doc.p").alias("drawn")
        )
        match = F.col("id").eqNullSafe(F.col("of_id")) & key & (F.col("size") == F.col("of_size"))
        units = matched(units, drawn, match, "left").drop("of_id", "of_source", "of_size")
    else:
        units = units.withColumn("drawn", F.lit(0.0))
    more = F.col("extra") + F.coalesce(F.col("drawn"), F.lit(0.0))
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats")))
    return units.withColumn("nth", each).select(
        "id", "source", "size", "source_size", "target", (F.col("base") + (F.col("nth") <= more).cast("long")).alias("copies")
    )


def cycled_weights(weights: tuple = (5, 2, 1)) -> Column:
    """Weights dealt to the sources by name in turn, null last."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))).cast("int") + 1)


def mix_sources(documents: DataFrame, weight: Column) -> DataFrame:
    """:func:`round_copies` with targets from the documents' own sizes and a weight for each source."""
    sizes = stored(documents.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    return round_copies(documents, source_targets(sizes, weight))


def mix_documents(docs: DataFrame, weight: Column) -> DataFrame:
    """Repeat or leave out whole documents so that the sources' words meet their targets.

    ``docs`` has ``source`` and ``text``; its columns are returned.  Rows are stored
    with a number first, since ids may be null or repeat.  Documents without a source
    form a source of their own, those without words stay once, and an empty table
    stays empty.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct(*docs.columns).alias("doc")), "mix-documents")
    sized = rows.select(F.col("place").alias("id"), F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("size"))
    copies = mix_sources(sized, weight).where("copies > 0").select(F.col("id").alias("place"), "copies")
    return matched(rows, copies, "place").withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")
