import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicflow.llm import quality, toxicity
from civicflow.llm.text import slices
from civicflow.llm.training import held_out, labelled_texts
from civicflow.sources.tables import read_table
from tests.llm.rows import DOCS, odd_documents


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def shares(scored, labels, label, least):
    """Right answers on held-out documents by label."""
    rows = scored.join(labels, "doc_id").where(held_out(F.col("doc_id")) & F.col(label).isNotNull())
    right = (F.col("score") >= least).cast("int") == F.col(label)
    return {r[label]: r.right for r in rows.groupBy(label).agg(F.avg(right.cast("int")).alias("right")).collect()}


def test_quality_on_held_out_documents(tables):
    docs, labels = tables
    found = shares(quality.score_quality(docs, quality.fit_quality(docs, labels)), labels, "quality", quality.THRESHOLD)
    assert found[0] > 0.95 and found[1] > 0.98


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    found = shares(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), labels, "toxic", 0.5)
    assert found[0] > 0.99 and found[1] > 0.8


def test_odd_documents_get_scores(spark, tables):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    model = quality.fit_quality(*tables)
    scored = quality.score_quality(docs, model)
    assert sorted(scored.columns) == sorted(docs.columns)
    assert scored.where("score between 0 and 1").count() == docs.count()
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_only_texts_go_to_python_when_scoring_quality(spark, tables):
    # Python has no counterpart of calendar intervals, so rows that hold one must stay in Spark.
    docs = spark.createDataFrame(odd_documents(), DOCS).withColumn("kept", F.make_interval(months=F.lit(1)))
    scored = quality.score_quality(docs, quality.fit_quality(*tables))
    assert scored.where("cast(kept as string) = '1 months' and score between 0 and 1").count() == docs.count()


def test_without_labels_every_text_scores_alike(spark):
    docs = spark.createDataFrame(odd_documents(), DOCS)
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 1, 0)], "doc_id long, quality int, toxic int")
    good = quality.score_quality(docs, quality.fit_quality(docs, labels)).select("score").distinct().collect()
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select("score").distinct().collect()
    assert len(good) == 1 and [r.score for r in toxic] == [0.0]


def test_labelled_texts_are_bounded_and_not_held_out(spark, tables):
    docs, labels = tables
    found = labelled_texts(docs, labels, "quality", most=100)
    assert found.count() == 100 and {r.label for r in found.collect()} == {0, 1}
    first = [r.text for r in found.orderBy("text").collect()]
    assert first == [r.text for r in labelled_texts(docs, labels, "quality", most=100).orderBy("text").collect()]


def test_columns_named_like_inner_ones_do_no_harm(spark, tables):
    docs, labels = tables
    clashing = docs.withColumns({"label": F.lit("mine"), "labelled": F.lit(7), "own_id": F.lit(0), "score": F.lit("x")})
    found = labelled_texts(clashing, labels, "quality", most=50)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, labelled_texts(docs, labels, "quality", most=50).collect()))


def test_words_are_found_inside_typographic_signs_and_with_accented_capitals(spark):
    texts = ["“Élan” «ÜBEL»… a–b", "élan übel\u00a0a b élan", "", "Ñ × ÷ ß ÿ"]
    found = toxicity.distinct_words(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "label int, text string"))
    assert sorted((r.label, r.word) for r in found.collect()) == sorted(
        [(i, w) for i in (0, 1) for w in ("élan", "übel", "a", "b")] + [(3, w) for w in ("ñ", "×", "÷", "ß", "ÿ")]
    )
    listed = toxicity.word_keys(["élan"])
    (part,) = slices(pa.array(texts))
    assert toxicity.toxic_features(part, listed, toxicity.word_keys(["a"]))[:, 0].tolist() == [1, 2, 0, 0]


def test_the_lexicon_holds_words_that_mark_toxic_texts(spark):
    # Made-up words: "grr" stands for an insult.
    rows = [(int(i % 5 == 0), f"word{i % 7} common {'“Grr”' if i % 5 == 0 else 'fine'}") for i in range(200)]
    assert toxicity.learn_lexicon(spark.createDataFrame(rows, "label int, text string")) == ["grr"]
