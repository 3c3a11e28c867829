"""Likelihood that a resolved housing request is resolved within 30 days.

A Spark ML pipeline (string indexing, one-hot encoding, logistic regression)
trained on requests created before a cut date and applied to those on or
after it.  Features are only what is known when a request is filed; the
close date, duration and status are never used.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, PipelineConfig
from civicflow.functions import columns as C
from civicflow.operators.staging import housing_only, timed_resolutions
from civicflow.sources.tables import written

CATEGORICAL_FEATURES = (
    "complaint_type", "descriptor", "borough", "agency", "incident_zip", "location_type",
    "month_text", "time_of_day", "day_of_week",
)


# Raw columns that the features are made of, besides those of every staged request.
PREDICTION_SOURCE = ("descriptor", "agency", "incident_zip", "location_type", "month")


def labelled_requests(enriched: DataFrame, config: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """Resolved housing requests with a duration, their label and features."""
    rows = timed_resolutions(housing_only(enriched, config))
    return rows.select(
        "unique_key",
        "created_date",
        F.col("resolved_within_30_days").cast("double").alias("label"),
        *[c for c in CATEGORICAL_FEATURES if c != "month_text"],
        F.col("month").cast("string").alias("month_text"),
    )


def build_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL_FEATURES]
    encoded = [f"{c}_vec" for c in CATEGORICAL_FEATURES]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(CATEGORICAL_FEATURES), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=reg_param, elasticNetParam=0.0),
        ]
    )


def split_at(rows: DataFrame, cut: _dt.date) -> tuple[DataFrame, DataFrame]:
    boundary = C.lit_timestamp(cut)
    return rows.where(F.col("created_date") < boundary), rows.where(F.col("created_date") >= boundary)


def fit_and_store(train: DataFrame, model_path: str) -> PipelineModel:
    """Fit on the training rows and store the model for reuse."""
    model = build_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    return model


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Probability of resolution within 30 days for each request."""
    scored = model.transform(rows)
    return scored.select("unique_key", vector_to_array("probability")[1].alias("probability"))


def predict_within_30_days(enriched: DataFrame, model_path: str, cut: _dt.date = _dt.date(2025, 1, 1)) -> DataFrame:
    """Fit on requests before ``cut`` and score the others.

    The labelled requests are stored first, since fitting and scoring read them several times.
    """
    train, recent = split_at(written(labelled_requests(enriched), "labelled-requests"), cut)
    model = fit_and_store(train, model_path)
    return score(PipelineModel.load(model_path) if model is None else model, recent)
