"""Telling positive reviews from negative ones by their words.

A review is the set of its words, and of the words' first two characters: Korean words
change at their end, so those join the forms of one word.  A logistic regression learns
how much each speaks for a positive review.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank

FEATURES = 1 << 18


def _signs(text: Column) -> Column:
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1))
    starts = F.transform(words, lambda w: F.concat(F.lit("^"), F.substring(w, 1, 2)))
    return F.concat(words, F.array_distinct(starts))


def fit_labeller(labelled: DataFrame) -> PipelineModel:
    """Learn from ``document, label`` rows; blank documents and labels other than 0 and 1
    are left out."""
    rows = labelled.where(F.col("label").isin(0, 1) & ~is_blank("document"))
    rows = rows.select(_signs(F.col("document")).alias("_signs"), F.col("label").cast("double").alias("label"))
    hashed = HashingTF(inputCol="_signs", outputCol="_features", numFeatures=FEATURES, binary=True)
    learner = LogisticRegression(featuresCol="_features", probabilityCol="_probability", regParam=0.01, maxIter=50)
    return Pipeline(stages=[hashed, learner]).fit(rows)


def with_labels(model: PipelineModel, reviews: DataFrame, text: str = "text") -> DataFrame:
    """Add ``probability`` that a review is positive, and ``predicted_label``, 1 above one
    half and else 0; both NULL for blank text."""
    scored = model.transform(reviews.withColumn("_signs", _signs(F.coalesce(text, F.lit("")))))
    probability = F.when(~is_blank(text), vector_to_array("_probability")[1])
    return scored.select(*reviews.columns, probability.alias("probability")).withColumn(
        "predicted_label", (F.col("probability") > 0.5).cast("int")
    )


def accuracy(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """``n_reviews`` with a label and text, and the share of them labelled rightly."""
    known = with_labels(model, labelled.where(F.col("label").isin(0, 1)), "document").where("predicted_label is not null")
    right = (F.col("label") == F.col("predicted_label")).cast("double")
    return known.agg(F.count("*").alias("n_reviews"), F.avg(right).alias("accuracy"))
