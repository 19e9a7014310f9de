"""Naive Bayes classifier that predicts a listing's category from its title."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.models.features import FEATURE_COUNT, build_term_vectorizer, terms
from shelftick.quality.checks import KNOWN_CATEGORIES

# Keep smoothing low so that the many unseen terms do not outweigh observed ones in small classes.
SMOOTHING = 0.1


def fit_category_model(
    train_df: DataFrame, num_features: int = FEATURE_COUNT
) -> PipelineModel | None:
    """Fit the classifier on rows with a known category, or return None if there are none."""
    known_category_df = train_df.where(F.col("category").isin(*KNOWN_CATEGORIES))
    labels = sorted(
        row.category
        for row in known_category_df.select("category").distinct().collect()
    )
    if not labels:
        return None
    labelled_df = known_category_df.select(
        terms("title").alias("terms"),
        (F.array_position(F.lit(labels), F.col("category")) - 1).alias("label"),
    )
    stages = [
        build_term_vectorizer(num_features),
        NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(labelled_df)


def with_predicted_category(
    listings: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add `predicted_category`, based only on the title; null if `model` is None."""
    if model is None:
        return listings.withColumn("predicted_category", F.lit(None).cast("string"))
    predictions = model.transform(listings.withColumn("terms", terms("title")))
    return predictions.select(*listings.columns, "predicted_category")
