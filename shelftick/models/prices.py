"""Predict a listing's expected price using ridge regression on log price.

Each title word, the category, the condition and the currency contributes a multiplicative factor.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftick.models.features import FEATURE_COUNT, build_term_vectorizer, terms

# L2 regularisation as a pseudo-count: each term's factor shrinks towards 1 as if this many extra
# listings had shown it to have no effect.
PRIOR_LISTINGS = 3.0
TRAINING_ITERATIONS = 20
# Minimum and maximum listing price; predictions are clamped to this range.
PRICE_RANGE = (0.01, 1e8)


def fit_price_model(
    train_df: DataFrame, num_features: int = FEATURE_COUNT
) -> PipelineModel | None:
    """Fit the price model on valid listings, or return None if `train_df` is empty."""
    row_count = train_df.count()
    if not row_count:
        return None
    labelled_df = train_df.select(
        _terms().alias("terms"), F.log("price").alias("label")
    )
    regression = LinearRegression(
        solver="l-bfgs",
        maxIter=TRAINING_ITERATIONS,
        regParam=PRIOR_LISTINGS / row_count,
        standardization=False,
    )
    return Pipeline(stages=[build_term_vectorizer(num_features), regression]).fit(
        labelled_df
    )


def with_expected_price(listings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `expected_price`, clamped to stay positive and finite; null if `model` is None."""
    if model is None:
        return listings.withColumn("expected_price", F.lit(None).cast("double"))
    min_log_price, max_log_price = (F.lit(math.log(price)) for price in PRICE_RANGE)
    expected_price = F.exp(
        F.least(F.greatest("prediction", min_log_price), max_log_price)
    )
    predictions = model.transform(listings.withColumn("terms", _terms()))
    return predictions.select(*listings.columns, expected_price.alias("expected_price"))


def _terms() -> Column:
    return terms("title", "category", "condition", "currency")
