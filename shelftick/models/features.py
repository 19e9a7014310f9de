"""Convert listings to fixed-size sparse feature vectors."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftick.functions.text import words

# Default number of hashed term features. Hash collisions reduce accuracy, so this should exceed
# the vocabulary size.
FEATURE_COUNT = 1 << 19
HOLDOUT_MODULUS = 5


def is_holdout() -> Column:
    """Return whether a listing is held out of training for model evaluation."""
    return F.col("record_id") % HOLDOUT_MODULUS == 0


def terms(title_col: str, *attribute_cols: str) -> Column:
    """Return the distinct title words, plus a `#name=value` term for each of `attribute_cols`."""
    attribute_terms = [
        F.concat_ws("=", F.lit(f"#{name}"), name) for name in attribute_cols
    ]
    return F.concat(words(title_col), F.array(*attribute_terms))


def build_term_vectorizer(num_features: int) -> HashingTF:
    """Build the pipeline stage that hashes `terms` into `features`; it requires no fitting."""
    return HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
