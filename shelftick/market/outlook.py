"""Company outlook: upcoming earnings dates and analyst recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftick.market.watchlists import with_company_name
from shelftick.operators.ranking import first_per_key
from shelftick.operators.series import as_of_join
from shelftick.schemas import EARNINGS_COLUMNS, RATING_COLUMNS

# Defaults for null rating fields. Ties between ratings are broken by these columns, in this order.
RATING_DEFAULTS = {
    "firm": "Unknown",
    "action": "Unknown",
    "from_grade": "",
    "to_grade": "",
}


def get_next_earnings(earnings_dates: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return the first entry of each company's most recently fetched earnings calendar."""
    next_earnings = first_per_key(
        earnings_dates, ["symbol"], [F.desc("fetched_at"), "entry_no"]
    )
    cleaned = next_earnings.withColumn(
        "eps_estimate", F.nanvl("eps_estimate", F.lit(None))
    )
    return with_company_name(
        cleaned.select("symbol", *EARNINGS_COLUMNS, "fetched_at"), tracked
    )


def get_latest_ratings(ratings: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return each company's latest rating, treating a null `rated_at` as the oldest."""
    latest_ratings = first_per_key(
        _fill_rating_defaults(ratings),
        ["symbol"],
        [F.desc("rated_at"), *RATING_DEFAULTS],
    )
    return with_company_name(latest_ratings, tracked)


def with_rating_as_of(quotes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each quote to its symbol's latest rating at or before `collected_at`."""
    timestamped_ratings = _fill_rating_defaults(ratings).where("rated_at IS NOT NULL")
    deduplicated_ratings = first_per_key(
        timestamped_ratings, ["symbol", "rated_at"], list(RATING_DEFAULTS)
    )
    return as_of_join(
        quotes, deduplicated_ratings, ["symbol"], "collected_at", "rated_at"
    )


def _fill_rating_defaults(ratings: DataFrame) -> DataFrame:
    return ratings.select("symbol", *RATING_COLUMNS).fillna(RATING_DEFAULTS)
