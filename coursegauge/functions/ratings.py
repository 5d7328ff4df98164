"""Column expressions for star ratings, aspect ratings and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName, column

# Aspect ratings range from 1 to 5, with 3 as neutral; each polarity shifts them by up to 10 before clamping.
LOWEST = 1.0
NEUTRAL = 3.0
HIGHEST = 5.0
SCALE = 10.0

# Sums of weights that differ by less than this are treated as equal.
TOLERANCE = 1e-9

POSITIVE, NEGATIVE = "positive", "negative"


def scaled_mean(mean: Column, low: Column, high: Column) -> Column:
    """Min-max scale the mean to the range 0 to 10; return 0 if the bounds are equal or null."""
    value_range = high - low
    return F.when(
        value_range >= TOLERANCE, SCALE * (mean - low) / value_range
    ).otherwise(0.0)


def clamp(value: Column, low: float = LOWEST, high: float = HIGHEST) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def aspect_rating(praise: Column, complaint: Column) -> Column:
    """Compute an aspect's rating from the scaled means of its positive and negative scores."""
    return clamp(NEUTRAL + praise - complaint)


def valid_rating_or_null(rate: ColumnOrName) -> Column:
    """Return the star rating if it is between 0.5 and 5 inclusive, otherwise null."""
    rate = column(rate)
    return F.when(rate.between(0.5, 5.0), rate)


def ceil_rating(rate: ColumnOrName) -> Column:
    """Round a valid star rating up to an integer from 1 to 5."""
    return F.ceil(valid_rating_or_null(rate)).cast("int")


def star_class(rate: ColumnOrName) -> Column:
    """Map a valid star rating to a sentiment class from 0 to 4."""
    return ceil_rating(rate) - 1


def sentiment_label(sentiment: ColumnOrName) -> Column:
    """Label the top two sentiment classes 'positive' and the rest, including the middle class, 'negative'."""
    sentiment = column(sentiment)
    return F.when(sentiment > 2, POSITIVE).when(sentiment <= 2, NEGATIVE)
