"""Parse numbers from scraped text. Invalid values never raise an error, even in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import ColumnOrName, column

MISSING = "N/A"


def is_missing(text: ColumnOrName) -> Column:
    """Check whether the value is null, blank or the scraper's missing-value marker."""
    text = column(text)
    return text.isNull() | text.rlike(rf"\A\s*+(?:{MISSING})?\s*+\z")


def decimal_number(text: ColumnOrName) -> Column:
    """Parse plain decimal notation as a double, ignoring surrounding whitespace; return null otherwise."""
    return F.regexp_extract(text, r"\A\s*+(-?\d++(?:\.\d++)?)\s*+\z", 1).try_cast(
        "double"
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse an integer such as ``47`` or ``47.0`` as a bigint without precision loss; return null otherwise."""
    return F.regexp_extract(text, r"\A\s*+(-?\d++)(?:\.0++)?\s*+\z", 1).try_cast(
        "bigint"
    )


def round_for_ranking(score: ColumnOrName) -> Column:
    """Round a score to nine decimal places so that floating-point error does not affect rankings."""
    return F.round(score, 9)
