"""Parse, enrich and merge catalog rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.numbers import (
    MISSING,
    decimal_number,
    is_missing,
    whole_number,
)
from coursegauge.functions.text import null_if
from coursegauge.operators.keyed import null_safe_join_condition

_NUMERIC_COLUMN_PARSERS = {
    "pay_price": decimal_number,
    "review_count": whole_number,
    "star_rate": decimal_number,
    "student_count": whole_number,
}
_SCRAPED_TEXT_COLUMNS = ("slug", "title", "level", "skills", "instructor_name")

DISPLAY_COLUMNS = (
    "id",
    "title",
    "price",
    "headline",
    "last_update_date",
    "category",
    "subcategory",
    "topic",
)


def with_bad_columns(scraped_df: DataFrame) -> DataFrame:
    """Add ``bad_columns``, the sorted names of the numeric columns whose value is present but fails to parse."""
    invalid_names = [
        F.when(~is_missing(name) & parse(name).isNull(), name)
        for name, parse in _NUMERIC_COLUMN_PARSERS.items()
    ]
    return scraped_df.withColumn(
        "bad_columns", F.array_compact(F.array(*invalid_names))
    )


def typed(scraped_df: DataFrame) -> DataFrame:
    """Parse the scraped columns that are present, converting missing and malformed values to null."""
    numeric_cols = {
        name: parse(name)
        for name, parse in _NUMERIC_COLUMN_PARSERS.items()
        if name in scraped_df.columns
    }
    text_cols = {
        name: null_if(name, MISSING)
        for name in _SCRAPED_TEXT_COLUMNS
        if name in scraped_df.columns
    }
    return scraped_df.withColumns(numeric_cols | text_cols)


def select_display_columns(courses: DataFrame, site_url: str) -> DataFrame:
    """Select the columns that the service displays, with an absolute ``course_url``."""
    return courses.select(
        *DISPLAY_COLUMNS, F.concat(F.lit(site_url), "course_url").alias("course_url")
    )


def compute_upserts(
    target_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``changes_df`` to upsert into ``target_df``, each with its ``origin``.

    A change replaces the entire row, and key comparison is null-safe. ``origin`` is 'inserted'
    for rows first added by a merge and 'updated' for all others. Changes that are already in the
    target are excluded, which makes the merge idempotent.
    """
    value_cols = [name for name in changes_df.columns if name not in keys]
    existing_df = target_df.select(
        *keys, F.struct(*value_cols).alias("_stored"), F.col("origin").alias("_origin")
    )
    origin = F.when(F.col("_origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    is_unchanged = F.struct(*value_cols).eqNullSafe(
        F.col("_stored")
    ) & origin.eqNullSafe(F.col("_origin"))
    joined_df = changes_df.join(
        existing_df, null_safe_join_condition(changes_df, existing_df, keys), "left"
    )
    return joined_df.filter(~is_unchanged).select(
        changes_df["*"], origin.alias("origin")
    )
