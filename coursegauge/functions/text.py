"""Text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegauge.functions.expressions import (
    ColumnOrName,
    column,
    let,
    find_all_matches,
    empty_string_array,
)

# Fragments for use inside regex character classes.
HANGUL = "가-힣"
ASCII_SPACE = r"\t-\r "
UNICODE_SPACE = r"\p{IsWhite_Space}"


def lower(text: ColumnOrName) -> Column:
    """Lowercase using Unicode rules. Spark's built-in ``lower`` depends on the JVM locale."""
    lowered = F.lower(F.collate(text, "UNICODE"))
    return F.collate(lowered, "UTF8_BINARY").cast(StringType())


def lower_sql(text: str) -> str:
    """Return the SQL equivalent of :func:`lower`, for use inside SQL lambdas."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def strip(text: ColumnOrName, space: str = UNICODE_SPACE) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` removes only U+0020."""
    return F.regexp_replace(text, rf"\A[{space}]++|(?<![{space}])[{space}]++\z", "")


def null_if(text: ColumnOrName, marker: str) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return F.nullif(column(text), F.lit(marker))


def has_hangul(text: ColumnOrName) -> Column:
    """Check whether the text contains a precomposed Hangul syllable."""
    return column(text).rlike(f"[{HANGUL}]")


def normalize_comment(text: ColumnOrName, ascii_only: bool = False) -> Column:
    """Lowercase the text and keep only letters, numbers, underscores and ASCII whitespace."""
    allowed_chars = "a-z0-9" if ascii_only else r"\p{L}\p{N}"
    return F.regexp_replace(lower(text), f"[^{allowed_chars}_{ASCII_SPACE}]+", "")


def strip_commas(text: ColumnOrName) -> Column:
    """Remove all commas."""
    return F.replace(column(text), F.lit(","), F.lit(""))


def concat_title_and_headline(title: ColumnOrName, headline: ColumnOrName) -> Column:
    """Concatenate the title and headline with a space; return null if either is null."""
    return F.concat(title, F.lit(" "), headline)


def split_spaces(text: ColumnOrName) -> Column:
    """Split on U+0020, preserving case, punctuation and empty tokens. Null returns an empty array."""
    return F.coalesce(F.split(text, " "), empty_string_array())


def split_lowered(text: ColumnOrName) -> Column:
    """Lowercase and split on each ASCII whitespace character, dropping trailing empty tokens."""
    trimmed = F.regexp_replace(
        lower(text), rf"(?<![{ASCII_SPACE}])[{ASCII_SPACE}]++\z", ""
    )
    has_token = column(text).rlike(f"[^{ASCII_SPACE}]")
    return F.when(has_token, F.split(trimmed, f"[{ASCII_SPACE}]")).otherwise(
        empty_string_array()
    )


def words(text: ColumnOrName) -> Column:
    """Split on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def word_count(text: ColumnOrName) -> Column:
    """Count the tokens returned by :func:`words`."""
    return F.array_size(words(text))


def letter_runs(text: ColumnOrName) -> Column:
    """Lowercase and split on non-letter characters, dropping empty tokens."""
    return F.array_remove(F.split(lower(text), r"\P{L}+"), "")


def all_letter_words(text: ColumnOrName) -> Column:
    """Extract purely alphabetic tokens delimited by Unicode whitespace. Null returns an empty array."""
    pattern = rf"(?<![^{UNICODE_SPACE}])\p{{L}}++(?![^{UNICODE_SPACE}])"
    return F.coalesce(find_all_matches(text, pattern), empty_string_array())


def token_counts(tokens: ColumnOrName) -> Column:
    """Compute per-row term frequencies as ``array<struct<term, tf>>`` without a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_tokens,
                lambda token, i: F.when(
                    ~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i
                ),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, run_idx: encode_run(sorted_tokens, ends, end, run_idx)
            ),
        )

    def encode_run(
        sorted_tokens: Column, ends: Column, end: Column, run_idx: Column
    ) -> Column:
        run_length = end - F.coalesce(F.get(ends, run_idx - 1), F.lit(-1))
        return F.struct(
            sorted_tokens[end].alias("term"), run_length.cast("bigint").alias("tf")
        )

    return let(F.sort_array(tokens), run_length_encode)
