"""English stop-word removal and dictionary-based Korean morpheme tokenization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.expressions import sql_literal
from coursegauge.functions.text import HANGUL, lower_sql
from coursegauge.operators.term_table import TermTable

# Part-of-speech tags as SQL LIKE patterns. Content words are common nouns, adverbs, verbs,
# adjectives and foreign words; keywords are common nouns and pronouns.
CONTENT_TAGS = ("NNG", "MAG", "VV", "VA", "SL")
KEYWORD_TAGS = ("NNG", "NP")
NOUN_TAGS = ("N%",)

_FOREIGN, _UNLISTED = "'SL'", "'NNG'"


def without_stop_words(
    df: DataFrame,
    tokens_col: str,
    stop_words: TermTable,
    allowlist: TermTable | None = None,
) -> DataFrame:
    """Remove stop words from an array column case-insensitively, keeping exact matches of ``allowlist`` terms."""
    lower_token = lower_sql("token")
    df = stop_words.attach(df, f"transform({tokens_col}, token -> {lower_token})")
    predicate = f"NOT {stop_words.has(lower_token)}"
    temp_cols = [stop_words.column]
    if allowlist is not None:
        df = allowlist.attach(df, tokens_col)
        predicate = f"{predicate} OR {allowlist.has('token')}"
        temp_cols = [stop_words.column, allowlist.column]
    return df.withColumn(
        tokens_col, F.expr(f"filter({tokens_col}, token -> {predicate})")
    ).drop(*temp_cols)


class Morphology:
    """Tokenizes text into POS-tagged morphemes using a ``(term, pos)`` stem dictionary.

    A run of ASCII letters is tagged as a foreign word. A run of Hangul syllables is reduced to its longest
    prefix in the dictionary, which strips particles and endings; if none matches, the whole run is tagged as
    a common noun. Compounds are not split, and irregular verbs need an entry for each stem form.
    """

    def __init__(self, stems: DataFrame):
        self._stems = TermTable(
            stems.select("term", F.col("pos").alias("value")), "stem"
        )
        self._lengths = [length for length in self._stems.lengths() if length]
        self.inlined = self._stems.inlined

    def with_morphemes(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        tags: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add the morphemes of ``text_col`` in order as ``output_col``, optionally filtered by POS ``tags``."""
        morphemes_sql = (
            self._cut(text_col)
            if tags is None
            else self._having(self._cut(text_col), tags)
        )
        return (
            self._attach(df, text_col)
            .withColumn(output_col, F.expr(morphemes_sql))
            .drop(self._stems.column)
        )

    def with_analysis(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``morphemes``, their POS ``tags`` and the ``content_morphemes`` subset."""
        tokenized = self._attach(df, text_col).withColumn(
            "morphemes", F.expr(self._cut(text_col))
        )
        return tokenized.withColumns(
            {
                "tags": F.expr(
                    f"transform(morphemes, morpheme -> {self._tag('morpheme')})"
                ),
                "content_morphemes": F.expr(self._having("morphemes", CONTENT_TAGS)),
            }
        ).drop(self._stems.column)

    def _attach(self, df: DataFrame, text_col: str) -> DataFrame:
        prefixes = ", ".join(f"substring(run, 1, {length})" for length in self._lengths)
        return self._stems.attach(
            df,
            f"flatten(transform({_extract_runs(text_col)}, run -> array({prefixes})))",
        )

    def _cut(self, text_col: str) -> str:
        when_clauses = "".join(
            f" WHEN {self._stems.has(f'substring(run, 1, {length})', length)} THEN substring(run, 1, {length})"
            for length in self._lengths
        )
        return f"transform({_extract_runs(text_col)}, run -> CASE WHEN {_is_latin('run')} THEN run{when_clauses} ELSE run END)"

    def _tag(self, morpheme: str) -> str:
        return f"if({_is_latin(morpheme)}, {_FOREIGN}, {self._stems.get(morpheme, _UNLISTED)})"

    def _having(self, morphemes_sql: str, tags: Sequence[str]) -> str:
        operator = "LIKE ANY" if any("%" in tag for tag in tags) else "IN"
        tag_literals = ", ".join(map(sql_literal, tags))
        return f"filter({morphemes_sql}, morpheme -> {self._tag('morpheme')} {operator} ({tag_literals}))"


def _extract_runs(text_col: str) -> str:
    return f"regexp_extract_all(coalesce({text_col}, ''), '[{HANGUL}]+|[A-Za-z]+', 0)"


def _is_latin(run: str) -> str:
    return f"{run} < '{HANGUL[0]}'"
