"""Views of the input tables that are shared across jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.text import split_spaces
from coursegauge.operators import aspects, catalogs
from coursegauge.operators.balance import drop_duplicate_rows, join_skewed
from coursegauge.operators.keyed import first_per_key
from coursegauge.operators.term_table import TermTable
from coursegauge.operators.tokens import CONTENT_TAGS, Morphology, without_stop_words
from coursegauge.sources.folders import InputReader

MARKET, ACADEMY = "market", "academy"
MARKET_URL = "https://market.example"
ACADEMY_URL = "https://academy.example"


def filter_by_platform(enrolments: DataFrame, platform: str = MARKET) -> DataFrame:
    """Return one platform's enrolments, with ``lecture_id`` renamed to ``course_id``."""
    return (
        enrolments.filter(F.col("platform") == platform)
        .drop("platform")
        .withColumnRenamed("lecture_id", "course_id")
    )


def with_comment_tokens(reviews: DataFrame) -> DataFrame:
    """Split the comment on spaces into a ``tokens`` column, used for matching English terms."""
    return reviews.withColumn("tokens", split_spaces("comment"))


class CourseData(InputReader):
    """Reads both platforms' input tables and applies the shared deduplication and word list rules."""

    def market_catalog(self, *columns: str) -> DataFrame:
        """Return the first row for each market course, with ``id`` renamed to ``course_id``."""
        courses = self.table("market_courses", "seq", "id", *columns)
        return (
            first_per_key(courses, ["id"], "seq")
            .drop("seq")
            .withColumnRenamed("id", "course_id")
        )

    def academy_catalog(self, *columns: str) -> DataFrame:
        """Return the first row for each academy course, with scraped strings cast to typed columns."""
        courses = self.table("academy_courses", "seq", "lecture_id", *columns).filter(
            F.col("lecture_id").isNotNull()
        )
        return catalogs.typed(first_per_key(courses, ["lecture_id"], "seq").drop("seq"))

    def distinct_market_reviews(self, *columns: str) -> DataFrame:
        """Return deduplicated market reviews. Rows that share a ``review_id`` are assumed to be identical."""
        return drop_duplicate_rows(
            self.table("market_reviews", "review_id", *columns), "review_id"
        )

    def enrolments(self, *columns: str, platform: str = MARKET) -> DataFrame:
        """Return ``user_id``, ``course_id`` and any requested columns for one platform's enrolments."""
        return filter_by_platform(
            self.table("enrolments", "user_id", "platform", "lecture_id", *columns),
            platform,
        )

    def listing_pages(self, kind: str) -> DataFrame:
        """Return the fetched listing pages of the given kind."""
        return self.table("listing_pages").filter(F.col("kind") == kind)

    def word_list(self, name: str, *columns: str) -> DataFrame:
        """Return the terms in the named word list."""
        terms = self.table("word_lists", "term", "list_name", *columns)
        return terms.filter(F.col("list_name") == name).drop("list_name")

    def lexicon(self, language: str, *columns: str) -> DataFrame:
        """Return the aspect lexicon for the given language."""
        terms = self.table(
            "aspect_lexicon", "term", "language", "aspect", "polarity", *columns
        )
        return terms.filter(F.col("language") == language)

    @cached_property
    def stop_words(self) -> TermTable:
        """The English stop words."""
        return TermTable(self.word_list("stop"), "stop")

    @cached_property
    def morphology(self) -> Morphology:
        """The Korean morpheme tokenizer, built from the stem dictionary."""
        return Morphology(self.word_list("morpheme", "pos"))

    def with_content_morphemes(self, reviews: DataFrame) -> DataFrame:
        """Add a ``tokens`` column with the comment's content morphemes."""
        return self.morphology.with_morphemes(
            reviews, "comment", "tokens", CONTENT_TAGS
        )

    def without_stop_words(self, tokenized: DataFrame) -> DataFrame:
        """Remove stop words from ``tokens``, except those in the English lexicon."""
        allowlist = TermTable(self.lexicon("en").select("term").distinct(), "spared")
        return without_stop_words(tokenized, "tokens", self.stop_words, allowlist)

    def market_corpus(self, reviews: DataFrame) -> DataFrame:
        """Return ``(course_id, tokens)`` with stop words removed, for reviews of courses in the market catalog."""
        matched_reviews = join_skewed(
            reviews, self._market_ids(), "course_id", "left_semi"
        )
        return self.without_stop_words(with_comment_tokens(matched_reviews)).select(
            "course_id", "tokens"
        )

    def with_corpus_tokens(self, reviews: DataFrame, condition: Column) -> DataFrame:
        """Replace the comment with :meth:`market_corpus` ``tokens``, null unless catalogued and ``condition`` is true."""
        flagged = join_skewed(
            reviews,
            self._market_ids().withColumn("catalogued", F.lit(True)),
            "course_id",
            "left",
        )
        tokenized = flagged.withColumn(
            "tokens", F.when(F.col("catalogued") & condition, split_spaces("comment"))
        )
        return self.without_stop_words(tokenized.drop("catalogued", "comment"))

    def _market_ids(self) -> DataFrame:
        return self.table("market_courses", "id").toDF("course_id").distinct()

    @cached_property
    def _english_weights(self) -> TermTable:
        return aspects.build_weight_table(self.lexicon("en", "weight"))

    @cached_property
    def _korean_weights(self) -> TermTable:
        return aspects.build_weight_table(self.lexicon("ko", "weight"))

    @property
    def scores_korean_in_place(self) -> bool:
        """Whether :meth:`scored_in_korean` runs without a join, and so supports streaming DataFrames."""
        return self.morphology.inlined and self._korean_weights.inlined

    def scored_in_english(self, reviews: DataFrame) -> DataFrame:
        """Add the comment's aspect scores and polarity using the English lexicon weights."""
        return aspects.score_reviews(
            with_comment_tokens(reviews), self._english_weights
        )

    def scored_in_korean(self, reviews: DataFrame) -> DataFrame:
        """Add the comment's aspect scores and polarity using the Korean lexicon weights."""
        return aspects.score_reviews(
            self.with_content_morphemes(reviews), self._korean_weights
        )
