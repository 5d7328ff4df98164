"""Jobs that rate each course from 1 to 5 on four aspects and count its positive and negative reviews.

The jobs differ by site and by the source of the lexicon weights: manually assigned, derived from
pretrained word vectors, or derived from vectors trained on the reviews.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import aspects, crawl
from coursegauge.operators.aspects import ASPECTS
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.embeddings import learn_vectors
from coursegauge.operators.lexicon import term_weights
from coursegauge.plans import archive
from coursegauge.plans.course_data import CourseData
from coursegauge.plans.sentiment import learn_review_detector
from coursegauge.plans.vectors import ACADEMY_DIMENSIONS, MARKET_DIMENSIONS
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.keyed_table import KeyedTable
from coursegauge.sources.storage import leaves_no_stages, stage


class Layout(NamedTuple):
    """A site's scorecard layout: the join key, catalog attributes and output columns."""

    key: str
    catalog: DataFrame
    columns: tuple[str, ...]

    @classmethod
    def market(cls, data: CourseData) -> "Layout":
        """Create the market scorecard layout."""
        catalog = data.market_catalog("avg_rating").withColumnRenamed(
            "avg_rating", "rating"
        )
        return cls(
            "course_id", catalog, ("course_id", *ASPECTS, "rating", "good", "bad")
        )

    @classmethod
    def academy(cls, courses: DataFrame) -> "Layout":
        """Create the academy layout from a catalog with one row per course and a ``star_rate`` column."""
        catalog = courses.selectExpr(
            "lecture_id", "'ACADEMY' AS lecture_type", "star_rate AS rating"
        )
        return cls(
            "lecture_id",
            catalog,
            ("lecture_id", *ASPECTS, "good", "bad", "lecture_type", "rating"),
        )

    def rows(self, totals: DataFrame) -> DataFrame:
        """Build the scorecard from aggregated scores. Both sides of the join have one row per course."""
        return (
            aspects.with_ratings(totals)
            .join(self.catalog, self.key)
            .select(*self.columns)
        )

    def rate(self, scored: DataFrame) -> DataFrame:
        """Build the scorecard from scored reviews."""
        return self.rows(aspects.aggregate_scores(scored, self.key))


def compute_market_totals(data: CourseData) -> DataFrame:
    """Aggregate review scores per market course, including courses missing from the catalog."""
    reviews = data.table("market_reviews", "course_id", "comment")
    return aspects.aggregate_scores(data.scored_in_english(reviews), "course_id")


def _load_academy_reviews(data: CourseData) -> DataFrame:
    return repartition_small_scan(
        data.table("academy_reviews", "lecture_id", "comment")
    )


def build_market_scorecard(data: CourseData) -> DataFrame:
    """Build the market scorecard with fixed lexicon weights, scanning and aggregating the reviews once."""
    return Layout.market(data).rows(compute_market_totals(data))


def build_academy_scorecard(data: CourseData) -> DataFrame:
    """Build the academy scorecard with fixed lexicon weights, scanning and aggregating the reviews once."""
    layout = Layout.academy(data.academy_catalog("star_rate"))
    return layout.rate(data.scored_in_korean(_load_academy_reviews(data)))


def market_scorecard_fixed_weights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rate market courses from all their reviews using the English lexicon's fixed weights."""
    return Outputs(spark, output).csv(
        build_market_scorecard(CourseData(spark, source)), "scorecard"
    )


def academy_scorecard_fixed_weights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rate academy courses from all their reviews using the Korean lexicon's fixed weights."""
    return Outputs(spark, output).csv(
        build_academy_scorecard(CourseData(spark, source)), "scorecard"
    )


def _write_vector_weighted_scorecard(
    tokenized: DataFrame,
    layout: Layout,
    lexicon: DataFrame,
    vectors: DataFrame,
    weight: str,
    outputs: Outputs,
) -> DataFrame:
    """Derive lexicon weights from word vectors, then write the weights and the resulting scorecard."""
    weights = term_weights(lexicon, vectors).select(
        "term", F.col(weight).alias("weight")
    )
    weighted_lexicon = outputs.parquet(lexicon.join(weights, "term"), "term_weights")
    return outputs.csv(
        layout.rate(
            aspects.score_reviews(
                tokenized, aspects.build_weight_table(weighted_lexicon)
            )
        ),
        "scorecard",
    )


@leaves_no_stages
def scorecard_from_word_vectors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rate academy courses using term weights derived from pretrained word vectors."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    layout = Layout.academy(data.academy_catalog("star_rate"))
    vectors = data.table("word_vectors")
    tokenized = data.with_content_morphemes(_load_academy_reviews(data))
    return _write_vector_weighted_scorecard(
        tokenized, layout, data.lexicon("ko"), vectors, "weight_others", outputs
    )


@leaves_no_stages
def academy_scorecard(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    method: str = "pmi",
    seed: int = 42,
) -> DataFrame:
    """Rate academy courses using term weights learned from all academy reviews."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    layout = Layout.academy(data.academy_catalog("star_rate"))
    lexicon = data.lexicon("ko")
    tokenized = stage(
        data.with_content_morphemes(_load_academy_reviews(data)).drop("comment")
    )
    vectors = outputs.parquet(
        learn_vectors(tokenized, ACADEMY_DIMENSIONS, seed=seed, method=method),
        "learned_vectors",
    )
    return _write_vector_weighted_scorecard(
        tokenized, layout, lexicon, vectors, "weight_others", outputs
    )


def _build_learned_market_scorecard(
    data: CourseData,
    outputs: Outputs,
    tokenized: DataFrame,
    language: str,
    method: str,
    seed: int,
) -> DataFrame:
    layout = Layout.market(data)
    lexicon = data.lexicon(language)
    vectors = outputs.parquet(
        learn_vectors(tokenized, MARKET_DIMENSIONS, seed=seed, method=method),
        "learned_vectors",
    )
    return _write_vector_weighted_scorecard(
        tokenized, layout, lexicon, vectors, "weight_with_self", outputs
    )


@leaves_no_stages
def market_scorecard_en(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    method: str = "pmi",
    seed: int = 42,
) -> DataFrame:
    """Rate market courses from reviews detected as English, using learned term weights."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    reviews = repartition_small_scan(
        data.table("market_reviews", "review_id", "course_id", "comment")
    )
    detector = learn_review_detector(data, outputs)
    reviews_with_language = stage(
        data.with_corpus_tokens(
            detector.with_language(reviews, "comment"), F.col("language") == "en"
        )
    )
    english_reviews = reviews_with_language.select("course_id", "tokens").dropna()
    scorecard, _ = run_concurrently(
        spark,
        lambda: _build_learned_market_scorecard(
            data, outputs, english_reviews, "en", method, seed
        ),
        lambda: outputs.parquet(
            reviews_with_language.select(
                "review_id", "course_id", "language"
            ).distinct(),
            "review_languages",
        ),
    )
    return scorecard


@leaves_no_stages
def market_scorecard_ko(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    method: str = "pmi",
    seed: int = 42,
) -> DataFrame:
    """Rate market courses from all reviews, using the Korean lexicon with learned term weights."""
    data = CourseData(spark, source)
    tokenized = stage(
        data.market_corpus(
            repartition_small_scan(data.table("market_reviews", "course_id", "comment"))
        )
    )
    return _build_learned_market_scorecard(
        data, Outputs(spark, output), tokenized, "ko", method, seed
    )


@leaves_no_stages
def scorecard_from_crawl(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Merge crawled pages into the academy reviews and catalog, then rate the courses."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    search_pages = repartition_small_scan(data.listing_pages("search"))
    review_pages = repartition_small_scan(data.table("review_pages"))
    catalog, reviews, *_ = run_concurrently(
        spark,
        lambda: archive.merge_catalog(spark, source, outputs.folder),
        lambda: archive.merge_reviews(spark, source, outputs.folder).select(
            "lecture_id", "comment"
        ),
        lambda: outputs.parquet(
            crawl.unreadable_pages(search_pages, crawl.search_entries()),
            "unreadable_searches",
        ),
        lambda: outputs.parquet(
            crawl.unreadable_pages(review_pages, crawl.review_entries()),
            "unreadable_reviews",
        ),
    )
    return outputs.csv(
        Layout.academy(catalog).rate(data.scored_in_korean(reviews)), "scorecard"
    )


class IncrementalScorecard:
    """A persisted scorecard updated incrementally, without rereading earlier review batches.

    A course's aggregated scores are stored in the same row as its ratings, so one atomic write updates
    the state, updates the scorecard and records the batch.
    """

    def __init__(self, layout: Layout, outputs: Outputs):
        self._layout = layout
        self._table = KeyedTable(
            outputs.spark, outputs.path("running_scorecard"), [layout.key]
        )

    def apply(self, scored: DataFrame, batch: str) -> bool:
        """Apply a named batch of scored reviews. Idempotent: return False if the batch was already applied."""
        return self._table.accumulate(
            aspects.aggregate_scores(scored, self._layout.key), self._merge, batch
        )

    def replace(self, totals: DataFrame, batch: str) -> bool:
        """Upsert full totals for changed courses without reading their stored rows. Idempotent like :meth:`apply`."""
        return self._table.upsert(self._rate(totals), batch)

    def _merge(self, totals: DataFrame) -> DataFrame:
        return self._rate(aspects.merge_totals(totals, self._layout.key))

    def _rate(self, totals: DataFrame) -> DataFrame:
        key = self._layout.key
        catalog = self._layout.catalog.withColumn("catalogued", F.lit(True))
        return aspects.with_ratings(totals).join(catalog, key, "left")

    def read(self) -> DataFrame:
        """Return the current scorecard for courses that were in the catalog when they last received a review."""
        return self._table.read().filter("catalogued").select(*self._layout.columns)


def apply_review_batch(
    spark: SparkSession, source: Source, output: str, batch: str
) -> DataFrame:
    """Apply the source's market reviews as one named batch to the incremental scorecard in ``output``."""
    data = CourseData(spark, source)
    scorecard = IncrementalScorecard(Layout.market(data), Outputs(spark, output))
    scorecard.apply(
        data.scored_in_english(data.table("market_reviews", "course_id", "comment")),
        batch,
    )
    return scorecard.read()
