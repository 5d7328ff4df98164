"""Jobs that compute keywords, tags, TF-IDF vectors and similarity for market courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.functions import keywords
from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.text import has_hangul, lower, null_if, strip
from coursegauge.operators import clustering, tagging, tfidf
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.concurrency import run_concurrently
from coursegauge.operators.keyed import first_per_key, union_by_name, top_per_key
from coursegauge.operators.similarity import find_most_similar
from coursegauge.operators.tokens import CONTENT_TAGS
from coursegauge.plans.course_data import CourseData
from coursegauge.plans.sentiment import learn_detector
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.schemas import TAG_COLUMNS
from coursegauge.sources.storage import stage

_TEXT_FIELDS = ("title", "headline")


def _load_english_keywords(data: CourseData) -> DataFrame:
    """Return ``(seq, id, keywords)`` for each catalog row declared as English with at least one keyword."""
    courses = data.table(
        "market_courses", "seq", "id", *_TEXT_FIELDS, "language"
    ).filter(F.col("language") == "English")
    return tagging.extract_english_keywords(
        repartition_small_scan(courses.drop("language")), data.stop_words
    )


def _clean_keyword_lists(keyword_lists: DataFrame) -> DataFrame:
    return keyword_lists.withColumn("keywords", keywords.clean_keywords("keywords"))


def _load_korean_rows(data: CourseData) -> DataFrame:
    return data.table("market_courses", "seq", "id", *_TEXT_FIELDS).filter(
        has_hangul("title")
    )


def _load_distinct_korean_courses(data: CourseData) -> DataFrame:
    return repartition_small_scan(first_per_key(_load_korean_rows(data), ["id"], "seq"))


def _write_keyword_lists(keyword_lists: DataFrame, outputs: Outputs) -> DataFrame:
    """Write ``keyword_lists`` in the list literal format that :func:`tags_from_keyword_lists` reads."""
    serialized_lists = keyword_lists.select(
        "id", keywords.format_list_literal("keywords").alias("keywords")
    )
    return outputs.csv(serialized_lists, "keyword_lists").withColumn(
        "keywords", keywords.parse_list_literal("keywords")
    )


def course_keywords_en(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract keywords from the title and headline of each course declared as English."""
    ordered_keywords = F.flatten(
        F.sort_array(F.collect_list(F.struct("seq", "keywords")))["keywords"]
    )
    keyword_lists = (
        _load_english_keywords(CourseData(spark, source))
        .groupBy("id")
        .agg(ordered_keywords.alias("keywords"))
    )
    return _write_keyword_lists(keyword_lists, Outputs(spark, output))


def _detect_english_courses(data: CourseData, outputs: Outputs) -> DataFrame:
    """Return ``(seq, id, keywords)`` for each course with a title detected as English and at least one keyword.

    The detector is trained on the catalog's titles and declared languages. Most of these labels
    are correct, so they outweigh the mislabeled rows.
    """
    courses = repartition_small_scan(
        first_per_key(
            data.table("market_courses", "seq", "id", *_TEXT_FIELDS, "language"),
            ["id"],
            "seq",
        )
    )
    labeled_titles = courses.select(
        "title", null_if(lower(strip("language")), "").alias("declared")
    )
    detector = learn_detector(labeled_titles, outputs, "title", "declared")
    english_courses = detector.keep(
        courses.dropna(subset=list(_TEXT_FIELDS)), "title", "english"
    )
    return tagging.extract_english_keywords(
        english_courses.drop("language"), data.stop_words
    )


def course_keywords_en_detected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract distinct keywords for each course with a title detected as English, regardless of declared language."""
    outputs = Outputs(spark, output)
    keyword_lists = _detect_english_courses(CourseData(spark, source), outputs)
    return _write_keyword_lists(
        keyword_lists.withColumn("keywords", F.array_distinct("keywords")), outputs
    )


def course_keywords_ko(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract nouns and alphabetic words from the title and headline of each Korean course."""
    data = CourseData(spark, source)
    keyword_lists = tagging.extract_korean_keywords(
        repartition_small_scan(_load_korean_rows(data)), data.morphology
    )
    serialized_lists = keyword_lists.select(
        "id", keywords.join_terms("keywords").alias("keywords")
    ).distinct()
    return Outputs(spark, output).csv(serialized_lists, "keyword_lists")


def parsed_keyword_lists(
    spark: SparkSession, source: Source, table: str = "editor_tags"
) -> DataFrame:
    """Parse keyword lists stored as list literals or comma-separated text, and clean their terms."""
    keyword_lists = repartition_small_scan(
        CourseData(spark, source).table(table, "id", "keywords")
    )
    list_format = F.col("form")
    terms = F.when(
        list_format == "literal", keywords.parse_list_literal("keywords")
    ).when(list_format == "joined", keywords.split_terms("keywords"))
    parsed_lists = keyword_lists.withColumn(
        "form", keywords.list_form("keywords")
    ).select("id", "form", terms.alias("terms"))
    return parsed_lists.withColumn("cleaned", keywords.clean_keywords("terms"))


def build_english_tags(data: CourseData) -> DataFrame:
    """Select up to five tags for each course declared as English."""
    return tagging.choose_tags(
        _clean_keyword_lists(_load_english_keywords(data)), data.word_list("tag_en")
    )


def build_korean_tags(data: CourseData, stemmed: bool = False) -> DataFrame:
    """Select up to five tags for each course with a Korean title."""
    keyword_lists = tagging.extract_korean_keywords(
        _load_distinct_korean_courses(data), data.morphology
    )
    if stemmed:
        keyword_lists = tagging.extract_noun_stems(keyword_lists, data.morphology)
    return tagging.choose_tags(
        keyword_lists.withColumn("keywords", F.array_distinct("keywords")),
        data.word_list("tag_ko"),
    )


def course_tags_en(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign up to five tags to each English course: dictionary terms first, then keywords by TF-IDF."""
    return Outputs(spark, output).csv(
        build_english_tags(CourseData(spark, source)), "course_tags"
    )


def course_tags_en_detected(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign up to five tags to each course with a title detected as English, regardless of declared language."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    keyword_lists = _clean_keyword_lists(_detect_english_courses(data, outputs))
    return outputs.csv(
        tagging.choose_tags(keyword_lists, data.word_list("tag_en")), "course_tags"
    )


def course_tags_ko(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Assign up to five tags to each Korean course: dictionary terms first, then keywords by TF-IDF."""
    return Outputs(spark, output).csv(
        build_korean_tags(CourseData(spark, source)), "course_tags"
    )


def course_tags_ko_stemmed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Tag each Korean course with noun stems only, so that inflected forms map to the same tag."""
    return Outputs(spark, output).csv(
        build_korean_tags(CourseData(spark, source), stemmed=True), "course_tags"
    )


def tags_from_keyword_lists(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    table: str = "editor_tags",
) -> DataFrame:
    """Select tags from keyword lists stored as list literals, quarantining other rows in ``unreadable_lists``.

    Pass ``table="keyword_lists"`` to read the output of the English keyword jobs.
    """
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    dictionary = data.word_list("tag_en")
    raw_lists = repartition_small_scan(data.table(table, "id", "keywords")).withColumn(
        "form", keywords.list_form("keywords")
    )
    # IDs are not unique, so add a surrogate key. Materializing the rows keeps it stable across retries.
    keyed_lists = stage(raw_lists.withColumn("row", F.monotonically_increasing_id()))
    outputs.parquet(
        keyed_lists.filter("form != 'literal'").drop("row"), "unreadable_lists"
    )
    parsed_lists = keyed_lists.filter("form = 'literal'").withColumns(
        {"keywords": keywords.parse_list_literal("keywords"), "seq": F.lit(0)}
    )
    return outputs.csv(
        tagging.choose_tags(
            _clean_keyword_lists(parsed_lists), dictionary, keys=["row", "id"]
        ).drop("row"),
        "course_tags",
    )


def _tag_comma_joined_lists(
    keyword_lists: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Select up to five tags per ``(id, keywords)`` row of comma-separated text, without cleaning the terms."""
    terms = F.array_distinct(keywords.split_terms(F.coalesce("keywords", F.lit(""))))
    keyed_lists = stage(
        keyword_lists.withColumns(
            {"keywords": terms, "seq": F.lit(0), "row": F.monotonically_increasing_id()}
        )
    )
    return tagging.choose_tags(keyed_lists, dictionary, keys=["row", "id"]).drop("row")


def tag_joined_keywords(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    dictionary: str = "tag_ko",
) -> DataFrame:
    """Select tags from comma-separated ``keyword_lists``, such as those written by :func:`course_keywords_ko`."""
    data = CourseData(spark, source)
    course_tags = _tag_comma_joined_lists(
        data.table("keyword_lists"), data.word_list(dictionary)
    )
    return Outputs(spark, output).csv(course_tags, "course_tags")


def tags_from_joined_keywords(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Select tags separately from extracted Korean keyword lists and instructor-entered comma-separated lists."""
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    instructor_lists = data.table("editor_tags", "id", "keywords").filter(
        keywords.list_form("keywords") == "joined"
    )

    def build_source_tags(source_name: str, keyword_lists: DataFrame) -> DataFrame:
        return _tag_comma_joined_lists(keyword_lists, data.word_list("tag_ko")).select(
            F.lit(source_name).alias("source"), "*"
        )

    tag_dfs = run_concurrently(
        spark,
        lambda: build_source_tags(
            "catalog", course_keywords_ko(spark, source, outputs.folder)
        ),
        lambda: build_source_tags("typed", instructor_lists),
    )
    return outputs.csv(union_by_name(*tag_dfs), "course_tags")


def course_tag_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Measure per-tag agreement between computed and editor tags to find noisy tags and dictionary gaps."""
    data = CourseData(spark, source)
    editor_tags = data.table("editor_tags", "id", *TAG_COLUMNS)

    def evaluate_tags(language: str, computed_tags: DataFrame) -> DataFrame:
        counts = tagging.agreement(
            stage(computed_tags), editor_tags, data.word_list(f"tag_{language}")
        )
        return counts.select(F.lit(language).alias("language"), "*")

    return union_by_name(
        *run_concurrently(
            spark,
            lambda: evaluate_tags("en", build_english_tags(data)),
            lambda: evaluate_tags("ko", build_korean_tags(data)),
        )
    )


def _tokenize_fields(data: CourseData) -> DataFrame:
    """Tokenize each Korean course's title and headline into lowercase content morphemes."""
    courses = _load_distinct_korean_courses(data).drop("seq")
    for field in _TEXT_FIELDS:
        tokenized = data.morphology.with_morphemes(courses, field, field, CONTENT_TAGS)
        courses = tokenized.withColumn(
            field, F.transform(field, lambda token: lower(token))
        )
    return stage(courses)


def field_vocabulary_tfidf(
    spark: SparkSession, source: Source, vocabulary_size: int = 100
) -> DataFrame:
    """Compute TF-IDF for Korean titles and headlines, using each field's most frequent terms as its vocabulary."""
    return tfidf.compute_vocabulary_tfidf(
        _tokenize_fields(CourseData(spark, source)), "id", _TEXT_FIELDS, vocabulary_size
    )


def field_keywords_ko(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    vocabulary_size: int = 100,
    threshold: float = 1.5,
) -> DataFrame:
    """List each Korean course's keywords with TF-IDF of at least ``threshold``, separately for title and headline."""
    courses = _tokenize_fields(CourseData(spark, source))
    scores = tfidf.compute_vocabulary_tfidf(
        courses, "id", _TEXT_FIELDS, vocabulary_size
    )
    top_terms = courses.select("id").join(
        tfidf.collect_top_terms(scores, "id", _TEXT_FIELDS, threshold), "id", "left"
    )
    keyword_cols = [
        keywords.join_terms(field).alias(f"{field}_keywords") for field in _TEXT_FIELDS
    ]
    return Outputs(spark, output).csv(
        top_terms.select("id", *keyword_cols), "field_keywords"
    )


def course_keyword_tfidf(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an L2-normalized TF-IDF vector from each English course's keywords."""
    return tfidf.build_unit_vectors(
        tfidf.compute_keyword_tfidf(
            _clean_keyword_lists(_load_english_keywords(CourseData(spark, source))),
            ["id"],
        ),
        "id",
    )


def similar_courses(
    spark: SparkSession, source: Source, count: int = 5, threshold: float = 0.3
) -> DataFrame:
    """Find each English course's nearest neighbors by cosine similarity of their keyword vectors."""
    return find_most_similar(course_keyword_tfidf(spark, source), count, threshold)


def course_topic_clusters(
    spark: SparkSession, source: Source, output: str | None = None, clusters: int = 13
) -> DataFrame:
    """Cluster English courses into topics by their keywords, and write each topic's top ten terms by weight."""
    vectors = stage(course_keyword_tfidf(spark, source))
    assignments = stage(clustering.cluster_vectors(vectors, clusters))
    centroids = stage(clustering.compute_centroids(vectors, assignments))
    top_terms = top_per_key(
        centroids, ["cluster_id"], [round_for_ranking("weight").desc(), "term"], 10
    )
    Outputs(spark, output).csv(
        top_terms.select("cluster_id", "rank", "term", "weight"), "topic_terms"
    )
    return clustering.with_distances(vectors, assignments, centroids)
