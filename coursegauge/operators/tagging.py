"""Keyword extraction from course titles and headlines, and selection of five tags per course."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.keywords import join_terms
from coursegauge.functions.numbers import round_for_ranking
from coursegauge.functions.text import (
    all_letter_words,
    lower,
    split_lowered,
    concat_title_and_headline,
)
from coursegauge.operators.balance import join_skewed
from coursegauge.operators.keyed import union_by_name, top_per_key
from coursegauge.operators.term_table import TermTable
from coursegauge.operators.tfidf import compute_keyword_tfidf
from coursegauge.operators.tokens import (
    KEYWORD_TAGS,
    NOUN_TAGS,
    Morphology,
    without_stop_words,
)
from coursegauge.sources.schemas import TAG_COLUMNS
from coursegauge.sources.storage import stage


def extract_english_keywords(courses: DataFrame, stop_words: TermTable) -> DataFrame:
    """Replace title and headline with their lower-cased ``keywords``, dropping rows that have none."""
    tokenised = courses.withColumn(
        "keywords", split_lowered(concat_title_and_headline("title", "headline"))
    )
    filtered = without_stop_words(
        tokenised.drop("title", "headline"), "keywords", stop_words
    )
    return filtered.withColumn(
        "keywords", F.expr("explode(filter(array(keywords), found -> size(found) > 0))")
    )


def extract_korean_keywords(courses: DataFrame, morphology: Morphology) -> DataFrame:
    """Replace title and headline with ``keywords``: each field's nouns, followed by its alphabetic words."""
    tagged = morphology.with_morphemes(courses, "title", "title_nouns", KEYWORD_TAGS)
    tagged = morphology.with_morphemes(
        tagged, "headline", "headline_nouns", KEYWORD_TAGS
    )
    keywords = F.concat(
        "title_nouns",
        all_letter_words("title"),
        "headline_nouns",
        all_letter_words("headline"),
    )
    return tagged.withColumn("keywords", keywords).drop(
        "title", "headline", "title_nouns", "headline_nouns"
    )


def extract_noun_stems(keyword_lists: DataFrame, morphology: Morphology) -> DataFrame:
    """Replace ``keywords`` with their noun stems, so that inflected forms map to the same term."""
    with_text = keyword_lists.withColumn("_text", join_terms("keywords", " ")).drop(
        "keywords"
    )
    return morphology.with_morphemes(with_text, "_text", "keywords", NOUN_TAGS).drop(
        "_text"
    )


def pivot_tag_slots(tag_col: str, first_rank: int = 1) -> list[Column]:
    """Return aggregate expressions that pivot ranked rows into ``topword1`` to ``topword5``, padded with nulls."""
    return [
        F.expr(f"min({tag_col}) FILTER (WHERE rank = {rank}) AS {name}")
        for rank, name in enumerate(TAG_COLUMNS, first_rank)
    ]


def choose_tags(
    keyword_lists: DataFrame, dictionary: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Select five tags per document: dictionary terms in text order, then other keywords by TF-IDF score.

    ``keyword_lists`` has the input schema of :func:`compute_keyword_tfidf`, and ``dictionary`` has a ``term`` column.
    """
    scored = compute_keyword_tfidf(keyword_lists, keys).filter(F.col("pos").isNotNull())
    preferred_terms = (
        dictionary.select("term").distinct().withColumn("preferred", F.lit(True))
    )
    flagged = join_skewed(scored, preferred_terms, "term", "left")
    sort_score = F.when(F.col("preferred").isNull(), round_for_ranking("score"))
    order_by = [F.col("term").isNull(), sort_score.desc_nulls_first(), "seq", "pos"]
    return (
        top_per_key(flagged, keys, order_by, len(TAG_COLUMNS))
        .groupBy(*keys)
        .agg(*pivot_tag_slots("term"))
    )


def unpivot_course_tags(tags: DataFrame) -> DataFrame:
    """Unpivot the tag columns into distinct ``(course_id, tag)`` pairs, dropping null and empty tags."""
    exploded = tags.select(
        F.col("id").alias("course_id"), F.explode(F.array(*TAG_COLUMNS)).alias("tag")
    )
    return exploded.filter(F.col("tag") != "").distinct()


def agreement(
    computed: DataFrame, edited: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compare computed tags with editor tags, returning course counts, precision and recall per lower-cased tag.

    Only courses with a row in ``computed`` and at least one tag in ``edited`` are evaluated.
    """
    predicted, expected = (
        unpivot_course_tags(tags).withColumn("tag", lower("tag"))
        for tags in (computed, edited)
    )
    eval_ids = stage(
        computed.select(F.col("id").alias("course_id")).intersect(
            expected.select("course_id").distinct()
        )
    )
    all_tags = union_by_name(
        predicted.withColumn("computed", F.lit(True)),
        expected.withColumn("edited", F.lit(True)),
    )
    by_course_tag = join_skewed(all_tags, eval_ids, "course_id").groupBy(
        "course_id", "tag"
    )
    counts = (
        by_course_tag.agg(
            F.max("computed").alias("computed"), F.max("edited").alias("edited")
        )
        .groupBy("tag")
        .agg(
            F.expr("count_if(computed) AS computed_courses"),
            F.expr("count_if(edited) AS editor_courses"),
            F.expr("count_if(computed AND edited) AS agreed_courses"),
        )
    )
    dictionary_tags = dictionary.select(
        lower("term").alias("tag"), F.lit(True).alias("listed")
    ).distinct()
    return counts.join(dictionary_tags, "tag", "left").select(
        *counts.columns,
        F.try_divide("agreed_courses", "computed_courses").alias("precision"),
        F.try_divide("agreed_courses", "editor_courses").alias("recall"),
        F.col("listed").isNotNull().alias("in_dictionary"),
    )
