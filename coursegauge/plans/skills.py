"""Jobs that analyze the skills taught in academy courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.functions.keywords import skill_words
from coursegauge.operators import skills
from coursegauge.operators.keyed import count_per_key, top_by_count
from coursegauge.operators.ordering import with_rank
from coursegauge.operators.word_cloud import MIN_PHRASE_SCORE, compute_cloud_terms
from coursegauge.plans.course_data import CourseData
from coursegauge.sources.folders import Outputs, Source
from coursegauge.sources.storage import leaves_no_stages


def skill_word_frequencies(
    spark: SparkSession, source: Source, count: int = 200
) -> DataFrame:
    """Return the most frequent skill words in the academy catalog, used for its word cloud."""
    data = CourseData(spark, source)
    words = data.table("academy_courses", "skills").select(
        F.explode(skill_words("skills")).alias("term")
    )
    counts = count_per_key(words, "term", "frequency").join(
        data.word_list("stop"), "term", "left_anti"
    )
    return top_by_count(
        counts.withColumnRenamed("term", "word"), "word", "frequency", count
    )


@leaves_no_stages
def skill_cloud_phrases(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    count: int = 200,
    min_score: float = MIN_PHRASE_SCORE,
) -> DataFrame:
    """Rank academy skill terms for the word cloud, normalizing plurals and including bigram collocations.

    Return all terms, and write the top ``count`` with their frequencies for the word cloud.
    """
    data = CourseData(spark, source)
    outputs = Outputs(spark, output)
    courses = data.table("academy_courses", "skills")
    terms = compute_cloud_terms(
        courses, skill_words("skills"), data.word_list("stop"), min_score
    )
    ranked_terms = with_rank(terms, [F.desc("frequency"), "term"]).withColumn(
        "rank", F.col("rank").cast("int")
    )
    stored_terms = outputs.parquet(ranked_terms, "skill_terms")
    outputs.csv(
        stored_terms.orderBy("rank").limit(count).select("term", "frequency"),
        "word_cloud",
    )
    return stored_terms


def skill_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of skills taught in the same course."""
    skill_sets = skills.count_skill_sets(
        CourseData(spark, source).academy_catalog("skills")
    )
    total_courses = skill_sets.select(F.sum("courses")).scalar()
    lift = (
        F.col("courses_both").cast("double")
        * total_courses
        / (F.col("courses_a").cast("double") * F.col("courses_b"))
    )
    return skills.count_skill_pairs(skill_sets).withColumn("lift", lift)


def skill_groups(
    spark: SparkSession, source: Source, min_courses: int = 2, min_overlap: float = 0.1
) -> DataFrame:
    """Group skills into connected components of the skill co-occurrence graph."""
    skill_sets = skills.count_skill_sets(
        CourseData(spark, source).academy_catalog("skills")
    )
    return skills.cluster_skills(skill_sets, min_courses, min_overlap)
