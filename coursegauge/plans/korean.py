"""Jobs that learn Korean morphology from the service's own corpus and use it to analyse reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegauge.operators import aspects
from coursegauge.operators.balance import repartition_small_scan
from coursegauge.operators.lattice import UNLISTED_TAG
from coursegauge.operators.segmentation import CostModel, Segmenter, learn_costs
from coursegauge.operators.stems import count_runs, discover_stems
from coursegauge.plans.course_data import CourseData
from coursegauge.plans.scorecards import Layout
from coursegauge.sources.folders import InputReader, Outputs, Source
from coursegauge.sources.storage import leaves_no_stages

_COST_TABLES = ("morpheme_costs", "connection_costs")


@leaves_no_stages
def discover_korean_stems(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_occurrences: int = 2,
) -> DataFrame:
    """Learn a Korean stem list from academy reviews and market course titles and headlines.

    The output ``word_lists`` table holds the stems, tagged as nouns, along with the input's other lists, so any
    Korean job can use the output folder as its first input. An existing stem list is used only for evaluation:
    ``listed`` flags the stems it contains, and the report gives the recall against it.
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    course_texts = data.table("market_courses", "title", "headline").select(
        F.concat_ws(" ", "title", "headline")
    )
    corpus = repartition_small_scan(data.table("academy_reviews", "comment")).union(
        course_texts
    )
    stems, endings = discover_stems(count_runs(corpus, "comment"), min_occurrences)
    reference_stems = data.word_list("morpheme").withColumn("listed", F.lit(True))
    discovered_stems = writer.parquet(
        stems.join(reference_stems, "term", "left").fillna(False, "listed"),
        "korean_stems",
    )
    writer.parquet(endings, "korean_endings")

    other_lists = data.table("word_lists").filter("list_name != 'morpheme'")
    writer.parquet(
        other_lists.union(
            discovered_stems.select("term", F.lit("morpheme"), F.lit(UNLISTED_TAG))
        ),
        "word_lists",
    )
    reference_count, (stem_count, match_count) = (
        reference_stems.count(),
        discovered_stems.selectExpr("count(*)", "count_if(listed)").first(),
    )
    writer.report(
        stems=stem_count,
        listed_stems=reference_count,
        listed_found=match_count,
        share_found=match_count / reference_count if reference_count else None,
    )
    return discovered_stems


@leaves_no_stages
def segment_korean_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Segment each academy review into morphemes: stems, compound components, endings and particles.

    The cost model is trained on the reviews and the stem list and then saved, unless ``model`` points to the output
    of a previous run. Writes ``review_morphemes`` for use by :func:`scorecard_from_morphemes`.
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    reviews = repartition_small_scan(
        data.table("academy_reviews", "seq", "lecture_id", "comment")
    )
    if model is None:
        learned_costs = learn_costs(
            reviews, "comment", data.word_list("morpheme", "pos")
        )
        cost_model = CostModel(*map(writer.parquet, learned_costs, _COST_TABLES))
    else:
        cost_model = CostModel(*map(InputReader(spark, model).table, _COST_TABLES))
    segmented = Segmenter(cost_model).with_analysis(reviews, "comment").drop("comment")
    return writer.parquet(segmented, "review_morphemes").drop("lecture_id")


def scorecard_from_morphemes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rate academy courses from fully segmented reviews, so lexicon terms inside compounds also match.

    Reads ``review_morphemes`` from the input, or segments the reviews first if that table is missing.
    """
    data = CourseData(spark, source)
    writer = Outputs(spark, output)
    table_args = ("review_morphemes", "lecture_id", "content_morphemes")
    try:
        segmented = data.table(*table_args)
    except FileNotFoundError:
        segment_korean_reviews(spark, source, writer.folder)
        segmented = InputReader(spark, writer.folder).table(*table_args)
    scored = aspects.score_reviews(
        segmented,
        aspects.build_weight_table(data.lexicon("ko", "weight")),
        "content_morphemes",
    )
    return writer.csv(
        Layout.academy(data.academy_catalog("star_rate")).rate(scored), "scorecard"
    )
