"""Parse crawled HTTP responses into rows.

Every extractor takes a DataFrame of responses with ``fetch_id``, ``status`` and ``body``, and supports
streaming input unless it has to deduplicate refetches. It also accepts the output of :func:`parse_pages`,
so that several extractors can share one parse.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursegauge.functions.expressions import select_and_filter
from coursegauge.functions.html import extract_card_links, extract_script_text
from coursegauge.functions.payloads import parse_json
from coursegauge.functions.text import null_if
from coursegauge.functions.times import parse_utc_time
from coursegauge.operators.balance import explode_range
from coursegauge.operators.keyed import last_per_key, union_by_name

CARD_CLASS = "course-card"
DATA_SCRIPT_ID = "__NEXT_DATA__"

_COURSE_ENTRY_SCHEMA = """struct<
    course: struct<
        id: bigint, slug: string, thumbnailUrl: string, title: string, description: string,
        reviewCount: bigint, studentCount: bigint, likeCount: bigint, star: double,
        isExclusive: boolean, isNew: boolean, isUpdated: boolean, updatedAt: string, publishedAt: string,
        metadata: struct<
            level: string, skills: array<string>, parentCategories: array<string>, childCategories: array<string>>>,
    instructor: struct<id: bigint, name: string>,
    listPrice: struct<payPrice: double, regularPrice: double, discountRate: double, discountTitle: string>>"""
_SEARCH_BODY_SCHEMA = f"struct<data: struct<items: array<{_COURSE_ENTRY_SCHEMA}>>>"
_CATALOG_DATA_SCHEMA = f"""struct<props: struct<pageProps: struct<dehydratedState: struct<
    queries: array<struct<state: struct<data: {_SEARCH_BODY_SCHEMA}>>>>>>>"""
_DISCOVERY_BODY_SCHEMA = """struct<unit: struct<
    items: array<struct<id: bigint, image_125_H: string, instructional_level: string>>>>"""
_REVIEW_BODY_SCHEMA = """struct<data: struct<totalPage: int, items: array<struct<
    userId: bigint, userName: string, star: double, createdAt: string, body: string,
    comments: array<struct<userName: string>>>>>>"""

# Output column -> SQL expression over a course entry. Search and catalog pages share the entry schema.
_COURSE_FIELD_EXPRS = {
    "lecture_id": "entry.course.id",
    "course_id": "entry.course.id",
    "course_link": "get(links, pos - 1)",
    "slug": "entry.course.slug",
    "thumbnail_url": "entry.course.thumbnailUrl",
    "title": "entry.course.title",
    "description": "entry.course.description",
    "review_count": "entry.course.reviewCount",
    "student_count": "entry.course.studentCount",
    "like_count": "entry.course.likeCount",
    "star": "entry.course.star",
    "star_rating": "entry.course.star",
    "is_exclusive": "entry.course.isExclusive",
    "is_new": "entry.course.isNew",
    "is_updated": "entry.course.isUpdated",
    "updated_at": "entry.course.updatedAt",
    "published_at": "entry.course.publishedAt",
    "level": "entry.course.metadata.level",
    "skills": "concat_ws(', ', entry.course.metadata.skills)",
    "parent_categories": "concat_ws(', ', entry.course.metadata.parentCategories)",
    "child_categories": "concat_ws(', ', entry.course.metadata.childCategories)",
    "instructor_id": "entry.instructor.id",
    "instructor_name": "entry.instructor.name",
    "price": "entry.listPrice.payPrice",
    "pay_price": "entry.listPrice.payPrice",
    "regular_price": "entry.listPrice.regularPrice",
    "discount_rate": "entry.listPrice.discountRate",
    "discount_title": "entry.listPrice.discountTitle",
}
_SEARCH_COLUMNS = """lecture_id slug thumbnail_url title description review_count student_count like_count star
    is_exclusive is_new is_updated updated_at published_at instructor_id instructor_name level skills
    parent_categories child_categories price""".split()
_CATALOG_COLUMNS = """course_id course_link slug thumbnail_url title description review_count student_count
    like_count star_rating updated_at published_at level skills parent_categories child_categories instructor_id
    instructor_name pay_price regular_price discount_rate discount_title""".split()


def search_entries() -> Column:
    """Return the entries of a course search response, or null if it cannot be parsed."""
    return parse_json("body", _SEARCH_BODY_SCHEMA)["data"]["items"]


def catalog_entries() -> Column:
    """Return the entries embedded in a catalog page, or null. The page's first query contains only banners."""
    data = parse_json(extract_script_text("body", DATA_SCRIPT_ID), _CATALOG_DATA_SCHEMA)
    return F.get(data["props"]["pageProps"]["dehydratedState"]["queries"], 1)["state"][
        "data"
    ]["data"]["items"]


def discovery_entries() -> Column:
    """Return the entries of a category listing, or null if it cannot be parsed."""
    return parse_json("body", _DISCOVERY_BODY_SCHEMA)["unit"]["items"]


def review_entries() -> Column:
    """Return the entries of a review page, or null if it cannot be parsed."""
    return _parse_review_data()["items"]


def _parse_review_data() -> Column:
    return parse_json("body", _REVIEW_BODY_SCHEMA)["data"]


def parse_pages(pages: DataFrame, entries: Column) -> DataFrame:
    """Return the HTTP 200 responses with an ``entries`` column, keeping ``body`` only where parsing failed."""
    parsed = _filter_successful(pages).withColumn("entries", entries)
    return parsed.withColumn("body", F.when(F.col("entries").isNull(), F.col("body")))


def parse_catalog_pages(pages: DataFrame, card_class: str = CARD_CLASS) -> DataFrame:
    """Apply :func:`parse_pages` to HTML catalog pages and add their course card ``links``."""
    return parse_pages(
        pages.withColumn("links", extract_card_links("body", card_class)),
        catalog_entries(),
    )


def get_unparseable_pages(parsed: DataFrame) -> DataFrame:
    """Return the raw responses for which :func:`parse_pages` produced null ``entries``."""
    return parsed.filter(F.col("entries").isNull()).drop("entries", "links")


def _entries(pages: DataFrame, parser: Callable[[], Column]) -> Column:
    return F.col("entries") if "entries" in pages.columns else parser()


def _filter_successful(pages: DataFrame) -> DataFrame:
    return pages.filter(F.col("status") == 200)


def _explode_entries(pages: DataFrame, entries: Column, *keep_cols: str) -> DataFrame:
    return pages.select(
        *keep_cols, F.posexplode(entries).alias("pos", "entry")
    ).withColumn("pos", F.col("pos") + 1)


def _select_course_fields(entries: DataFrame, columns: list[str]) -> DataFrame:
    return entries.selectExpr(
        "fetch_id",
        "pos",
        *[f"{_COURSE_FIELD_EXPRS[name]} AS {name}" for name in columns],
    )


def unreadable_pages(pages: DataFrame, entries: Column) -> DataFrame:
    """Return the raw HTTP 200 responses whose entries cannot be parsed."""
    # A plain filter would be pushed down to the scan, limiting parsing to the scan's parallelism.
    return (
        _filter_successful(pages)
        .withColumn("_unreadable", select_and_filter(entries, F.isnull))
        .drop("_unreadable")
    )


def search_courses(pages: DataFrame) -> DataFrame:
    """Return one row per course on each search page, including refetches and duplicates."""
    return _select_course_fields(
        _explode_entries(
            _filter_successful(pages), _entries(pages, search_entries), "fetch_id"
        ),
        _SEARCH_COLUMNS,
    )


def catalog_courses(parsed: DataFrame) -> DataFrame:
    """Return one row per course from :func:`parse_catalog_pages`, with its card link matched by position."""
    return _select_course_fields(
        _explode_entries(parsed, F.col("entries"), "fetch_id", "links"),
        _CATALOG_COLUMNS,
    )


def extract_price_observations(parsed: DataFrame) -> DataFrame:
    """Extract each course's ``price`` and ``star`` from parsed search or catalog pages.

    Each row includes the fetch ID, fetch time and position. Courses without an ID are dropped.
    """
    entries = _explode_entries(parsed, F.col("entries"), "fetched_at", "fetch_id")
    field_exprs = {
        name: F.expr(_COURSE_FIELD_EXPRS[name])
        for name in ("lecture_id", "price", "star")
    }
    return entries.withColumns(field_exprs).drop("entry").dropna(subset="lecture_id")


def extract_course_cards(pages: DataFrame, card_class: str = CARD_CLASS) -> DataFrame:
    """Return ``(fetch_id, pos, href)`` for each course card on each HTML page."""
    cards = _explode_entries(
        _filter_successful(pages), extract_card_links("body", card_class), "fetch_id"
    )
    return cards.withColumnRenamed("entry", "href")


def extract_discovery_listings(pages: DataFrame) -> DataFrame:
    """Return one row per course on each category listing, converting empty strings to null."""
    return _explode_entries(
        _filter_successful(pages), discovery_entries(), "fetch_id", "category"
    ).select(
        "fetch_id",
        "pos",
        "category",
        "entry.id",
        null_if("entry.image_125_H", "").alias("image_url"),
        null_if("entry.instructional_level", "").alias("instructional_level"),
    )


def _explode_reviews(pages: DataFrame, entries: Column) -> DataFrame:
    return _explode_entries(pages, entries, "lecture_id", "page", "fetch_id").select(
        "lecture_id",
        "page",
        "pos",
        "fetch_id",
        F.expr("entry.userId AS user_id"),
        F.expr("entry.userName AS username"),
        F.expr("entry.star AS rating"),
        parse_utc_time("entry.createdAt").alias("created_at"),
        F.expr("entry.body AS comment"),
        F.expr("coalesce(size(entry.comments) > 0, FALSE) AS is_reply"),
    )


def extract_all_reviews(pages: DataFrame) -> DataFrame:
    """Return one row per review on every parseable page, including refetches."""
    return _explode_reviews(_filter_successful(pages), review_entries())


def _parse_review_pages(pages: DataFrame) -> DataFrame:
    data = select_and_filter(
        _parse_review_data(), lambda parsed: parsed["items"].isNotNull()
    )
    return _filter_successful(pages).select(
        "lecture_id", "page", "fetch_id", data.alias("data")
    )


def latest_reviews(pages: DataFrame) -> DataFrame:
    """Return one row per review from the latest parseable fetch of each page."""
    entries = select_and_filter(_entries(pages, review_entries), F.isnotnull)
    valid_pages = _filter_successful(pages).select(
        "lecture_id", "page", "fetch_id", entries.alias("entries")
    )
    return _explode_reviews(
        last_per_key(valid_pages, ["lecture_id", "page"], "fetch_id"), F.col("entries")
    )


def build_review_manifest(
    courses: DataFrame, pages: DataFrame, url_template: str
) -> DataFrame:
    """List every review page of every course, with its URL and a ``fetched`` flag.

    The page count comes from the latest parseable fetch of page 1; without one, only page 1 is listed.
    ``url_template`` has two ``%s`` placeholders, for the course ID and the page number.
    """
    valid_pages = _parse_review_pages(pages).select(
        "lecture_id", "page", "fetch_id", "data.totalPage"
    )
    fetched = valid_pages.groupBy("lecture_id", "page").agg(
        F.max_by("totalPage", "fetch_id").alias("total")
    )
    page_counts = (
        courses.select("lecture_id")
        .dropna()
        .distinct()
        .join(fetched.filter(F.col("page") == 1), "lecture_id", "left")
        .select("lecture_id", F.coalesce("total", F.lit(1)).alias("pages"))
    )
    expected = explode_range(page_counts, "pages", "page").select(
        "lecture_id", F.col("page").cast("int")
    )
    return expected.join(
        fetched.withColumn("fetched", F.lit(True)), ["lecture_id", "page"], "left"
    ).select(
        "lecture_id",
        "page",
        F.format_string(url_template, "lecture_id", "page").alias("url"),
        F.col("fetched").isNotNull().alias("fetched"),
    )


def build_listing_manifest(
    pages: DataFrame, totals: DataFrame, min_pages: int
) -> DataFrame:
    """List every page of each ``(kind, category)`` listing, with a ``fetched`` flag.

    A listing's page count is the greatest of its highest requested page, its latest ``page_count`` in ``totals``,
    and ``min_pages``. A page counts as fetched only if entries can be parsed from one of its responses.
    """
    parsers = {
        "search": search_entries,
        "catalog": catalog_entries,
        "discovery": discovery_entries,
    }
    is_parseable = F.coalesce(
        *[
            F.when(F.col("kind") == kind, parser().isNotNull())
            for kind, parser in parsers.items()
        ]
    )
    requests = pages.select(
        "kind",
        "category",
        "page",
        ((F.col("status") == 200) & is_parseable).alias("fetched"),
    )
    latest_totals = last_per_key(
        totals.dropna(subset="page_count"), ["kind", "category"], "report_id"
    )
    known_pages = union_by_name(
        requests, latest_totals.withColumnRenamed("page_count", "page")
    )
    listings = known_pages.groupBy("kind", "category").agg(
        F.greatest(F.max("page"), F.lit(min_pages)).alias("pages")
    )
    expected = explode_range(listings, "pages", "page").selectExpr(
        "kind", "category", "int(page) AS page", "FALSE AS fetched"
    )
    combined = union_by_name(expected, requests.filter(F.col("page") >= 1))
    return combined.groupBy("kind", "category", "page").agg(
        F.max("fetched").alias("fetched")
    )


def compute_hourly_health(responses: DataFrame) -> DataFrame:
    """Count successful, throttled and failed responses per ``source`` and ``hour_start``."""
    is_throttled = F.col("status").isin(429, 503)
    counts = responses.groupBy("source", "hour_start").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(is_throttled).alias("throttled"),
        F.max(F.when(is_throttled, F.col("retry_after"))).alias("max_retry_after"),
    )
    failed_count = F.expr("responses - ok - throttled AS failed")
    return counts.select(
        "source",
        "hour_start",
        "responses",
        "ok",
        "throttled",
        failed_count,
        "max_retry_after",
    )
