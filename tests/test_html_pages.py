"""Tests for card link and embedded JSON extraction, using Python's HTML parser as the reference."""

import json
from html.parser import HTMLParser

from coursegauge.functions.html import extract_card_links, extract_script_text
from coursegauge.plans import ingestion
from tests.comparison import (
    assert_column_mapping,
    fetch_sql_rows,
    collect_sorted_tuples,
)

COURSE_CARD_HTML = '<article class="course-card"></article>'


class ReferencePageParser(HTMLParser):
    def __init__(self, body: str):
        super().__init__()
        self.open_links = []
        self.cards = []
        self.scripts = []
        self.in_data_script = False
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        attrs = dict(attrs)
        if tag == "a":
            self.open_links.append(attrs.get("href"))
        elif tag == "article" and "course-card" in attrs.get("class", "").split():
            self.cards.append(self.open_links[-1] if self.open_links else None)
        self.in_data_script = (tag, attrs.get("id"), attrs.get("type")) == (
            "script",
            "__NEXT_DATA__",
            "application/json",
        )

    def handle_endtag(self, tag):
        self.in_data_script = False
        if tag == "a" and self.open_links:
            self.open_links.pop()

    def handle_data(self, data):
        if self.in_data_script:
            self.scripts.append(data)

    def entries(self) -> list[dict] | None:
        try:
            queries = json.loads(self.scripts[0])["props"]["pageProps"][
                "dehydratedState"
            ]["queries"]
            return queries[1]["state"]["data"]["data"]["items"]
        except (LookupError, ValueError):
            return None


def parse_catalog_pages(db) -> dict[int, ReferencePageParser]:
    rows = fetch_sql_rows(
        db,
        "SELECT fetch_id, body FROM listing_pages WHERE kind = 'catalog' AND status = 200",
    )
    return {row["fetch_id"]: ReferencePageParser(row["body"] or "") for row in rows}


def test_extract_card_links_handles_edge_case_markup(spark):
    # The pages, including the truncated ones, are synthetic test data.
    cases = {
        f'<a href="/x?a=1&amp;b=&#50;&copy=3&apos;">{COURSE_CARD_HTML}{COURSE_CARD_HTML}</a>{COURSE_CARD_HTML}': [
            "/x?a=1&b=2&copy=3'"
        ]
        * 2
        + [None],
        "<A title='a > b' data-href=no HREF = /bare/ ><div><ARTICLE CLASS=course-card>": [
            "/bare/"
        ],
        f'<a href="/outer"><a href="/like">♥</a >{COURSE_CARD_HTML}</a>': ["/outer"],
        f'<a href="/outer"><a title="href=\'no\'">{COURSE_CARD_HTML}': [None],
        f'</a><a href=""><abbr></abbr><aside>{COURSE_CARD_HTML}': [""],
        '<article class="tile\ncourse-card wide"><article class="course-card-banner"><article id="course-card">': [
            None
        ],
        f"<!-- {COURSE_CARD_HTML} --><script>show('{COURSE_CARD_HTML}')</script><img alt='{COURSE_CARD_HTML}'><!-- {COURSE_CARD_HTML}": [],
        f'<a href="/cut">{COURSE_CARD_HTML}<article class="course-card"': ["/cut"],
        f'<p title="{"x" * 200_000}">{"<b>" * 20_000}{COURSE_CARD_HTML}': [None],
        "": [],
    }
    assert_column_mapping(
        spark, lambda body: extract_card_links(body, "course-card"), cases
    )


def test_extract_card_links_decodes_entities_using_html_attribute_rules(spark):
    cases = {
        "&sol;c&quest;a&equals;1&AMP;b&#38c": "/c?a=1&b&c",
        "&copy=3&copyright&copy-&notit;&amp;amp;&": "&copy=3&copyright©-&notit;&amp;&",
        "&#x1F600;&#X41&#128;&#0;&#xD800;&#99999999999;&#;&NotEqualTilde;": "😀A€\ufffd\ufffd\ufffd&#;≂̸",
    }
    pages = {
        f'<a href="{encoded}">{COURSE_CARD_HTML}': [decoded]
        for encoded, decoded in cases.items()
    }
    assert_column_mapping(
        spark, lambda body: extract_card_links(body, "course-card"), pages
    )


def test_extract_script_text_returns_first_script_matching_id_and_type(spark):
    cases = {
        '<script id="d">1</script><SCRIPT type=\'application/json\' defer ID=d>"<a>"</SCRIPT>': '"<a>"',
        '<!-- <script id="d" type="application/json">1</script> --><script id="d" type="application/json">2': "2",
        '<script id="d" type="application/json"></script><script id="d" type="application/json">2</script>': "",
        '<script data-id="d" type="application/json">1</script>': None,
    }
    assert_column_mapping(spark, lambda body: extract_script_text(body, "d"), cases)


def test_course_card_links_match_reference_parser(spark, small, small_db):
    expected = [
        (fetch_id, pos, href)
        for fetch_id, page in parse_catalog_pages(small_db).items()
        for pos, href in enumerate(page.cards, 1)
    ]
    assert collect_sorted_tuples(ingestion.course_card_links(spark, small)) == sorted(
        expected
    )


def test_ingest_catalog_html_matches_reference_parser(spark, small, small_db, tmp_path):
    pages = parse_catalog_pages(small_db)
    expected = []
    for fetch_id, page in pages.items():
        for pos, entry in enumerate(page.entries() or [], 1):
            course, instructor, price = (
                entry.get(name) or {} for name in ("course", "instructor", "listPrice")
            )
            metadata = course.get("metadata") or {}
            scalar_fields = "slug thumbnailUrl title description reviewCount studentCount likeCount star updatedAt publishedAt"
            array_fields = "skills parentCategories childCategories"
            expected.append(
                (
                    *(
                        fetch_id,
                        pos,
                        course.get("id"),
                        dict(enumerate(page.cards, 1)).get(pos),
                    ),
                    *map(course.get, scalar_fields.split()),
                    metadata.get("level"),
                    *(
                        ", ".join(metadata.get(name) or [])
                        for name in array_fields.split()
                    ),
                    *map(instructor.get, ("id", "name")),
                    *map(
                        price.get,
                        ("payPrice", "regularPrice", "discountRate", "discountTitle"),
                    ),
                )
            )
    assert collect_sorted_tuples(
        ingestion.ingest_catalog_html(spark, small, tmp_path)
    ) == sorted(expected)
    unparseable_df = spark.read.parquet(
        str(tmp_path / "unreadable_pages.parquet")
    ).select("fetch_id")
    assert collect_sorted_tuples(unparseable_df) == sorted(
        (fetch_id,) for fetch_id, page in pages.items() if page.entries() is None
    )
