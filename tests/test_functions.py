"""Tests for the column functions, using worked examples and edge cases."""

import json
from collections import Counter
from datetime import UTC, date, datetime
from itertools import product

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coursegauge.functions import keywords, numbers, ratings, text, times
from coursegauge.functions.expressions import sql_literal
from coursegauge.functions.payloads import get_json_string, parse_json
from coursegauge.operators.term_table import TermTable
from tests.awkward_rows import EDGE_CASE_TEXTS
from tests.comparison import apply_column_function, assert_column_mapping


def test_lower_follows_unicode_rules_regardless_of_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        assert_column_mapping(
            spark,
            text.lower,
            {
                "IDÉE": "idée",
                "ΟΔΟΣ": "οδος",
                "ＯＫ": "ｏｋ",
                "ASCII": "ascii",
                None: None,
            },
        )
    finally:
        locale.setDefault(original_locale)
    assert (
        spark.range(1).select(text.lower(F.lit("É"))).schema[0].dataType == StringType()
    )


def test_normalize_comment(spark):
    cases = {
        "좋은 강의 Café OK!": "좋은 강의 café ok",
        " a_b\t②\u00a0🙂\r\n": " a_b\t②\r\n",
        "e\u0301!": "e",
        "?!": "",
        None: None,
    }
    assert_column_mapping(spark, text.normalize_comment, cases)
    assert_column_mapping(
        spark,
        lambda value: text.normalize_comment(value, ascii_only=True),
        {"좋은 Café 5!": " caf 5"},
    )


def test_tokenization(spark):
    assert_column_mapping(
        spark,
        text.split_spaces,
        {" A,  b\tc ": ["", "A,", "", "b\tc", ""], "": [""], None: []},
    )
    cases = {
        " A,  b\tc \n": ["", "a,", "", "b", "c"],
        " ": [],
        "a\u00a0b": ["a\u00a0b"],
        None: [],
    }
    assert_column_mapping(spark, text.split_lowered, cases)
    assert_column_mapping(
        spark,
        text.all_letter_words,
        {"강의를\u3000Café v++ 3d ok": ["강의를", "Café", "ok"], None: []},
    )
    cases = {
        " a\tb\u00a0c\r\n d ": ["a", "b\u00a0c", "d"],
        "a  b": ["a", "b"],
        "": [],
        None: None,
    }
    assert_column_mapping(spark, text.words, cases)
    assert_column_mapping(
        spark, text.word_count, {" a\tb\u00a0c\n": 2, " ": 0, "": 0, None: None}
    )
    cases = {
        "Don't 3D Café": ["don", "t", "d", "café"],
        "It's A-1": ["it", "s", "a"],
        "": [],
    }
    assert_column_mapping(spark, text.letter_runs, cases)
    assert_column_mapping(spark, text.strip_commas, {"a,b，c,": "ab，c", None: None})


@given(st.lists(st.lists(st.sampled_from(["a", "b", "가", ""])), min_size=10))
def test_token_counts_match_python_counter(spark, token_lists):
    term_counts = apply_column_function(
        spark, text.token_counts, token_lists, "array<string>"
    )
    for tokens, entries in zip(token_lists, term_counts, strict=True):
        assert [(entry["term"], entry["tf"]) for entry in entries] == sorted(
            Counter(tokens).items()
        )


def test_keyword_cleaning(spark):
    raw_terms = [
        "python3",
        "(python)",
        "2024",
        "e-learning",
        "c++",
        "\u00a0R&D\n",
        "شرح",
        "Python",
    ]
    assert apply_column_function(
        spark, keywords.clean_keywords, [raw_terms], "array<string>"
    ) == [("python", "elearning", "c++", "RD", "Python")]
    assert_column_mapping(
        spark,
        keywords.index_terms,
        {"Node.JS": ["node", "js"], "q": [], "tips,": ["tips"], "x_1": ["x_1"]},
    )


def test_skill_normalization(spark):
    assert_column_mapping(
        spark,
        keywords.clean_skills,
        {"C++, C#, Node.js, 파이썬!": "C, C, Node.js, 파이썬"},
    )
    assert_column_mapping(
        spark,
        keywords.skill_words,
        {"A/B, 2024, 3D, Node.js": ["ab", "3d", "node", "js"]},
    )
    assert_column_mapping(
        spark,
        keywords.skill_set,
        {"V++, v ,v++,,": ["v", "v++"], "N/A": None, " , ": None, None: None},
    )


@given(st.lists(st.lists(st.text()), min_size=20))
def test_list_literals_round_trip_from_python_repr_and_formatter(spark, term_lists):
    term_lists = [
        *term_lists,
        [value for value in EDGE_CASE_TEXTS if value is not None],
        ["\ufeff", "\U000e0067", "'\""],
    ]
    expected = [tuple(terms) for terms in term_lists]
    assert set(
        apply_column_function(spark, keywords.list_form, map(repr, term_lists))
    ) == {"literal"}
    assert (
        apply_column_function(spark, keywords.parse_list_literal, map(repr, term_lists))
        == expected
    )
    assert (
        apply_column_function(
            spark, keywords.parse_list_literal, map(ascii, term_lists)
        )
        == expected
    )
    formatted = apply_column_function(
        spark, keywords.format_list_literal, term_lists, "array<string>"
    )
    assert (
        apply_column_function(spark, keywords.parse_list_literal, formatted) == expected
    )


def test_parse_list_literal_tolerates_surrogates_and_invalid_escapes(spark):
    cases = {
        r"['\ud83d\ude42', '\ud83d', '\U00110000', '\xZZ', '\b']": [
            "🙂",
            "\ufffd",
            r"\U00110000",
            r"\xZZ",
            r"\b",
        ]
    }
    assert_column_mapping(spark, keywords.parse_list_literal, cases)


def test_scraped_number_parsing(spark):
    integer_cases = {
        " 47.0\t": 47,
        "-3": -3,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "12.5": None,
    }
    assert_column_mapping(spark, numbers.whole_number, integer_cases)
    assert_column_mapping(
        spark,
        numbers.decimal_number,
        {" 4.5 ": 4.5, "1,200": None, "1e3": None, "NaN": None, "4.": None},
    )
    assert_column_mapping(
        spark,
        numbers.is_missing,
        {None: True, " ": True, " N/A ": True, "n/a": False, "0": False},
    )


def test_timestamp_functions_use_utc(spark):
    cases = {
        "2024-01-31T09:30:00Z": datetime(2024, 1, 31, 9, 30),
        "2024-02-30T09:30:00Z": None,
        "2024-01-31": None,
    }
    assert_column_mapping(spark, times.parse_utc_time, cases)
    year_end = datetime(2022, 12, 31, 23, 59, 59, 999999, UTC)
    pre_epoch = datetime(1969, 12, 31, 0, 30, tzinfo=UTC)
    assert_column_mapping(
        spark,
        times.utc_date,
        {year_end: date(2022, 12, 31), pre_epoch: date(1969, 12, 31), None: None},
        "timestamp",
    )
    assert_column_mapping(
        spark,
        times.utc_hour,
        {year_end: datetime(2022, 12, 31, 23), pre_epoch: datetime(1969, 12, 31)},
        "timestamp",
    )


def test_rating_arithmetic(spark):
    assert_column_mapping(
        spark, ratings.clamp, {-7.0: 1.0, 3.25: 3.25, 13.0: 5.0, None: None}, "double"
    )
    cases = {4.0: 2.5, 0.0: 0, None: 0}
    assert_column_mapping(
        spark,
        lambda high: ratings.scaled_mean(F.lit(1.0), F.lit(0.0), high),
        cases,
        "double",
    )
    assert_column_mapping(
        spark,
        ratings.star_class,
        {0.0: None, 0.5: 0, 3.0: 2, 3.5: 3, 5.0: 4, 10.0: None},
        "double",
    )
    assert_column_mapping(
        spark,
        ratings.sentiment_label,
        {0: "negative", 2: "negative", 3: "positive", None: None},
        "int",
    )


def test_json_parsing_returns_null_for_malformed_input(spark):
    # The malformed bodies are synthetic test data.
    malformed_bodies = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": 1, "b": NaN}',
        "",
        None,
    ]
    cases = {
        ' {"a": 1, "extra": [{}]}\n': 1,
        '{"b": {}, "a": 2}': 2,
        '{"a": 1, "a": 3}': 3,
    } | dict.fromkeys(malformed_bodies)
    assert_column_mapping(
        spark, lambda body: parse_json(body, "struct<a: int, b: double>")["a"], cases
    )
    cases = {'{"a": "\\u00e9\\/"}': "é/", '{"a": 1}': None, '{"b": {"a": "x"}}': None}
    assert_column_mapping(spark, lambda body: get_json_string(body, "a"), cases)


def test_sql_literals_round_trip(spark):
    values = [*EDGE_CASE_TEXTS, "\u00a0", "\x00", "\\u0041"]
    row = spark.range(1).selectExpr(*map(sql_literal, values)).first()
    assert list(row) == values


def test_term_table_lookup_preserves_edge_case_terms_and_float_precision(spark):
    edge_case_terms = [*filter(None, EDGE_CASE_TEXTS), "\x00", ""]
    entries = {
        term: [0.1 + 0.2, 1e-300, float(-index)]
        for index, term in enumerate(edge_case_terms)
    }
    terms_df = spark.createDataFrame(
        list(entries.items()), "term string, value array<double>"
    )
    table = TermTable(terms_df, "odd")
    assert dict(terms_df.selectExpr("term", table.get("term")).collect()) == entries
    assert terms_df.selectExpr(
        table.get("concat(term, 'no term')")
    ).distinct().collect() == [(None,)]


def test_parse_json_rejects_invalid_bodies_regardless_of_suffix(spark):
    def parse_with_stdlib(body: str) -> int | None:
        try:
            return json.loads(body)["a"]
        except ValueError:
            return None

    # The malformed bodies are synthetic test data.
    fragments = [
        "]",
        "}",
        ",",
        " ",
        '"x":[1',
        "{}",
        '"complete":true',
        " junk",
        '{"a":2',
        "[",
    ]
    suffixes = [
        "".join(parts)
        for length in range(4)
        for parts in product(fragments, repeat=length)
    ]
    suffixes += ['],"complete":true} junk', '],"content":[{"a":2}', ',{}],"x":[1']
    bodies = [
        prefix + suffix
        for prefix in ('{"a":1}', '{"a":1', '{"a":1,"b":"text"}')
        for suffix in suffixes
    ]
    cases = {body: parse_with_stdlib(body) for body in bodies}
    assert_column_mapping(
        spark, lambda body: parse_json(body, "struct<a: int, b: double>")["a"], cases
    )
