"""Edge-case rows for the jobs' input tables.

All data is synthetic, including the deliberately malformed response bodies and keyword lists.
"""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LARGE_ID = 2**62
NEW_YEAR = datetime(2023, 1, 1, tzinfo=UTC)
NEW_YEARS_EVE = datetime(2022, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "null",
    '"',
    '""',
    ",",
    "\\",
    'ends in a backslash\\"',
    "#starts like a comment",
    "line\nbreak",
    "line\r\nbreak",
    "lone\rreturn",
    "  outer\tspace  ",
    "not not NOT clear, clear Superb superb missing step by step",
    "실습실에서 실습은 PDF랑 pdf 못해요 누락",
    "\u1109\u1175\u11af\u1109\u1173\u11b8 Cafe\u0301 🙂 a\u00a0b ${spark.app.name} it's",
    "clear " * 5000 + "broken",
]

_MARKET_FIELDS = [
    (LARGE_ID, 0.5, NEW_YEAR),
    (LARGE_ID, 10.0, NEW_YEARS_EVE),
    (None, 3.5, None),
]
_REVIEW = {
    "userId": 7,
    "userName": "",
    "star": 4,
    "createdAt": "2024-02-30T10:00:00Z",
    "body": "",
    "comments": [{}],
}
_VALID_PAGE_BODY = json.dumps(
    {
        "data": {
            "totalPage": 12,
            "items": [_REVIEW, None, {}, {**_REVIEW, "body": "수월해요\r\n"}],
        }
    }
)
_PAGE_BODIES = [
    _VALID_PAGE_BODY,
    _VALID_PAGE_BODY[:-1],
    _VALID_PAGE_BODY + "}",
    _VALID_PAGE_BODY + " trailing",
    _VALID_PAGE_BODY + "," + _VALID_PAGE_BODY,
    _VALID_PAGE_BODY.replace('"', "'"),
    f"[{_VALID_PAGE_BODY}]",
    '{"data": {"items": {}}}',
    '{"data": {"items": "none"}}',
    '{"data": []}',
    "null",
    "",
    None,
]
_DETAIL_BODIES = [
    '{"image_480x270": 5}',
    '{"image_480x270": {"url": "x"}}',
    '{"image_480x270": ""}',
    '{"preview": {"image_480x270": "nested"}}',
    '{"image_480x270": "cut"',
    '{"image_480x270": "https:\\/\\/img.example\\/\\u00e9"}',
]
_KEYWORD_LISTS = [
    "[]",
    "[ ]",
    "['a',]",
    "['a' 'b']",
    "['a', 3]",
    "['cut",
    " ['joined, after all']",
    r"""['it\'s',"say \"hi\"" , 'a\\n', '\x41é\U0001f642', 'keep\d', '\ufeffmark', '']""",
    ", ,\u3000a\u00a0,a,(1)",
    "",
]
_COURSE_TEXTS = [
    ("The And", "of  the", "English"),
    ("the", "and ", "English"),
    ("", "", "English"),
    ("2024", "(3)", "English"),
    (" Leading  space\tQ", "tips, brindle.js x_y é", "English"),
    ("Twin guitar harmony", "same words", "English"),
    ("Twin guitar harmony", "same words", "English"),
    ("강의", None, "English"),
    ("것 저는 누리별에서 Quillet", "우리\u3000강의를 V++", "English"),
    ("1강!", "", None),
]
_NUMERIC_STRINGS = [
    "9223372036854775807",
    "9223372036854775808",
    "-0",
    "47.000",
    "12.5",
    "1e3",
    "+4",
    ".5",
    "\t7\n",
    "NaN",
    "٣",
]


def _make_response_rows(bodies: list, **request_fields) -> list[dict]:
    return [
        {"fetched_at": NEW_YEARS_EVE, "status": 200, "body": body, **request_fields}
        for body in bodies
    ]


EDGE_CASE_ROWS = {
    "market_reviews": [
        {
            "review_id": LARGE_ID + i,
            "course_id": course_id,
            "rate": rate,
            "created_at": created_at,
            "comment": text,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
        for course_id, rate, created_at in [_MARKET_FIELDS[i % 3]] * 2
    ],
    "market_courses": [
        {"id": course_id, "title": title, "headline": headline, "language": language}
        for i, (title, headline, language) in enumerate(_COURSE_TEXTS)
        for course_id in (LARGE_ID + i, -1)
    ],
    "academy_reviews": [
        {"lecture_id": course_id, "comment": text}
        for text in EDGE_CASE_TEXTS
        for course_id in (LARGE_ID, LARGE_ID, None)
    ],
    "academy_courses": [
        {
            "lecture_id": LARGE_ID + i // 2,
            "slug": "N/A",
            "skills": "V++, v ,V++,,A/B,\u3000",
            "review_count": value,
        }
        | {"student_count": value, "star_rate": value}
        for i, value in enumerate(_NUMERIC_STRINGS)
    ],
    "enrolments": [
        {
            "user_id": LARGE_ID + user_offset,
            "platform": platform,
            "name": name,
            "lecture_id": course_id,
        }
        for user_offset, platform, name, course_id in [
            (0, "market", "unpaired", None),
            (0, "Market", "capitalised", LARGE_ID),
            (0, "market", None, LARGE_ID + 1),
            (0, "market", "renamed", LARGE_ID),
            (1, "market", "", LARGE_ID),
            (1, "market", "", LARGE_ID),
        ]
    ],
    "editor_tags": [
        {
            "id": LARGE_ID,
            "topword1": "",
            "topword2": "q" if i % 2 else "Q",
            "topword4": "🙂",
            "topword5": "ｚ",
            "keywords": text,
        }
        for i, text in enumerate(_KEYWORD_LISTS * 2)
    ]
    + [{"id": LARGE_ID + 1}],
    "listing_pages": _make_response_rows(_PAGE_BODIES, kind="search", page=1)
    + _make_response_rows(
        ['{"unit": {"items": [{"id": -1, "instructional_level": " "}, {}]}}'],
        kind="discovery",
        page=1,
    )
    + [
        row
        for category in ("01", "a/b=c %", "")
        for row in _make_response_rows(
            ['{"unit": {"items": [{"id": 1}]}}'],
            kind="discovery",
            category=category,
            page=1,
        )
    ],
    "review_pages": _make_response_rows(_PAGE_BODIES, lecture_id=LARGE_ID, page=1)
    + _make_response_rows(
        ['{"data": {"totalPage": -3, "items": []}}'], lecture_id=LARGE_ID + 1, page=1
    ),
    "detail_responses": _make_response_rows(_DETAIL_BODIES, course_id=LARGE_ID)
    + _make_response_rows(_DETAIL_BODIES[:-1], course_id=-1),
    "word_vectors": [{"word": f"copy{i}", "vector": [0.5] * 10} for i in range(9)],
    "aspect_lexicon": [
        {
            "term": term,
            "language": "en",
            "aspect": "level",
            "polarity": "neg",
            "weight": 0.25,
        }
        for term in ("it's", "\\", "${spark.app.name}", "copy3")
    ],
    "word_lists": [{"term": "수월해", "list_name": "morpheme", "pos": None}],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables and append the edge-case rows, continuing any ``seq`` or ``fetch_id`` sequence."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        first_column = table.column_names[0]
        if first_column in ("seq", "fetch_id"):
            rows = [
                {first_column: seq, **row}
                for seq, row in enumerate(
                    rows, max(table[first_column].to_pylist()) + 1
                )
            ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
