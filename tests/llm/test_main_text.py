"""Test article extraction on synthetic pages with various layouts and on the provided pages."""

import html
import random
import re
from collections import defaultdict
from xml.etree import ElementTree

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from coursegauge.llm.html_paths import parse_page
from coursegauge.llm.main_text import extract_main_text, extract_page_text, score_paths
from tests.comparison import collect_dicts
from tests.llm.corpora import (
    create_df,
    table,
    conflicting_columns_preserved,
    add_conflicting_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was cut off. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Volunteers filled sandbags, cooked soup and rowed the post across. By Friday, the water had gone again."
COMMENT_TEXT = (
    "I was there too, and it was much worse, believe me. Why does nobody report that? Shame, shame. "
    * 6
)
MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">News, sport and weather</a></ul>'
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
HTML_FRAGMENTS = '<p> </p> <div> </div> <a <li> <td> <!-- <script> <article> <main> > " = & x.'.split()

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside><p>{COMMENT_TEXT}</aside><footer>All rights reserved.</footer>",
    "class names": f'<div class="has-sidebar"><div id="topNav">{MENU_HTML}</div><div class="cookie-notice">{COMMENT_TEXT}</div>'
    f'<div class="post">{ARTICLE_HTML}</div><div class="comments"><p>{COMMENT_TEXT}</p></div></div>',
    "no hints": f'<div class="a">{MENU_HTML}</div><div class="b">{ARTICLE_HTML}</div><div class="c"><p>Buy now!</p></div>'
    "<div>Made with care</div>",
    "numbered classes": f'<div class="c1"><p>We use cookies.</div><div class="c2">{ARTICLE_HTML}</div><div class="c3"><p>Bye',
    "one path for all": f"<div><p>Welcome!</div><div>{ARTICLE_HTML}</div><div><p>{FIRST_PARAGRAPH}</div><div><p>Imprint</div>",
    "summary under the title": f'<div class="a"><h1>Flood</h1><p>{FIRST_PARAGRAPH}</div><div class="b"><p>{SECOND_PARAGRAPH}</div>',
    "title above the body": f'<div class="a"><h1>Flood</h1><div class="b"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div><p>Imprint',
    "tables": f'<table><tr><td class="l">{MENU_HTML}<td class="m">{ARTICLE_HTML}<tr><td>Last change today</table>',
    "one form": f"<form><label>Search the site.</label><input><article>{ARTICLE_HTML}</article></form>",
    "furniture inside": f"<article><header><h1>Flood</h1></header><p>{FIRST_PARAGRAPH}<span class=ad>Buy!</span></p>"
    f'<div class="advert">{COMMENT_TEXT}</div><p hidden>Secret.</p><p>{SECOND_PARAGRAPH}<button>Like</button>{MENU_HTML}'
    f'<section id="comments"><article><p>{COMMENT_TEXT}</article></section><footer>Filed under news.</footer></article>',
    "longer text beside the article": f"<article>{ARTICLE_HTML}</article><div><p>{COMMENT_TEXT}</p></div>",
    "article open to comments": f'<article class="post comments-open">{ARTICLE_HTML}</article><div>Made with care</div>',
    "article on social policy": f'<article class="topic-social-policy">{ARTICLE_HTML}</article><div class="ad">{COMMENT_TEXT}',
    "wrapper named after its sidebar": f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article>'
    f'<div class="sidebar">{COMMENT_TEXT}</div></div>',
    "article in a widget": f'<div class="widget">{ARTICLE_HTML}</div><div class="comment-list">{COMMENT_TEXT}</div><p>Imprint',
    "second-level title": f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div><h2>1 comment</h2><p>{COMMENT_TEXT * 5}</div>",
    "site name above the title": f'<div id="header"><h1>Site</h1></div><div class="a">{ARTICLE_HTML.replace("h1", "h2")}</div>'
    f'<div class="b">{f"<div><p>{COMMENT_TEXT}</div>" * 9}</div>',
    "upper case and cut off": f"<NAV>{MENU_HTML}</NAV><ARTICLE><H1>Flood<P>{FIRST_PARAGRAPH}<P>{SECOND_PARAGRAPH}<a href='/mo",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{}</style><script>a="</p><p>x, y."</script></head>'
    assert (
        extract_page_text(f"{head}<body><!-- <p>old, old.</p> -->{LAYOUTS[layout]}")
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "name", ["ad", "comments", "sidebar", "cookie-notice", "related"]
)
def test_boilerplate_class_or_id_alone_does_not_remove_text(name):
    assert (
        extract_page_text(
            f'<div class="{name}"><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>'
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert (
        extract_page_text(
            f'<article id="{name}">{ARTICLE_HTML}</article><p>Made with care.'
        )
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


def test_keeps_sections_and_code_regardless_of_class_or_id_and_ignores_ads_beside_empty_article():
    page = (
        f'<article>{ARTICLE_HTML}<section id="related-work"><p>Earlier.</section><div id="side-effects">Mud.</div>'
        '<div class="section-header"><h2>Code</h2></div><p class="inline-ad">Buy!</p>'
        '<pre>x=1<span class="hljs-comment">#one</span><span class="token comment">#two</span></pre></article>'
    )
    assert (
        extract_page_text(page)
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Earlier. Mud. Code x=1#one#two"
    )
    chapter = f"<div><h2>Part</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div>"
    assert extract_page_text(chapter * 2) == " ".join(
        [f"Part {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"] * 2
    )
    assert (
        extract_page_text(f'<div class="ad">{COMMENT_TEXT}</div><article></article>')
        == ""
    )


def test_path_scores_match_element_tree_reference():
    rng = random.Random(5)

    def generate_element(depth: int) -> str:
        if not depth or rng.random() < 0.3:
            fragments = rng.choices(
                ["one, ", "two. ", "<b>three</b> ", '<a href="/">link</a> '], k=5
            )
            return f"<p>{''.join(fragments)}</p>"
        tag = rng.choice(["div", "section"])
        inner_html = "".join(generate_element(depth - 1) for _ in range(3))
        return f'<{tag} class="{rng.choice("xy")}">{inner_html}</{tag}>'

    def iter_leaves(node: ElementTree.Element, parent_path: tuple = ()):
        path = (*parent_path, (node.tag, node.get("class")))
        yield from (
            [(path, node)]
            if node.tag == "p"
            else (leaf for child in node for leaf in iter_leaves(child, path))
        )

    for page in (generate_element(4) for _ in range(40)):
        nodes_by_path, expected = defaultdict(list), []
        for path, node in iter_leaves(ElementTree.fromstring(page)):
            nodes_by_path[path].append(node)
        for nodes in nodes_by_path.values():
            text = "".join("".join(node.itertext()).strip() for node in nodes)
            non_link_length = len(text) - 4 * text.count("link")
            punctuation_count = len(re.findall("[.,]", text))
            score = (
                non_link_length**2
                / len(nodes)
                * (1 + punctuation_count)
                * (1 + punctuation_count / len(nodes))
            ) ** 0.25
            expected += [score] * (non_link_length >= 0.2 * len(text))
        assert list(score_paths(parse_page(page).blocks).values()) == pytest.approx(
            expected
        )


def test_keeps_short_blocks_near_paragraphs_and_decodes_entities():
    page = (
        f"<div><p>{FIRST_PARAGRAPH}</p><h2>Q&amp;A</h2><ul><li>one<li>t<b>w</b>o</ul><table><tr><td>1<td>&#x32;</table>"
        '<div class="code"><pre>a  &lt;\n b</pre></div>'
        '<p title="a>b">x<br>y&nbsp;&eacute; 1 < 2 <a href="/">z</a></div>'
    )
    assert (
        extract_page_text(page)
        == f"{FIRST_PARAGRAPH} Q&A one two 1 2 a < b x y é 1 < 2 z"
    )


@settings(max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_cases(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{MENU_HTML}</nav><footer>{FIRST_PARAGRAPH}</footer>", ""),
        ("no markup 😀", "no markup 😀"),
        ("no markup 😀", "no markup 😀"),
        (
            "<div class=a>Left, tied.</div><div class=b>Also, tied.</div>",
            "Left, tied. Also, tied.",
        ),
        ("<div>" * 20_000 + "Deep.", "Deep."),
        (f"<p>{FIRST_PARAGRAPH}" * 20_000, " ".join([FIRST_PARAGRAPH] * 20_000)),
    ]
    pages_df = create_df(
        spark, [(*case, 7) for case in cases], "html string, expected string, text int"
    )
    rows = collect_dicts(extract_main_text(add_conflicting_columns(pages_df)))
    assert conflicting_columns_preserved(rows) and len(rows) == len(cases)
    assert all(
        (row["text"], row["n_chars"]) == (row["expected"], len(row["expected"]))
        for row in rows
    )
