"""Extract the main text of a web page using tag path ratios (Wu et al., 2013).

An article's paragraphs share a tag path, and that path has far more text and punctuation, both in total
and per block, than the paths of menus and teasers. These four features are fused into one score per path.
Smoothing propagates scores to related paths, so that headings, lists and tables are kept along with the
surrounding paragraphs. Paths that reach a given fraction of the best score are classified as content.

Class names and ids only weight a path's score and never filter it out, so an article with a misleading
name is still kept.
"""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursegauge.llm.corpus import pack_row, unpack_row, sanitize_text
from coursegauge.llm.html_paths import (
    HEADINGS,
    TEXT_ELEMENTS,
    TextBlock,
    BoilerplateMatch,
    ParsedPage,
    Path,
    naming,
    parse_page,
)
from coursegauge.llm.words import map_blocks

# Sentence punctuation of the Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = ".,;:!?،؟।。，、！？"

# Decay factors applied when a score propagates across the boundary of a layout element or an article.
_LAYOUT_EDGE_WEIGHT = 0.3
_ARTICLE_EDGE_WEIGHT = 0.1

_NAME_WEIGHTS = {
    BoilerplateMatch.NEUTRAL: 1,
    BoilerplateMatch.MIXED: 0.3,
    BoilerplateMatch.FURNITURE: 0.05,
}

_MAX_LINK_DENSITY = 0.8
_PARAGRAPH_CHARACTERS = 80


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, html_col: str = "html"
) -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``, without a shuffle.

    A path is content if its smoothed score is at least ``threshold`` times the page's best score; tied paths
    are all kept. Character references are decoded, whitespace is collapsed, and blocks are joined with a
    space in page order. Null HTML or a page without an article yields an empty string. Each page is parsed
    independently and in full, regardless of length or depth, so duplicate rows get identical results.
    Existing ``text`` and ``n_chars`` columns are overwritten.
    """

    def extract_block(block: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, threshold) for page in block.to_pylist()],
            block.type,
        )

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return map_blocks(extract_block, batch)

    extracted = pack_row(pages, text=extract_text_udf(sanitize_text(html_col)))
    return unpack_row(
        extracted, {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    )


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    headline_index = _find_headline(page)
    if headline_index is not None:
        _clear_boilerplate_flags(page.paths, page.blocks[headline_index].path)
    has_article = any(
        path.in_article and path.worst_naming < BoilerplateMatch.FURNITURE
        for path in page.paths
    )
    blocks = (
        page.blocks
        if has_article or headline_index is None
        else _select_article_blocks(page, headline_index, threshold)
    )
    scores = _weighted_path_scores(blocks)
    if has_article:
        non_article_weights = {
            BoilerplateMatch.NEUTRAL: _ARTICLE_EDGE_WEIGHT,
            BoilerplateMatch.MIXED: _ARTICLE_EDGE_WEIGHT,
            BoilerplateMatch.FURNITURE: 0,
        }
        scores = {
            path: score * (path.in_article or non_article_weights[path.worst_naming])
            for path, score in scores.items()
        }
    cutoff = threshold * max(scores.values(), default=0)
    smoothed = _smooth_scores(page.paths, scores)
    # Titles get a lower cutoff because they are often one container above the paragraphs.
    title_paths = {
        block.path
        for index, block in enumerate(page.blocks)
        if index == headline_index or block.path.tag == "h1"
    }
    content_paths = {
        path
        for path in scores
        if cutoff and smoothed[path] >= cutoff * (0.5 if path in title_paths else 1)
    }
    return " ".join(block.text for block in blocks if block.path in content_paths)


def score_paths(blocks: list[TextBlock]) -> dict[Path, float]:
    """Return the fused score of each path that has text, excluding link lists."""
    blocks_by_path = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.path].append(block)
    return {
        path: _fused_score(group)
        for path, group in blocks_by_path.items()
        if not _is_link_list(path, group)
    }


def _weighted_path_scores(blocks: list[TextBlock]) -> dict[Path, float]:
    return {
        path: score * _NAME_WEIGHTS[path.worst_naming]
        for path, score in score_paths(blocks).items()
    }


def _find_headline(page: ParsedPage) -> int | None:
    """Return the block index of the top-ranked heading, or None if there is no heading or a tie.

    Headings such as "3 comments" are excluded, and those inside elements with boilerplate names rank last.
    """
    ranks = {
        index: (block.path.worst_naming == BoilerplateMatch.FURNITURE, block.path.tag)
        for index, block in enumerate(page.blocks)
        if block.path.tag in HEADINGS
        and naming(block.text) < BoilerplateMatch.FURNITURE
    }
    top_rank = min(ranks.values(), default=None)
    first, *ties = [index for index, rank in ranks.items() if rank == top_rank] or [
        None
    ]
    return None if ties else first


def _clear_boilerplate_flags(paths: list[Path], headline_path: Path | None) -> None:
    """Mark the headline and its ancestors as neutral, even if they are named like a widget or sidebar wrapper."""
    while headline_path is not None:
        headline_path.naming, headline_path = (
            BoilerplateMatch.NEUTRAL,
            headline_path.parent,
        )
    for path in paths[1:]:
        path.worst_naming = max(path.naming, path.parent.worst_naming)


def _select_article_blocks(
    page: ParsedPage, headline_index: int, threshold: float
) -> list[TextBlock]:
    """Return the blocks of the smallest element containing the headline and body text, or all blocks if none does.

    This separates an article from comments that share its path or have more text. Multiple blocks count as body
    text if they score close to the page's best, or if they average paragraph length and outnumber the blocks
    per container of the best path outside the element. A single paragraph counts only if it clearly outscores
    the rest of the page, since it may be a summary under the headline.
    """
    blocks = page.blocks
    best_score = max(_weighted_path_scores(page.blocks).values())
    for span in (
        span for span in page.headed if span.start <= headline_index < span.stop
    ):
        outer_blocks = blocks[: span.start] + blocks[span.stop :]
        inner_scores = _weighted_path_scores(blocks[span])
        outer_scores = _weighted_path_scores(outer_blocks)
        if not outer_scores:
            break
        body_path, outer_path = max(inner_scores, key=inner_scores.get), max(
            outer_scores, key=outer_scores.get
        )
        lengths = [len(block.text) for block in blocks[span] if block.path is body_path]
        avg_outer_blocks = (
            sum(block.path is outer_path for block in outer_blocks)
            / (outer_path.parent or outer_path).elements
        )
        if len(lengths) == 1:
            is_body = inner_scores[body_path] >= outer_scores[outer_path] / threshold
        else:
            is_prose = sum(lengths) >= _PARAGRAPH_CHARACTERS * len(lengths)
            is_body = inner_scores[body_path] >= threshold * best_score or (
                is_prose and len(lengths) > avg_outer_blocks
            )
        if is_body and body_path.tag not in HEADINGS:
            return blocks[span]
    return blocks


def _fused_score(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of a path's non-link text length and punctuation count, in total and per block."""
    text = "".join(block.text for block in blocks)
    length = len(text) - sum(block.linked for block in blocks)
    punct_count = sum(map(text.count, _PUNCTUATION))
    return (
        length
        * (length / len(blocks))
        * (1 + punct_count)
        * (1 + punct_count / len(blocks))
    ) ** 0.25


def _is_link_list(path: Path, blocks: list[TextBlock]) -> bool:
    link_chars = sum(block.linked for block in blocks)
    total_chars = sum(len(block.text) for block in blocks)
    return path.tag not in HEADINGS and link_chars > _MAX_LINK_DENSITY * total_chars


def _smooth_scores(paths: list[Path], scores: dict[Path, float]) -> dict[Path, float]:
    """Assign each path the maximum score of any path, decayed by the edge weights between the two.

    Scores propagate bottom-up from text to its containers, then top-down to each container's descendants.
    A score decays when it leaves a container, or enters a top-level region of the page or an element with a
    boilerplate name.
    """
    smoothed = {path: scores.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        smoothed[path.parent] = max(
            smoothed[path.parent], smoothed[path] * _edge_weight(path)
        )
    for path in paths[1:]:
        should_decay = (
            path.parent.parent is None or path.naming == BoilerplateMatch.FURNITURE
        )
        smoothed[path] = max(
            smoothed[path],
            smoothed[path.parent] * (_edge_weight(path) if should_decay else 1),
        )
    return smoothed


def _edge_weight(path: Path) -> float:
    if path.naming == BoilerplateMatch.FURNITURE:
        return _NAME_WEIGHTS[path.naming]
    if path.tag in TEXT_ELEMENTS or path.parent.in_article:
        return 1
    if path.tag == "article":
        return _ARTICLE_EDGE_WEIGHT
    return (
        1
        if path.tag == "section" and path.parent.parent is not None
        else _LAYOUT_EDGE_WEIGHT
    )
