"""Parse an HTML page into text blocks, each annotated with its tag path.

Real pages contain unclosed tags, duplicate end tags and truncated markup, so this lenient, single-pass
parser tracks only the nesting needed to build paths and never raises on malformed input.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Text structure elements, page layout elements, and void elements.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_ELEMENTS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th figure figcaption address "
    "details summary hgroup".split()
)
_LAYOUT_ELEMENTS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BREAK_ELEMENTS = TEXT_ELEMENTS | _LAYOUT_ELEMENTS | {"br", "hr"}
_IMPLIED_ELEMENTS = frozenset({"html", "head", "body"})

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and ARIA roles that explicitly mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Words in class names and ids that suggest boilerplate, and generic words that are ignored when matching.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer foot footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_GENERIC_NAME_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container form inline inner item items left legal "
    "links list main outer page panel post posts reader right section site slot stories text thread tools top "
    "unit user wrap wrapper".split()
)


class BoilerplateMatch(IntEnum):
    """How a name matches the boilerplate keywords: not at all, partially ("related-work") or fully ("comment-list")."""

    NEUTRAL, MIXED, FURNITURE = range(3)


@dataclass(eq=False)
class Path:
    """A group of elements that share the same sequence of tags and class names from the root.

    ``elements`` is their count, and ``furniture`` is the tag or role that marks them as boilerplate, if any.
    ``worst_naming`` is the strongest boilerplate match among their own names and those of their ancestors.
    """

    parent: "Path | None"
    tag: str
    furniture: str = ""
    in_article: bool = False
    naming: BoilerplateMatch = BoilerplateMatch.NEUTRAL
    worst_naming: BoilerplateMatch = BoilerplateMatch.NEUTRAL
    elements: int = 0
    children: dict[tuple, "Path"] = field(default_factory=dict)


@dataclass(frozen=True)
class TextBlock:
    """Unescaped, whitespace-normalized text between two block boundaries, with its link character count."""

    path: Path
    text: str
    linked: int


class ParsedPage(NamedTuple):
    """A page's paths (parents first), its ordered blocks, and the block range of each element containing a heading."""

    paths: list[Path]
    blocks: list[TextBlock]
    headed: list[slice]


def parse_page(page: str) -> ParsedPage:
    """Parse a page, skipping the text of scripts, styles, hidden elements and explicitly marked boilerplate."""
    parser, position = _PageParser(), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > position:
            parser.add_text(page[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(page[position:])
    return parser.finish()


def naming(name: str, in_article: bool = False) -> BoilerplateMatch:
    """Match a class name, id or heading against the boilerplate keywords.

    "header" is ignored inside an article, because articles and their sections have their own headers.
    """
    words = {word.lower() for word in _NAME_PART.findall(name)} - _GENERIC_NAME_WORDS
    if in_article:
        words -= {"header"}
    if words.isdisjoint(_BOILERPLATE_WORDS):
        return BoilerplateMatch.NEUTRAL
    return (
        BoilerplateMatch.FURNITURE
        if words <= _BOILERPLATE_WORDS
        else BoilerplateMatch.MIXED
    )


class _PathSegment(NamedTuple):
    """The key that distinguishes an element's path from those of its siblings."""

    kind: str
    names: tuple[str, ...]
    furniture: str
    naming: BoilerplateMatch


def _build_path_segment(tag: str, attributes: str, in_article: bool) -> _PathSegment:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "").split()
    element_id = "" if tag in HEADINGS else attrs.get("id", "")
    role = attrs.get("role", "").lower()
    flags = (_BOILERPLATE_TAGS & {tag}) | (_BOILERPLATE_ROLES & {role})
    if in_article:
        flags -= {"header"}
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        flags |= {"hidden"}
    kind = role if role in ("main", "article") else tag
    names = (*classes, *_NAME_PART.findall(element_id))
    return _PathSegment(
        kind,
        names,
        min(flags, default=""),
        max(naming(name, in_article) for name in (element_id, *classes)),
    )


class _PageParser:
    """Track the stack of open elements and the text buffered since the last block boundary."""

    def __init__(self):
        self.paths = [Path(None, "body", elements=1)]
        self.blocks: list[TextBlock] = []
        self._stack = [("body", self.paths[0], 0)]
        self._headed: list[slice] = []
        self._last_heading = -1
        self._open = Counter()
        self._pieces: list[str] = []
        self._home = self.paths[0]
        self._in_link, self._linked = False, 0

    def add_text(self, raw_text: str) -> None:
        path = self._stack[-1][1]
        if not path.furniture:
            text = html.unescape(raw_text)
            if self._pieces and path is not self._home:
                self.end_block()
            self._home = path
            self._pieces.append(text)
            self._linked += len(text.strip()) * self._in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).replace("\ufeff", "").split()):
            if self._home.tag in HEADINGS:
                self._last_heading = len(self.blocks)
            self.blocks.append(
                TextBlock(self._home, text, min(self._linked, len(text)))
            )
            # Reset so that an unclosed link does not mark the rest of the page as link text.
            self._in_link = False
        self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        is_break = tag in _BREAK_ELEMENTS
        if is_break:
            self.end_block()
        if (
            tag in _VOID_ELEMENTS
            or tag in _IMPLIED_ELEMENTS
            or (not is_break and attributes.endswith(("'/", '"/')))
        ):
            return
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        while is_break and self._ends(self._stack[-1][1].tag, tag):
            self._pop()
        path = parent = self._stack[-1][1]
        if not parent.furniture or tag in ("main", "article"):
            segment = _build_path_segment(tag, attributes, parent.in_article)
            # Inside a code block, a span with class "comment" is syntax highlighting, not boilerplate.
            has_boilerplate_name = (
                segment.naming == BoilerplateMatch.FURNITURE
                and not (self._open["pre"] or self._open["code"])
            )
            if is_break or segment.furniture or has_boilerplate_name:
                path = parent.children.get(segment) or self._new_path(parent, segment)
                path.elements += 1
        self._stack.append((tag, path, len(self.blocks)))
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BREAK_ELEMENTS:
            self.end_block()
        while self._open[tag] and self._pop() != tag:
            pass

    def finish(self) -> ParsedPage:
        self.end_block()
        while len(self._stack) > 1:
            self._pop()
        return ParsedPage(self.paths, self.blocks, self._headed)

    @staticmethod
    def _ends(open_tag: str, tag: str) -> bool:
        return (
            open_tag == "p"
            or (open_tag in HEADINGS and tag in TEXT_ELEMENTS)
            or open_tag in _IMPLICITLY_CLOSES.get(tag, ())
        )

    def _new_path(self, parent: Path, segment: _PathSegment) -> Path:
        # Some sites wrap the whole page in a form, so the main content must not inherit its boilerplate flag.
        resets_flag = segment.kind == "main" or (
            segment.kind == "article" and parent.furniture == "form"
        )
        boilerplate_flag = (
            "" if resets_flag else parent.furniture
        ) or segment.furniture
        in_article = parent.in_article or segment.kind == "article"
        path = Path(
            parent,
            segment.kind,
            boilerplate_flag,
            in_article,
            segment.naming,
            max(segment.naming, parent.worst_naming),
        )
        parent.children[segment] = path
        self.paths.append(path)
        return path

    def _pop(self) -> str:
        tag, _, start = self._stack.pop()
        if (
            start <= self._last_heading
            and slice(start, len(self.blocks)) not in self._headed[-1:]
        ):
            self._headed.append(slice(start, len(self.blocks)))
        self._open[tag] -= 1
        self._in_link &= tag != "a"
        return tag
