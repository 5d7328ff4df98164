"""Parse, clean and serialize keyword and skill lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import (
    ColumnOrName,
    column,
    let,
    find_all_matches,
)
from coursegauge.functions.numbers import MISSING
from coursegauge.functions.text import HANGUL, UNICODE_SPACE, lower, null_if, strip

# Characters treated as noise in tags: digits, '&', '-', parentheses and the Arabic Unicode block.
_KEYWORD_NOISE = r"[0-9&\-()\u0600-\u06FF]"

_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_LIST_LITERAL = rf"(?s)\A\[ *+(?:{_QUOTED}(?: *+, *+{_QUOTED})*+)? *+\]\z"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_CODE_POINT = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_ESCAPES = {r"\\": "\\", r"\'": "'", r"\"": '"', r"\n": "\n", r"\r": "\r", r"\t": "\t"}


def join_terms(terms: ColumnOrName, separator: str = ", ") -> Column:
    """Join an array into a delimited string; a null or empty array returns an empty string."""
    return F.concat_ws(separator, terms)


def split_terms(text: ColumnOrName) -> Column:
    """Split a comma-separated string into an array of trimmed, non-empty terms."""
    return F.array_remove(F.transform(F.split(text, ","), lambda term: strip(term)), "")


def list_form(text: ColumnOrName) -> Column:
    """Classify the format of a keyword list as 'missing', 'joined', 'literal' or 'broken'."""
    text = column(text)
    return (
        F.when(text.isNull(), "missing")
        .when(~text.startswith("["), "joined")
        .when(text.rlike(_LIST_LITERAL), "literal")
        .otherwise("broken")
    )


def parse_list_literal(text: ColumnOrName) -> Column:
    """Parse a list literal such as ``['a', "it's"]`` into an array of unescaped strings.

    Expects text that :func:`list_form` classifies as 'literal'. Unknown escape sequences are left unchanged.
    """

    def unquote(quoted: Column) -> Column:
        body = F.substring(quoted, 2, F.length(quoted) - 2)
        tokens = find_all_matches(
            body, rf"(?s)[^\\]++|{_SURROGATE_PAIR}|{_CODE_POINT}|\\."
        )
        return F.when(
            quoted.contains("\\"), F.concat_ws("", F.transform(tokens, _unescape))
        ).otherwise(body)

    return F.transform(find_all_matches(text, f"(?s){_QUOTED}"), unquote)


def _unescape(piece: Column) -> Column:
    escape_map = F.create_map(
        *[F.lit(text) for pair in _ESCAPES.items() for text in pair]
    )
    digits = F.regexp_replace(piece, r"\\.", "")
    # An unpaired surrogate cannot be encoded as UTF-8, so substitute the replacement character.
    code_point = F.regexp_replace(
        F.lpad(digits, 8, "0"), "(?i)0000d[89a-f]..", "0000FFFD"
    )
    return (
        F.when(piece.rlike(_SURROGATE_PAIR), F.decode(F.unhex(digits), "UTF-16BE"))
        .when(
            piece.rlike(_CODE_POINT),
            F.decode(F.unhex(F.concat(F.lit("0000FEFF"), code_point)), "UTF-32"),
        )
        .otherwise(F.coalesce(F.try_element_at(escape_map, piece), piece))
    )


def format_list_literal(terms: ColumnOrName) -> Column:
    """Serialize an array of strings as a list literal readable by :func:`parse_list_literal`."""
    quote = F.lit("'")
    quoted = F.transform(
        terms,
        lambda term: F.concat(quote, F.regexp_replace(term, r"['\\]", r"\\$0"), quote),
    )
    return F.concat(F.lit("["), join_terms(quoted), F.lit("]"))


def clean_keywords(terms: ColumnOrName) -> Column:
    """Remove noise characters, trim, drop empty terms and deduplicate, keeping the first occurrence."""
    cleaned = F.transform(
        terms, lambda term: strip(F.regexp_replace(term, _KEYWORD_NOISE, ""))
    )
    return F.array_distinct(F.array_remove(cleaned, ""))


def index_terms(keyword: ColumnOrName) -> Column:
    """Tokenize a keyword for TF-IDF into lowercase tokens of two or more word characters."""
    return F.transform(
        find_all_matches(keyword, r"[\p{L}\p{N}_]{2,}"), lambda token: lower(token)
    )


def clean_skills(text: ColumnOrName) -> Column:
    """Keep only Hangul syllables, ASCII letters and digits, commas, periods and whitespace."""
    return F.regexp_replace(text, f"[^{HANGUL}A-Za-z0-9,.{UNICODE_SPACE}]", "")


def skill_words(text: ColumnOrName) -> Column:
    """Tokenize the cleaned skills into lowercase words, excluding purely numeric tokens."""
    tokens = find_all_matches(lower(clean_skills(text)), f"[{HANGUL}a-z0-9]+")
    return F.filter(tokens, lambda token: token.rlike("[^0-9]"))


def skill_set(text: ColumnOrName) -> Column:
    """Return a course's distinct lowercase skills sorted by code point, or null if there are none."""
    skills = F.sort_array(F.array_distinct(split_terms(lower(null_if(text, MISSING)))))
    return let(skills, lambda arr: F.when(F.size(arr) > 0, arr))
