"""Extract card links and embedded JSON from saved catalog pages."""

from html import entities, unescape

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursegauge.functions.expressions import (
    ColumnOrName,
    build_hash_buckets,
    let,
    find_all_matches,
    empty_string_array,
)
from coursegauge.functions.text import words

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_VALUE})*+>"
_NAME_END = r"(?=[\s/>])"

# Match all alternatives in a single pass so that markup inside comments, scripts, attribute values
# or a truncated final tag is not parsed as an element.
_MARKUP = "(?is)" + "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        rf"(<script{_NAME_END}{_TAG_REST}.*?)(?:</script{_NAME_END}|\z)",
        rf"<style{_NAME_END}{_TAG_REST}.*?(?:</style{_NAME_END}|\z)",
        rf"(<(?:a|/a|article){_NAME_END}{_TAG_REST})",
        rf"</?[a-z](?:{_TAG_REST}|.*)",
    ]
)
_SCRIPT_GROUP, _LINK_OR_ARTICLE_GROUP = 1, 2

# Named character references, plus the numeric references that HTML maps to Windows-1252 or treats as invalid.
_REFERENCES, _REFERENCE_BUCKETS = build_hash_buckets(
    {f"&{name}": text for name, text in entities.html5.items()}
    | {str(number): unescape(f"&#{number};") for number in (0, *range(0x80, 0xA0))}
)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return the decoded value of a start tag's attribute, or null if the attribute is absent."""
    name_pattern = rf"{name}(?=[\s/>=])"
    other_attrs_pattern = (
        rf"(?:[\s/]*+(?!{name_pattern})[^\s/>=]++(?:\s*+=\s*+{_VALUE})?+)*+"
    )
    value_pattern = r"""(?:\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+))?"""
    raw_value = F.get(
        find_all_matches(
            tag,
            rf"(?i)\A<[^\s/>]++{other_attrs_pattern}[\s/]*+{name_pattern}{value_pattern}",
            1,
        ),
        0,
    )
    return let(
        raw_value,
        lambda text: F.when(text.contains("&"), _decode_entities(text)).otherwise(text),
    )


def _decode_entities(text: Column) -> Column:
    """Decode character references using the HTML5 rules for attribute values.

    A named reference without a semicolon is left as is when followed by '=', a letter or a digit.
    """

    def decode_token(token: Column, code_point: Column) -> Column:
        key = F.coalesce(code_point.cast("string"), token)
        buckets = F.from_json(F.lit(_REFERENCES), "array<map<string, string>>")
        lookup_value = F.try_element_at(
            buckets[(F.crc32(key) % _REFERENCE_BUCKETS).cast("int")], key
        )
        valid_code_point = F.when(
            (code_point > 0x10FFFF) | code_point.between(0xD800, 0xDFFF), 0xFFFD
        ).otherwise(code_point)
        decoded_char = F.decode(
            F.unhex(
                F.concat(F.lit("0000FEFF"), F.lpad(F.hex(valid_code_point), 8, "0"))
            ),
            "UTF-32",
        )
        return F.coalesce(lookup_value, decoded_char, token)

    def parse_code_point(token: Column) -> Column:
        # Eight significant digits already exceed the Unicode range, so any further digits can be ignored.
        digits = F.regexp_extract(token, r"\A&#[xX]?0*(\p{XDigit}{1,8})", 1)
        return (
            F.when(token.rlike(r"\A&#[xX]"), F.conv(digits, 16, 10))
            .otherwise(digits)
            .try_cast("bigint")
        )

    tokens = find_all_matches(
        text, r"[^&]++|&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}*+[;=]?"
    )
    return F.concat_ws(
        "", F.zip_with(tokens, F.transform(tokens, parse_code_point), decode_token)
    )


def extract_card_links(html: ColumnOrName, card_class: str) -> Column:
    """Return the ``href`` of the nearest enclosing link, or null, for each ``article`` with class ``card_class``."""

    def make_state(link_stack: Column, card_links: Column) -> Column:
        return F.struct(link_stack.alias("links"), card_links.alias("cards"))

    def update_state(acc: Column, tag: Column) -> Column:
        link_stack = acc["links"]
        card_links = acc["cards"]
        is_card = F.array_contains(words(_extract_attribute(tag, "class")), card_class)
        return (
            F.when(
                tag.startswith("</"),
                make_state(F.slice(link_stack, 2, F.size(link_stack)), card_links),
            )
            .when(
                tag.rlike(rf"\A<[aA]{_NAME_END}"),
                make_state(
                    F.concat(F.array(_extract_attribute(tag, "href")), link_stack),
                    card_links,
                ),
            )
            .when(
                is_card,
                make_state(
                    link_stack, F.concat(card_links, F.array(F.get(link_stack, 0)))
                ),
            )
            .otherwise(acc)
        )

    tags = F.array_remove(find_all_matches(html, _MARKUP, _LINK_OR_ARTICLE_GROUP), "")
    return F.aggregate(
        tags, make_state(empty_string_array(), empty_string_array()), update_state
    )["cards"]


def extract_script_text(
    html: ColumnOrName, script_id: str, script_type: str = "application/json"
) -> Column:
    """Return the content of the first ``script`` element with the given id and type, or null."""
    scripts = F.filter(
        F.array_remove(find_all_matches(html, _MARKUP, _SCRIPT_GROUP), ""),
        lambda script: (_extract_attribute(script, "id") == script_id)
        & (_extract_attribute(script, "type") == script_type),
    )
    return F.regexp_extract(F.get(scripts, 0), rf"(?s)\A<{_TAG_REST}(.*+)", 1)
