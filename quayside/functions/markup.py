"""Link extraction from possibly malformed HTML, in one pass per page and entirely in the JVM."""

import html
import html.entities
import json
import re

from quayside.functions.sql import literal

_ATTRIBUTE_SEPARATOR = r"[\s/]*+"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"
_NAME_END = r"(?=[\s/>])"

# Match each markup construct in full, so anchors inside comments, scripts or other tags are skipped.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            rf"a{_NAME_END}({_ATTRIBUTES})>",
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"(script|style){_NAME_END}{_ATTRIBUTES}.*?(?:</\2{_NAME_END}|\z)",
            rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}",
            r"[!?/][^>]*+",
        ]
    )
)
_QUOTED = r"""(?s)\A(["'])(.*)\1\z"""

# Tokenize a value into numeric character references, named entities and literal text.
_DECIMAL_ESCAPE = r"&#([0-9]++);?"
_HEX_ESCAPE = r"&#[xX](\p{XDigit}++);?"
_ESCAPE_OR_TEXT = rf"{_DECIMAL_ESCAPE}|{_HEX_ESCAPE}|&\p{{Alnum}}*+[;=]?|[^&]++"

# Named entities, plus the numeric references that HTML remaps instead of treating as code points.
_HTML_ENTITIES = {
    **{f"&{name}": character for name, character in html.entities.html5.items()},
    **{
        f"&#{number}": html.unescape(f"&#{number};") for number in (0, *range(128, 160))
    },
}


def extract_anchors(page: str) -> str:
    """Extract the non-empty attribute string of each `a` start tag, in document order."""
    return f"array_remove(regexp_extract_all({page}, {literal(_MARKUP)}, 1), '')"


def extract_attribute(attributes: str, name: str) -> str:
    """Extract the unquoted value of the first `name` attribute, or an empty string if absent."""
    name_pattern = rf"{re.escape(name)}(?![^\s/=])"
    pattern = rf"(?i)\A(?:{_ATTRIBUTE_SEPARATOR}(?!{name_pattern}){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}{name_pattern}\s*+=\s*+({_VALUE})"
    value = f"regexp_extract({attributes}, {literal(pattern)}, 1)"
    return f"regexp_replace({value}, {literal(_QUOTED)}, '$2')"


def unescape_attribute(value: str) -> str:
    """Decode character references such as `&amp;` in an attribute value.

    As in a browser, `&copy=1` in a query string is left unchanged, and an invalid numeric reference
    of any length becomes U+FFFD.
    """

    def extract_digits(pattern: str) -> str:
        # Truncation is safe: eight or more significant digits always exceed the maximum code point.
        raw_digits = f"nullif(regexp_extract(text, {literal(pattern)}, 1), '')"
        return f"'0' || left(trim(LEADING '0' FROM {raw_digits}), 8)"

    code_point = f"bigint(coalesce({extract_digits(_DECIMAL_ESCAPE)}, conv({extract_digits(_HEX_ESCAPE)}, 16, 10)))"
    tokens = f"regexp_extract_all({value}, {literal(_ESCAPE_OR_TEXT)}, 0)"
    parsed_tokens = (
        f"transform({tokens}, text -> struct(text AS text, {code_point} AS number))"
    )
    entity_map = (
        f"from_json({literal(json.dumps(_HTML_ENTITIES))}, 'map<string,string>')"
    )
    decoded_token = rf"""IF(NOT startswith(piece.text, '&'), piece.text, coalesce(
        try_element_at({entity_map}, coalesce('&#' || piece.number, piece.text)),
        IF(piece.number > {0x10FFFF} OR piece.number >= {0xD800} AND piece.number <= {0xDFFF},
            '�', decode(unhex(lpad(hex(piece.number), 8, '0')), 'UTF-32')),
        piece.text
    ))"""
    unescaped = f"array_join(transform({parsed_tokens}, piece -> {decoded_token}), '')"
    return f"IF(contains({value}, '&'), {unescaped}, {value})"
