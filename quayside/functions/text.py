"""SQL expressions for cleaning and matching strings."""

import string

from quayside.functions.sql import literal


def full_match_pattern(pattern: str) -> str:
    """Anchor `pattern` at both ends and return it as a SQL string literal."""
    return literal(rf"\A(?:{pattern})\z")


def matches(text: str, pattern: str) -> str:
    """Test whether `text` fully matches the regular expression."""
    return f"({text} RLIKE {full_match_pattern(pattern)})"


def trim_to_null(text: str) -> str:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return f"nullif(trim({text}), '')"


def is_ascii(text: str) -> str:
    """Test whether `text` contains only ASCII characters."""
    return matches(text, r"\p{ASCII}*+")


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only. Unlike `lower`, this never maps a non-ASCII letter to an ASCII one."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def last_segment(path: str) -> str:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return f"substring_index({path}, '/', -1)"


def parent_path(path: str, keep_slash: bool) -> str:
    """Return the text before the last slash, including the slash if `keep_slash` is set."""
    return f"left({path}, length({path}) - length({last_segment(path)}) - {int(not keep_slash)})"


def percent_decode(text: str) -> str:
    """Decode percent escapes as UTF-8, replacing invalid bytes with U+FFFD.

    `url_decode` expects form data: it turns plus signs into spaces, fails on an unescaped percent
    sign and collapses a three-byte surrogate into one replacement character. The input is rewritten
    first to avoid all three behaviors.
    """
    escaped = f"regexp_replace({text}, '%(?![0-9A-Fa-f]{{2}})', '%25')"
    escaped = f"regexp_replace({escaped}, '(?i)%ED(?=%[AB])', '%FF')"
    return f"url_decode(replace({escaped}, '+', '%2B'))"
