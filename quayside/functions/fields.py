"""Strict parsers for the text fields of source files.

Spark's casts accept spaces, exponents, plus signs and partial dates. In a positional file those
usually indicate misaligned fields, so each parser validates the format before casting.
"""

from collections.abc import Callable
from dataclasses import dataclass

from quayside.functions.text import matches

NUMBER = r"-?(?:[0-9]++(?:\.[0-9]++)?|\.[0-9]++)"
# The lookahead rejects numbers long enough to overflow a double to infinity.
FINITE_NUMBER = rf"(?!-?0*+[0-9]{{309}}){NUMBER}"
YEAR = r"(?!0000)[0-9]{4}"
_MINUTES_AND_SECONDS = r":[0-5][0-9]:[0-5][0-9]"
_NON_LEAP_MONTH_DAY = (
    r"(?!02-29|02-3|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
)
_FRACTION = r"(?:\.\d++)?"
_NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class FieldType:
    """A column type and its parser. `read` builds SQL that is null on bad input and never fails.

    `plain` is a fast-path regex for common values that are guaranteed to be valid or empty. It is
    only an optimization, so it need not match every valid value.
    """

    sql_type: str
    read: Callable[[str], str]
    plain: str = _NEVER_MATCH


def _checked_cast(sql_type: str, form: str, plain: str) -> FieldType:
    def parse(field: str) -> str:
        return f"IF({matches(field, form)}, try_cast({field} AS {sql_type}), NULL)"

    return FieldType(sql_type, parse, plain)


def digits(max_digits: int, sql_type: str = "bigint") -> FieldType:
    """Return an ID type: an optional minus and up to `max_digits` digits, counting leading zeros."""
    return _checked_cast(
        sql_type, rf"-?[0-9]{{1,{max_digits}}}", plain=rf"\d{{0,{max_digits}}}+"
    )


def integer(precision: int, sql_type: str = "int") -> FieldType:
    """Return an integer type with magnitude below 10 ** `precision`, ignoring leading zeros."""
    return _checked_cast(
        sql_type, rf"-?0*[0-9]{{1,{precision}}}", digits(precision).plain
    )


def decimal(precision: int, scale: int) -> FieldType:
    """Return a decimal type whose values must fit after rounding half away from zero to `scale`."""
    # The fast path reserves one integer digit so that rounding up cannot overflow.
    plain = (
        digits(precision - scale - 1).plain + _FRACTION
        if precision > scale
        else _NEVER_MATCH
    )
    return _checked_cast(f"decimal({precision},{scale})", NUMBER, plain)


def text(max_length: int | None = None) -> FieldType:
    """Return a non-empty string type. Values longer than `max_length` are rejected, not truncated."""

    def parse(field: str) -> str:
        length_check = (
            "" if max_length is None else f" AND length({field}) <= {max_length}"
        )
        return f"IF({field} <> ''{length_check}, {field}, NULL)"

    return FieldType("string", parse, rf"[\w ]{{0,{max_length or ''}}}+")


def _parse_twelve_hour_time(field: str) -> str:
    def extract_int(start: int, length: int = 2) -> str:
        return f"try_cast(substring({field}, {start}, {length}) AS INT)"

    pattern = (
        rf"[0-9]{{2}}/[0-9]{{2}}/{YEAR} (?:0[1-9]|1[0-2]){_MINUTES_AND_SECONDS} [AP]M"
    )
    hour = f"{extract_int(12)} % 12 + IF(endswith({field}, 'PM'), 12, 0)"
    parts = ", ".join(
        [
            extract_int(7, 4),
            extract_int(1),
            extract_int(4),
            hour,
            extract_int(15),
            extract_int(18),
        ]
    )
    return f"IF({matches(field, pattern)}, try_make_timestamp_ntz({parts}), NULL)"


TEXT = text()

DOUBLE = _checked_cast("double", FINITE_NUMBER, rf"-?\d{{1,18}}+{_FRACTION}")

# A number with an optional exponent, as exported by GIS tools, e.g. 7.8E-4.
SCIENTIFIC = _checked_cast(
    "double", rf"{NUMBER}(?:[eE][-+]?[0-9]{{1,2}})?", DOUBLE.plain
)

# YYYY-MM-DD hh:mm:ss
ISO_TIME = _checked_cast(
    "timestamp_ntz",
    form=rf"{YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}{_MINUTES_AND_SECONDS}",
    plain=rf"{YEAR}-{_NON_LEAP_MONTH_DAY} (?:[01][0-9]|2[0-3]){_MINUTES_AND_SECONDS}",
)

# MM/DD/YYYY hh:mm:ss AM
TWELVE_HOUR_TIME = FieldType("timestamp_ntz", _parse_twelve_hour_time)

# $12.50, without thousands separators
DOLLARS = FieldType(
    "decimal(9,2)", lambda field: decimal(9, 2).read(f"replace({field}, '$', '')")
)
