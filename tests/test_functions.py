"""Tests for row-level expressions. The malformed values and HTML pages are synthetic."""

import random
import re
from datetime import date, datetime
from urllib.parse import unquote

import pytest

from quayside.cabs import codes
from quayside.functions import dates, fields, geometry, sketches, text
from quayside.functions.sql import literal
from quayside.prescriptions.discovery import extract_download_links
from tests import brute_force
from tests.awkward import make_download_link
from tests.support import create_df, collect_sorted_rows


def evaluate_expression(spark, expression, values, sql_type="string"):
    """Return a dict mapping each input value of column `v` to the result of `expression`."""
    result = (
        create_df(spark, f"v {sql_type}", zip(values)).selectExpr(expression).collect()
    )
    return {value: row[0] for value, row in zip(values, result, strict=True)}


FIELD_CASES = {
    "decimal": (
        fields.decimal(4, 2),
        {
            "7": "7.00",
            ".5": "0.50",
            "-0.005": "-0.01",
            "99.994": "99.99",
            "0" * 50 + "1": "1.00",
        },
        ["7.", "+1", " 1", "1\n", "1e1", "1,0", "-", ".", "99.995", "١", "NaN"],
    ),
    "integer": (
        fields.integer(3),
        {"-999": "-999", "0000999": "999"},
        ["1000", "1.0", "--1"],
    ),
    "digits": (fields.digits(3), {"-007": "-7"}, ["0007"]),
    "double": (fields.DOUBLE, {"-.25": "-0.25"}, ["1d", "Infinity", "0x10", "9" * 400]),
    "text": (fields.text(2), {"é😀": "é😀", "  ": "  "}, ["abc"]),
    "dollars": (fields.DOLLARS, {"-$1.005": "-1.01", "7": "7.00"}, ["$", "$1,200.50"]),
    "iso time": (
        fields.ISO_TIME,
        {value: value for value in ("2016-03-13 02:30:00", "2016-02-29 23:59:59")},
        [
            "2015-02-29 00:00:00",
            "2016-01-01 24:00:00",
            "2016-01-01",
            "0000-01-01 00:00:00",
        ],
    ),
    "twelve-hour time": (
        fields.TWELVE_HOUR_TIME,
        {
            "01/02/2016 12:15:00 AM": "2016-01-02 00:15:00",
            "01/02/2016 12:15:00 PM": "2016-01-02 12:15:00",
            "03/13/2016 02:30:00 AM": "2016-03-13 02:30:00",
        },
        ["13/01/2016 01:00:00 AM", "01/02/2016 13:00:00 PM", "01/02/2016 01:00:60 AM"],
    ),
}


@pytest.mark.parametrize("name", FIELD_CASES)
def test_fields_are_parsed_strictly(spark, name):
    field_type, valid_cases, invalid_values = FIELD_CASES[name]
    expected = {**valid_cases, **dict.fromkeys([*invalid_values, "", None])}
    assert (
        evaluate_expression(spark, f"string({field_type.read('v')})", list(expected))
        == expected
    )
    assert not [
        value
        for value in invalid_values
        if re.fullmatch(field_type.plain, value, re.ASCII)
    ]


def test_iso_time_plain_pattern_matches_exactly_the_dates_of_a_non_leap_year():
    days = [f"2015-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    matched_days = [
        day for day in days if re.fullmatch(fields.ISO_TIME.plain, f"{day} 00:00:00")
    ]
    assert len({date.fromisoformat(day) for day in matched_days}) == 365


def test_literal_escapes_quotes_and_backslashes(spark):
    value = "it's a \\' \\n \"test\" 100%_"
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


def test_percent_decode_matches_standard_library(spark):
    values = [
        "a%20b+c",
        "%",
        "%2",
        "%zz%41",
        "%C3%A9é",
        "%FF%E2%82x",
        "%ed%a0%80",
        "%2525",
        "",
    ]
    assert evaluate_expression(spark, text.percent_decode("v"), values) == {
        v: unquote(v) for v in values
    }


def test_period_start_is_null_for_invalid_periods(spark):
    expected = {
        201812: date(2018, 12, 1),
        201813: None,
        201800: None,
        -5: None,
        2**31 - 1: None,
    }
    assert (
        evaluate_expression(spark, dates.period_start("v"), list(expected), "int")
        == expected
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_time = datetime(2016, 3, 13, 2, 30)
    seconds_since_midnight = dates.seconds_between("TIMESTAMP_NTZ '2016-03-13'", "v")
    struct_expr = f"({dates.hour_start('v')}, {seconds_since_midnight})"
    result = evaluate_expression(spark, struct_expr, [dst_gap_time], "timestamp_ntz")
    assert tuple(result[dst_gap_time]) == (datetime(2016, 3, 13, 2), 9000)


def test_code_normalization_uses_first_matching_rule(spark):
    payments = {
        "CRD": "credit",
        "2": "cash",
        "unknown": "no charge",
        "no ca": "cash",
        "UNK": None,
    }
    vendors = {"DDS": "3", "0004": "4", "0": "0", "10": None, "cmt": None, None: None}
    assert (
        evaluate_expression(spark, codes.normalize_payment_type("v"), list(payments))
        == payments
    )
    assert evaluate_expression(spark, codes.vendor_code("v"), list(vendors)) == vendors


def test_shape_is_invalid_when_coordinate_overflows_double(spark):
    validity_by_wkt = {
        f"POLYGON ((0 0, {'1' * digits} 0, 1 1, 0 0))": digits < 400
        for digits in (308, 400)
    }
    assert (
        evaluate_expression(
            spark, f"{geometry.from_wkt('v')} IS NOT NULL", list(validity_by_wkt)
        )
        == validity_by_wkt
    )


def test_long_ring_is_parsed_without_truncation(spark):
    wkt = f"POLYGON (({', '.join(f'{n} {n % 2}' for n in range(60_000))}, 0 0))"
    vertex_count_expr = f"size({geometry.vertices(geometry.from_wkt('v'))})"
    assert evaluate_expression(spark, vertex_count_expr, [wkt]) == {wkt: 60_001}


def test_link_extraction_follows_browser_parsing_rules(spark):
    links_by_page = {
        make_download_link("a.csv?x=1&copy=2&amp;f=csv"): ["a.csv?x=1&copy=2&f=csv"],
        make_download_link("&sol;&#x1F600;&#0128&#xD800;&#;&no;&amp.csv"): [
            "/😀€\ufffd&#;&no;&.csv"
        ],
        make_download_link(f"&#99999999;&#x{'F' * 40};&#{'0' * 40}65;&#00;.csv"): [
            "\ufffd\ufffdA\ufffd.csv"
        ],
        f"<!-->{make_download_link('a.csv')}<!-- x --!>{make_download_link('b.csv')}<!-- {make_download_link('c.csv')}": [
            "a.csv",
            "b.csv",
        ],
        f"{make_download_link('a.csv')}<script>{make_download_link('b.csv')}</scripts>{make_download_link('c.csv')}": [
            "a.csv"
        ],
        '<a data-ga-event="download" href="cut.csv"': [],
        "<a/data-ga-event='download'href='tight.csv'>": ["tight.csv"],
        "<p "
        + "a='b' " * 50_000
        + ">"
        + "<" * 50_000
        + make_download_link("far.csv"): ["far.csv"],
    }
    links_df = extract_download_links(
        create_df(spark, "page_id int, html string", enumerate(links_by_page))
    )
    expected = [
        (page_id, href)
        for page_id, hrefs in enumerate(links_by_page.values())
        for href in hrefs
    ]
    assert collect_sorted_rows(links_df, "page_id", "href") == expected


def test_link_extraction_matches_html_parser_on_random_markup(spark):
    rng = random.Random(3)

    def generate_attribute(name, *values):
        quote = rng.choice(["'", '"', ""])
        value = rng.choice(values)
        quote = quote if re.fullmatch(r"[\w./&;]+", value) else '"'
        equals = rng.choice(["=", " = ", "\n=\t"])
        return f"{rng.choice([name, name.upper()])}{equals}{quote}{value}{quote}"

    def generate_tag():
        attributes = [
            *(
                generate_attribute(
                    "href", f"{rng.random()}.csv", "/a&amp;b/c.CSV", "", "x"
                )
                for _ in "12"
            ),
            *(
                generate_attribute("data-ga-event", "download", "download", "view")
                for _ in "12"
            ),
            generate_attribute(
                rng.choice(["title", "data-href", "hreflang"]), "1 > 0", "href='t.csv'"
            ),
            "hidden",
        ]
        name = rng.choice(["a", "a", "A", "abbr"])
        end = rng.choice([">", " >", " />"])
        return f"<{name} {' '.join(rng.sample(attributes, rng.randrange(7)))}{end}"

    wrappers = [
        "{}",
        "{}text</a>",
        "a < b {}",
        "<!-- {} -->",
        "<script>{}</script>",
        "<br/>{}",
    ]
    pages = [
        "".join(rng.choice(wrappers).format(generate_tag()) for _ in range(12))
        for _ in range(300)
    ]
    links_df = extract_download_links(
        create_df(spark, "page_id int, html string", enumerate(pages))
    )
    assert collect_sorted_rows(links_df) == [
        (page_id, *numbered_link)
        for page_id, page in enumerate(pages)
        for numbered_link in enumerate(brute_force.download_links(page), 1)
    ]


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    estimate_expr = sketches.estimate_distinct(sketches.distinct_sketch("id"))
    unique_df = spark.range(200_000, numPartitions=1)
    duplicated_df = unique_df.union(unique_df.filter("id > 70000")).repartition(7)
    assert collect_sorted_rows(unique_df, estimate_expr) == collect_sorted_rows(
        duplicated_df, estimate_expr
    )
    assert collect_sorted_rows(unique_df, estimate_expr)[0][0] == pytest.approx(
        200_000, rel=0.03
    )
