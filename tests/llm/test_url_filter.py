"""Tests for URL filtering rules. All URLs are made up."""

from hashlib import sha256
from itertools import count

from quayside.llm import expected, queries
from quayside.llm.url_filter import RULE_COLUMNS, apply_url_rules
from quayside.sources.tables import create_literal_df
from tests.llm.corpora import create_docs_df
from tests.support import sort_rows, collect_sorted_rows

RULES = [
    *queries.URL_RULES,
    *(
        ("Bad.test", None, "block"),
        ("bad.test", "/ok", "allow"),
        ("bad.test", "/ok", "allow"),
    ),
    *(("a.tie.test", "/", "allow"), ("tie.test", "/xy", "block")),
    *(
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
        ("net", "/", "maybe"),
    ),
]

LONG_HOST = "a." * 20_000 + "com"
LONG_PATH = "/de/" + "x/" * 200_000

CASES = {
    "https://WWW.Example.org/es/1?x=/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#/es/": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "review"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "review"),
    "x://É.com/de/\nx://b.org/": ("É.com", "/de/\nx://b.org/", "com/de/", "block"),
    "http://bad.test": ("bad.test", "", "bad.test", "block"),
    "http://x.bad.test/okay": ("x.bad.test", "/okay", "bad.test/ok", "allow"),
    "http://a.tie.test/xy": ("a.tie.test", "/xy", "tie.test/xy", "block"),
    "http://a.net/": ("a.net", "/", None, "review"),
    f"http://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "com/de/", "block"),
    "example.org/es/": ("", "", None, "review"),
    "": ("", "", None, "review"),
    None: ("", "", None, "review"),
}


def run_url_filter(spark, urls, rules):
    pages = create_docs_df(spark, [(url,) for url in urls], "url string")
    result = apply_url_rules(
        pages, create_literal_df(spark, RULE_COLUMNS, rules), default="review"
    )
    return collect_sorted_rows(result, "url", "host", "path", "rule", "verdict")


def test_applies_longest_matching_rule(spark, at_scale):
    expected_rows = [(url, *verdict) for url, verdict in CASES.items()]
    assert run_url_filter(spark, [*CASES] * 2, RULES) == sort_rows(expected_rows * 2)


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts_by_hash = {}
    for host in (f"h{n}.test" for n in count()):
        colliding_host = hosts_by_hash.setdefault(
            sha256(f"{host}#/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    rows = run_url_filter(
        spark, [f"http://{host}/", f"http://{colliding_host}/"], [(host, "/", "block")]
    )
    assert {row[1]: row[4] for row in rows} == {host: "block", colliding_host: "review"}


def test_empty_tables(spark):
    assert run_url_filter(spark, [], RULES) == []
    assert run_url_filter(spark, ["http://a.org/"], []) == [
        ("http://a.org/", "a.org", "/", None, "review")
    ]


def test_job_matches_reference_sql(sample):
    rows = sample.check(queries.url_filter, expected.URL_FILTER)
    assert {row.verdict for row in rows} == {"allow", "block"}
