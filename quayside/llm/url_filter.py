"""Allowing and blocking URLs by host and path rules, with built-in expressions only.

No URL is compared with every rule. It is expanded into the few *expressions*, a host suffix plus
a path prefix, that a rule could be equal to. These meet the rules in an equi-join on 32 bits of
their SHA-256 digest, and the full digest confirms each hit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, size, split

from quayside.functions.sql import exprs, literal
from quayside.functions.text import ascii_lower
from quayside.llm.corpus import pack_rows, unpack_rows
from quayside.operators.joins import lookup_join, salted_join
from quayside.plans.scratch import materialize

RULE_COLUMNS = {"host": "string", "path": "string", "verdict": "string"}

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")


def url_host(url: str = "url") -> Column:
    """What follows the first `://`, if any, up to a slash, `?` or `#`, with A to Z lower-cased."""
    return expr(
        ascii_lower(f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, 1)")
    )


def url_path(url: str = "url") -> Column:
    """What follows the host up to a `?` or `#`; empty without a host."""
    return expr(f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, 2)")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the `rule` that decides it, and its `verdict`.

    `rules` has the `RULE_COLUMNS`, with the verdict 'allow' or 'block'. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The longest rule wins; of equally long
    ones a block, then the one with the longer host. Without one, the verdict is `default`. A rule
    with a null path fits every path, and one without a host or a known verdict is ignored.

    Every row comes back, repeated ones too, and columns of the added names are replaced. A null URL
    or one without `://` has an empty host and path. A port is part of the host. URLs of any length
    are judged whole, and no rows give no rows.
    """
    rules = materialize(_index_rules(rules))
    # Only depths and lengths that some rule has can match. The longest rule bounds both lists.
    depths, lengths = rules.selectExpr(
        "collect_set(depth)", "collect_set(path_length)"
    ).first()

    rows = pack_rows(pages, host=url_host(), path=url_path())
    expressions = (
        rows.select("host", "path")
        .distinct()
        .withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter(col("depth") <= _host_depth("host"))
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter("length <= length(path)")
        .select(
            "*",
            *_digest_columns(
                "substring_index(host, '.', -depth)", "left(path, length)"
            ),
        )
    )
    index = rules.selectExpr("prefix", "digest AS rule_digest", "precedence")
    winners = (
        lookup_join(expressions, index, ["prefix"], "inner")
        # As an equality, the full digest would become part of the join key.
        .filter("startswith(digest, rule_digest)")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("winner"))
    )
    return unpack_rows(
        salted_join(rows, winners, ["host", "path"]),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def _index_rules(rules: DataFrame) -> DataFrame:
    usable = rules.filter("host <> '' AND verdict IN ('allow', 'block')").selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    precedence = (
        "struct(length(host || path), verdict, length(host), host || path AS rule)"
    )
    return usable.distinct().select(
        *_digest_columns("host", "path"),
        _host_depth("host").alias("depth"),
        *exprs("length(path) AS path_length", f"{precedence} AS precedence"),
    )


def _host_depth(host: str) -> Column:
    return size(split(host, r"\."))


def _digest_columns(host: str, path: str) -> list[Column]:
    """The full `digest` of an expression and its short `prefix`. No host or path holds a `#`."""
    digest = f"sha2({host} || '#' || {path}, 256)"
    return exprs(
        f"bigint(conv(left({digest}, 8), 16, 10)) AS prefix",
        f"unhex({digest}) AS digest",
    )
