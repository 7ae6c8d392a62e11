"""Many-to-one fact-to-dimension joins that handle heavily skewed join keys."""

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod, spark_partition_id, xxhash64

from quayside.functions.sql import quote_identifier
from quayside.plans.parallel import get_parallelism, estimate_size_bytes

BROADCAST_SETTING = "spark.quayside.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Compressed files can be far smaller than a hash table, so check the row count unless they're tiny.
_SKIP_ROW_COUNT_BYTES = 1024 * 1024
_MAX_BROADCAST_ROWS = 4_000_000

# Any key outside the 1000 most frequent accounts for less than 0.1% of the fact rows.
_HOT_KEY_CANDIDATES = 1000

# Hot keys cannot be detected up front in a stream, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16

TASK_ROWS_SETTING = "spark.quayside.taskRows"
_DEFAULT_TASK_ROWS = 1_000_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, by both byte size and row count.

    The size is estimated from source files, so `materialize` join or generator output first.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = estimate_size_bytes(df)
    return size_bytes <= max_bytes and (
        size_bytes <= _SKIP_ROW_COUNT_BYTES or df.count() <= _MAX_BROADCAST_ROWS
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if the dimension is small enough, otherwise use `salted_join`."""
    if fits_broadcast(dimension):
        return facts.join(dimension.hint("broadcast"), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    splits: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run a shuffle join, salting each hot key (including null) in proportion to its row count.

    Hot keys are detected with a frequency sketch, and only their dimension rows are replicated.
    Pass `splits` if the `find_hot_keys` result is known or cheaper to get from another DataFrame.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copied dimension rows")
    if facts.isStreaming:
        salt_buckets = str(_STREAM_SALT_BUCKETS)
    elif splits := find_hot_keys(facts, keys) if splits is None else splits:
        map_entries = ", ".join(
            f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in splits.items()
        )
        salt_buckets = (
            f"coalesce(try_element_at(map({map_entries}), {_key_hash_sql(keys)}), 1)"
        )
    else:
        return facts.join(dimension, list(keys), how)

    # Row values spread a key confined to one partition; the partition ID spreads duplicate rows.
    salt = xxhash64(spark_partition_id(), *_hashable_columns(facts))
    salted_df = facts.withColumn("_salt", pmod(salt, expr(salt_buckets)).cast("int"))
    replicated_df = dimension.selectExpr(
        "*", f"explode(sequence(0, {salt_buckets} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return {key hash: partitions needed} for keys larger than an average shuffle partition."""
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, top_keys = facts.selectExpr(
        "count(*)", f"approx_top_k({_key_hash_sql(keys)}, {_HOT_KEY_CANDIDATES})"
    ).first()
    return {
        key_hash: math.ceil(row_count * num_partitions / total_rows)
        for key_hash, row_count in top_keys
        if row_count * num_partitions > total_rows
    }


def is_hot_key(keys: Sequence[str], splits: Mapping[int, int]) -> Column:
    """Return a predicate matching rows whose key was detected by `find_hot_keys`."""
    return expr(_key_hash_sql(keys)).isin(list(splits))


def preaggregate_hot_keys(
    facts: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    splits: Mapping[int, int],
) -> DataFrame:
    """Sum `sum_cols` for the hot keys in `splits` (see `find_hot_keys`), grouped by all other columns.

    Totals and distinct values are preserved. Rows for other keys pass through without buffering.
    """
    if not splits:
        return facts
    is_hot = is_hot_key(keys, splits)
    hot_groups = facts.filter(is_hot).groupBy(
        *(name for name in facts.columns if name not in sum_cols)
    )
    return facts.filter(~is_hot).unionByName(
        hot_groups.agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def repartitioned_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Inner join with a partition count that scales with `rows`, the row count of both sides.

    Spark coalesces partitions by compressed size, which greatly underestimates the hash table size
    of narrow rows. It never coalesces these explicit partitions, but may raise their count to the
    session's shuffle partitions. An aggregation whose grouping includes `keys` runs in the same
    tasks. All facts for a key go to one task, so reduce skew first with `preaggregate_hot_keys`.
    """
    rows_per_task = int(
        facts.sparkSession.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS))
    )
    num_partitions = max(get_parallelism(facts), math.ceil(rows / rows_per_task))
    build_side_df = dimension.repartition(num_partitions, *keys).hint("shuffle_hash")
    return facts.repartition(num_partitions, *keys).join(build_side_df, list(keys))


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        quote_identifier(name)
        for name, dtype in df.dtypes
        if not re.search("map<|variant(?!:)", dtype)
    ]


def prefix_lookup(
    facts: DataFrame,
    code: str,
    dimension: DataFrame,
    key: str,
    prefix_lengths: Sequence[int],
    match_condition: Callable[[str], str] = lambda member_col: "true",
) -> DataFrame:
    """Add the dimension row whose `key` is the longest matching prefix of `code`.

    `prefix_lengths` lists the lengths to try, longest first. A code shorter than a given length is
    matched in full against keys longer than the next length. Adds the matched row as the struct
    `member` and its length as `prefix_length`; both are null if nothing matches. One equi-join per
    length avoids the nested loop join that a `startswith` condition would require.

    `match_condition` takes the member struct's name and returns a SQL predicate a match must meet.
    """
    min_key_lengths = [length + 1 for length in prefix_lengths[1:]] + [
        prefix_lengths[-1]
    ]
    joined_df = facts
    for length, min_length in zip(prefix_lengths, min_key_lengths, strict=True):
        members_df = dimension.filter(
            f"length({key}) >= {min_length} AND length({key}) <= {length}"
        )
        members_df = members_df.selectExpr(
            f"{key} AS _prefix", f"struct(*) AS _member_{length}"
        )
        prefixed_df = joined_df.selectExpr(
            "*", f"substring({code}, 1, {length}) AS _prefix"
        )
        joined_df = lookup_join(prefixed_df, members_df, ["_prefix"]).drop("_prefix")
        member_col = f"_member_{length}"
        joined_df = joined_df.withColumn(
            member_col, expr(f"IF({match_condition(member_col)}, {member_col}, NULL)")
        )

    length_cases = " ".join(
        f"WHEN _member_{n} IS NOT NULL THEN {n}" for n in prefix_lengths
    )
    return joined_df.selectExpr(
        *facts.columns,
        f"coalesce({', '.join(f'_member_{n}' for n in prefix_lengths)}) AS member",
        f"CASE {length_cases} END AS prefix_length",
    )
