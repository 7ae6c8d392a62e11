"""Weighted sampling of data sources, with a cap on the number of epochs per source.

`plan_mix` allocates a size budget across sources by capped water-filling. Each source's target is
a number of full epochs plus a partial one. The partial epoch samples the documents whose seeded
hash is at or below a cutoff. The plan has one row per source, so it can be applied to each
document independently, and no task ever has to hold an entire source.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from quayside.llm.corpus import alias_columns, pack_rows, unpack_rows
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import with_running_weight
from quayside.plans.scratch import materialize


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `source` with its `source_size`, `target` and sampling parameters.

    A budget of `scale` times the total `size` is allocated in proportion to `weights` (`source`,
    `weight`). Each target is capped at `max_epochs` times the source size. The excess is
    redistributed by weight, and is dropped only when all sources are capped. The sampled size is
    within half a document of the target.

    A null source is treated as a regular source. Duplicate weight entries are summed, and a source
    without a positive weight gets a target of 0. A null or negative size counts as 0. Rows of a
    source with the same `doc_id`, including null, are sampled together. Documents are never split,
    regardless of length. Other columns are ignored, and empty input gives empty output.
    """
    if scale < 0 or max_epochs < 0:
        raise ValueError("scale and max_epochs cannot be negative")
    doc_sizes = materialize(
        docs.select(
            *alias_columns(
                key=_null_safe_source_key(),
                draw=_sampling_hash(lit(seed)),
                size=greatest(size, lit(0)),
            )
        )
    )
    source_weights = weights.groupBy(_null_safe_source_key().alias("key")).agg(
        expr("sum(double(weight)) AS weight")
    )
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .selectExpr(
            "key",
            "source_size",
            "greatest(weight, 0) AS weight",
            f"double(source_size) * {max_epochs} AS cap",
        )
    )
    targets = sources.select(
        "key",
        "source_size",
        _source_allocation(_solve_water_filling(sources, scale)).alias("target"),
    ).withColumn("epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)"))

    remainders = targets.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    sizes_by_hash = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    cutoffs = (
        with_running_weight(
            lookup_join(sizes_by_hash, remainders, ["key"], "inner"),
            ["key"],
            ["draw"],
            "size",
        )
        .filter("weight_before + size / 2 <= rest")
        .groupBy("key")
        .agg(F.max("draw").alias("cutoff"))
    )
    return materialize(
        targets.join(cutoffs, "key", "left").selectExpr(
            "key.source",
            "source_size",
            "target",
            "epochs",
            "cutoff",
            f"{seed}L AS seed",
        )
    )


def with_sample_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the `source_size` and `target` of each row's source, and its sample count (`copies`).

    All rows are returned, and existing columns with those names are overwritten. Rows whose source
    is missing from the plan get 0 copies.
    """
    joined = lookup_join(
        pack_rows(docs, key=_null_safe_source_key()),
        plan.withColumn("key", _null_safe_source_key()),
        ["key"],
    )
    in_partial_epoch = _sampling_hash(col("seed"), "row.doc_id") <= col("cutoff")
    return unpack_rows(
        joined,
        source_size=col("source_size"),
        target=col("target"),
        copies=coalesce("epochs", lit(0)) + when(in_partial_epoch, 1).otherwise(0),
    )


def sample_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated as many times as the plan samples it."""
    with_counts = with_sample_counts(
        pack_rows(docs, doc_id=col("doc_id"), source=col("source")), plan
    )
    return unpack_rows(
        with_counts.selectExpr("row", "explode(array_repeat(0, int(copies)))")
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").alias("source"))


def _sampling_hash(seed: Column, id_col: str = "doc_id") -> Column:
    return xxhash64(seed.cast("bigint"), id_col)


def _source_allocation(level: float) -> Column:
    """Return a source's capped allocation, given a budget of `level` per unit of weight."""
    return when(col("weight") > 0, least("cap", col("weight") * level)).otherwise(0.0)


def _solve_water_filling(sources: DataFrame, scale: float) -> float:
    """Find the budget per unit of weight, redistributing until no source exceeds its cap."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (col("cap") <= col("weight") * level)
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        if num_capped <= prev_num_capped:
            return level
        level = (scale * total_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped
