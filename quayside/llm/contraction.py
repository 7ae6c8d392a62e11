"""Subtree sums over a forest using parallel tree contraction (Miller and Reif 1985).

Aggregating level by level needs one join per tree level. Instead, each contraction pass *rakes*
all leaves into their parents, then *compresses* chains by splicing out about a third of the
single-child nodes. Every tree shrinks by a constant fraction per pass, so the number of passes is
logarithmic in its size and the total work is a small multiple of the first pass.

A removed node retains the values it has accumulated. For a leaf, that is its full subtree sum. A
spliced node is still missing the sum of its child, which is removed later, so unwinding the passes
in reverse order completes all the sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quayside.functions.sql import exprs
from quayside.plans.scratch import materialize, tidy

# Each expansion is a single join, so several are batched into one job.
_EXPANSIONS_PER_JOB = 5


@tidy
def subtree_sums(forest: DataFrame, values: Sequence[str]) -> DataFrame:
    """Sum the `values` columns over each `node` and all its descendants.

    `forest` must be materialized, with one row per `node` holding its `parent` (null for a root),
    `n_children` and integer `values`. Contributions to a node are aggregated before the join, so a
    node can have any number of children. Each pass is materialized to shared storage.
    """
    active = forest.selectExpr("node", "parent", "n_children", *values, "0 AS pass_no")
    passes = []
    while not active.filter("n_children > 0").isEmpty():
        contracted = materialize(_compress(_rake(active, values), values))
        passes.append((active.filter("n_children = 0"), contracted.filter("spliced")))
        active = contracted.filter("NOT spliced")

    sums = active.select("node", *values)
    for pass_no, (leaves, spliced) in reversed(list(enumerate(passes))):
        sums = _expand(sums, spliced, values).union(leaves.select(*sums.columns))
        if pass_no % _EXPANSIONS_PER_JOB == 0:
            sums = materialize(sums)
    return sums


def _rake(active: DataFrame, values: Sequence[str]) -> DataFrame:
    """Merge leaves into their parents. Return internal nodes with one remaining `child`, if any."""
    child_stats = active.groupBy(col("parent").alias("above")).agg(
        *exprs(
            "count_if(n_children > 0) AS remaining",
            "max(IF(n_children > 0, node, NULL)) AS child",
            *(f"sum(IF(n_children = 0, {name}, 0)) AS raked_{name}" for name in values),
        )
    )
    internal_nodes = active.filter("n_children > 0").select(
        "node", "parent", "pass_no", *values
    )
    return internal_nodes.join(
        child_stats.hint("merge"), expr("node = above")
    ).selectExpr(
        "node",
        "parent",
        "remaining AS n_children",
        "child",
        "pass_no",
        *(f"{name} + raked_{name} AS {name}" for name in values),
    )


def _compress(raked: DataFrame, values: Sequence[str]) -> DataFrame:
    """Flag nodes as `spliced`, add their values to their parent, and reparent their child.

    A node is spliced only if its hash exceeds both neighbours', so neither of them is spliced too.
    """
    node_hash, parent_hash, child_hash = (
        f"xxhash64({name}, pass_no)" for name in ("node", "parent", "child")
    )
    splice_condition = f"n_children = 1 AND parent IS NOT NULL AND {node_hash} > greatest({parent_hash}, {child_hash})"
    flagged = raked.selectExpr("*", f"{splice_condition} AS spliced")
    is_parent = "receiver = parent"
    updates = (
        flagged.filter("spliced")
        .selectExpr("*", "explode(array(parent, child)) AS receiver")
        .groupBy("receiver")
        .agg(
            expr(f"max(IF({is_parent}, NULL, parent)) AS new_parent"),
            *exprs(
                *(
                    f"sum(IF({is_parent}, {name}, 0)) AS handed_{name}"
                    for name in values
                )
            ),
        )
    )
    return flagged.join(
        updates.hint("merge"), expr("node = receiver"), "left"
    ).selectExpr(
        "node",
        "coalesce(new_parent, parent) AS parent",
        "n_children",
        "child",
        "spliced",
        "pass_no + 1 AS pass_no",
        *(f"{name} + coalesce(handed_{name}, 0) AS {name}" for name in values),
    )


def _expand(sums: DataFrame, spliced: DataFrame, values: Sequence[str]) -> DataFrame:
    """Extend the final `sums` of a pass's remaining nodes with those of its spliced nodes."""
    spliced_by_child = spliced.selectExpr(
        "child AS node", f"struct(node, {', '.join(values)}) AS above"
    )
    node_fields = ", ".join(["node", *values])
    spliced_fields = ", ".join(
        ["above.node AS node", *(f"above.{name} + {name} AS {name}" for name in values)]
    )
    return (
        sums.join(spliced_by_child.hint("merge"), "node", "left")
        .selectExpr(f"inline(array(struct({node_fields}), struct({spliced_fields})))")
        .filter("node IS NOT NULL")
    )
