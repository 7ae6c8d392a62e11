"""Iterative, join-based graph algorithms over edge tables with `src` and `dst` columns.

Each pass is materialized to shared storage to truncate lineage and survive executor loss.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from quayside.functions.sql import exprs, with_exprs
from quayside.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup_join,
    salted_join,
)
from quayside.plans.scratch import materialize, materialize_with_metrics, tidy

# On a small graph, job startup costs more than an iteration, so run several iterations per job.
_STEPS_PER_PASS = 6


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node ID in its `component`. Root nodes are omitted.

    Each pass links every node to its smallest neighbour and contracts the resulting trees to their
    roots. Two passes at least halve the node count, and edges within a tree are dropped.
    """
    active_edges, (edge_count,) = materialize_with_metrics(
        _orient_edges(edges), "count(*)"
    )
    forests = [active_edges.limit(0).toDF("node", "component")]
    while edge_count:
        parents = (
            active_edges.groupBy("src")
            .agg(*exprs("min(dst)"))
            .toDF("node", "component")
        )
        forests.append(roots := _compress_paths(materialize(parents)))
        for endpoint in ("src", "dst"):
            active_edges = with_exprs(
                lookup_join(active_edges, roots.toDF(endpoint, "root"), [endpoint]),
                **{endpoint: f"coalesce(root, {endpoint})"},
            ).drop("root")
        active_edges, (edge_count,) = materialize_with_metrics(
            _orient_edges(active_edges), "count(*)"
        )
    return (
        _compress_paths(reduce(DataFrame.union, forests))
        if len(forests) > 2
        else forests[-1]
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = ["greatest(src, dst) AS src", "least(src, dst) AS dst"]
    return edges.filter("src <> dst").selectExpr(*endpoints)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve every node to its root by pointer jumping. Each iteration halves the distance."""
    while True:
        grandparents = lookup_join(
            parents, parents.toDF("component", "next"), ["component"]
        )
        if grandparents.filter("next IS NOT NULL").isEmpty():
            return parents
        parents = materialize(
            grandparents.selectExpr("node", "coalesce(next, component) AS component")
        )


@tidy
def random_walk_ranks(
    edges: DataFrame, damping: float, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank (`rank`) of each `node`, weighting edges by `weight`.

    The walk teleports to a random node with probability 1 - `damping`, and always from a dangling
    node. Iteration stops when the L1 change in ranks falls below `tolerance`.
    """
    endpoints = edges.selectExpr(
        "inline(array((src AS node, weight AS out), (dst AS node, 0 AS out)))"
    )
    nodes = endpoints.groupBy("node").agg(*exprs("sum(out) AS outgoing"))
    nodes, (node_count, non_dangling_rank) = materialize_with_metrics(
        nodes, "count(*)", "avg(int(outgoing > 0))"
    )
    transitions = materialize(
        lookup_join(edges.withColumnRenamed("src", "node"), nodes, ["node"]).selectExpr(
            "node", "dst", f"{damping}D * weight / outgoing AS share"
        )
    )
    join_transitions = _make_edge_joiner(transitions, "node")

    ranks = nodes.selectExpr("*", f"try_divide(1, {node_count}) AS rank")
    total_rank = 1.0
    delta = math.inf
    while node_count and delta >= tolerance * total_rank:
        # The teleport term is fixed for each pass. This scales all ranks uniformly, which the final
        # normalization corrects.
        teleport = (total_rank - damping * non_dangling_rank) / node_count
        next_ranks = ranks
        for step in range(1, _STEPS_PER_PASS + 1):
            extra_columns = (
                ["outgoing", "rank AS previous"] if step == _STEPS_PER_PASS else []
            )
            contributions = ranks.selectExpr(
                "node", f"{teleport!r}D AS rank", *extra_columns
            ).unionByName(
                join_transitions(next_ranks).selectExpr(
                    "dst AS node", "rank * share AS rank"
                ),
                True,
            )
            sum_exprs = (f"sum({name}) AS {name}" for name in contributions.columns[1:])
            next_ranks = contributions.groupBy("node").agg(*exprs(*sum_exprs))
        ranks, (total_rank, non_dangling_rank, delta) = materialize_with_metrics(
            next_ranks,
            "sum(rank)",
            "sum(IF(outgoing > 0, rank, 0))",
            "sum(abs(rank - previous))",
        )
    return ranks.selectExpr("node", f"rank / {total_rank!r}D AS rank")


@tidy
def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path `cost` and `hops` from each `src` to every other reachable `dst`.

    Edge costs must be positive integers. Step n extends only the paths improved in step n - 1 and
    keeps only strictly cheaper ones, so `hops` is the minimum among the lowest-cost paths.
    """
    paths, (improved_count,) = materialize_with_metrics(
        edges.filter("src <> dst").selectExpr("src", "dst", "cost", "1 AS hops"),
        "count(*)",
    )
    next_edges = paths.selectExpr("src AS dst", "dst AS next", "cost AS next_cost")
    extend_paths = _make_edge_joiner(next_edges, "dst")
    step = 1
    while improved_count:
        candidate_paths = (
            extend_paths(paths.filter(f"hops = {step}"))
            .filter("src <> next")
            .selectExpr("src", "next AS dst", "cost + next_cost AS offer")
        )
        step += 1
        min_cost_exprs = exprs(
            "least(min(cost), min(offer)) AS cost",
            f"IF(min(cost) <= coalesce(min(offer), min(cost)), min(hops), {step}) AS hops",
        )
        paths, (improved_count,) = materialize_with_metrics(
            paths.unionByName(candidate_paths, True)
            .groupBy("src", "dst")
            .agg(*min_cost_exprs),
            f"count_if(hops = {step})",
        )
    return paths


def _make_edge_joiner(
    edges: DataFrame, join_key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable inner join with `edges`, checking their size and hot keys only once."""
    if fits_broadcast(edges):
        return lambda df: df.join(edges.hint("broadcast"), join_key)
    hot_keys = find_hot_keys(edges, [join_key])
    return lambda df: salted_join(edges, df, [join_key], "inner", hot_keys)
