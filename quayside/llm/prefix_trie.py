"""A prefix trie over conversation turns, with the token savings from prefix sharing.

Conversations with a common prefix, such as a shared system prompt or resampled responses, need
those turns encoded only once. Each distinct prefix is a node. Nodes at all depths are found at once
using a cumulative 128-bit hash of each conversation's turns, so texts are read once and never
shuffled. Subtree totals are then computed by `contraction`.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    expr,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
)

from quayside.functions.sql import with_exprs
from quayside.llm import arrays
from quayside.llm.contraction import subtree_sums
from quayside.llm.corpus import alias_columns, text_bytes
from quayside.operators.joins import lookup_join, salted_join
from quayside.operators.ordering import number_rows_per_key
from quayside.plans.scratch import materialize, scratch_scope

_HASH_COLUMNS = ["high", "low"]

# Limits each group to 2 ** 16 turns of one conversation, or 2 ** 16 ids that end at one node.
_BLOCK_BITS = 16

_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to its terminal `node`.

    Each `node` has a `parent` (null for the root, which has no text), a `depth`, `n_children`, and
    `n_convs`, the number of conversations with that prefix. `conv_id` is the smallest of their ids,
    and `parent_conv_id` is the parent's `conv_id`. Two columns are summed over the subtree,
    including the node itself: `n_leaves`, and `saved_tokens`, to which each node contributes the
    size of its last turn times `n_convs - 1`.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, size: Column | None = None, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from `turns`, which has integer `conv_id` and `turn`, plus `role` and `text`.

    Two turns are equal if their roles and full texts match, treating null as empty. `size` defaults
    to the text's character count. Turns are ordered by number, nulls first. Ties, including
    duplicate rows, are all kept and ordered deterministically by content.

    Rows with a null `conv_id` are ignored, as are other columns. Ids in `conversations` are
    included even if they have no turns. With no conversations there are no nodes, not even a root.
    """
    content = [text_bytes("role"), text_bytes("text")]
    hashed = turns.filter("conv_id IS NOT NULL").select(
        *alias_columns(
            conv_id=F.col("conv_id").cast("bigint"),
            turn=F.col("turn").cast("bigint"),
            size=coalesce(length("text") if size is None else size, lit(0)).cast(
                "bigint"
            ),
            **{col: xxhash64(lit(col), *content) for col in _HASH_COLUMNS},
        )
    )
    with scratch_scope() as scope:
        turn_prefixes = _hash_turn_prefixes(materialize(hashed))
        conv_ids = turn_prefixes.filter("depth = 1").select("conv_id")
        if conversations is not None:
            conv_ids = conv_ids.union(
                conversations.select("conv_id").dropna()
            ).distinct()
        root_prefixes = conv_ids.selectExpr(
            "*", *(f"0L AS {name}" for name in ("depth", "size", *_HASH_COLUMNS))
        )
        prefixes = turn_prefixes.unionByName(root_prefixes, allowMissingColumns=True)

        nodes = _build_nodes(prefixes)
        tree = materialize(_with_parent_and_child_counts(nodes))
        metrics = {
            "n_leaves": "bigint(n_children = 0)",
            "saved_tokens": "(n_convs - 1) * size",
        }
        totals = subtree_sums(with_exprs(tree, **metrics), list(metrics))

        end_hashes = prefixes.groupBy("conv_id").agg(
            *(max_by(col, "depth").alias(col) for col in _HASH_COLUMNS)
        )
        ends = salted_join(
            materialize(end_hashes),
            nodes.select("node", *_HASH_COLUMNS),
            _HASH_COLUMNS,
            "inner",
        )
        return PrefixTrie(
            scope.keep(tree.drop("size").join(totals, "node")),
            scope.keep(ends.select("conv_id", "node")),
        )


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a hash of the sorted, comma-joined ids ending at each.

    Ids are sorted and serialized in blocks across many tasks. Only the hashing has to process a
    node's blocks sequentially, and it streams them one at a time.
    """
    arrays.limit_arrow_batch_size(trie.ends.sparkSession)
    ids_csv = "concat_ws(',', CAST(sort_array(collect_list(conv_id)) AS array<string>))"
    digests = (
        trie.ends.groupBy("node", shiftright("conv_id", _BLOCK_BITS).alias("block"))
        .agg(expr(f"binary({ids_csv}) AS ids"))
        .repartition("node")
        .sortWithinPartitions("node", "block")
        .mapInArrow(_compute_end_digests, "node bigint, ends_sha256 string")
    )
    return trie.nodes.join(digests, "node", "left").fillna(hashlib.sha256().hexdigest())


def _hash_turn_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each turn's `depth` and the prefix hashes including and excluding that turn."""
    numbered_turns = with_exprs(
        number_rows_per_key(
            turns, ["conv_id"], ["turn", *_HASH_COLUMNS], "depth", 1 << _BLOCK_BITS
        ),
        block=f"shiftright(depth, {_BLOCK_BITS})",
        **{col: f"xxhash64({col}, depth)" for col in _HASH_COLUMNS},
    )
    window = "PARTITION BY conv_id, block ORDER BY depth ROWS UNBOUNDED PRECEDING"
    parent_hashes = {
        f"parent_{col}": f"coalesce(carried_{col}, 0) ^ {col} ^ bit_xor({col}) OVER ({window})"
        for col in _HASH_COLUMNS
    }
    prefixes = with_exprs(
        lookup_join(numbered_turns, _carried(numbered_turns), ["conv_id", "block"]),
        **parent_hashes,
    )
    prefix_hashes = (f"parent_{col} ^ {col} AS {col}" for col in _HASH_COLUMNS)
    return materialize(
        prefixes.selectExpr("conv_id", "depth", "size", *prefix_hashes, *parent_hashes)
    )


def _carried(numbered_turns: DataFrame) -> DataFrame:
    """Return the cumulative hash of preceding blocks for each conversation block but the first."""
    window = "PARTITION BY conv_id ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_exprs = (
        f"bit_xor({col}) OVER ({window}) AS carried_{col}" for col in _HASH_COLUMNS
    )
    blocks = numbered_turns.groupBy("conv_id", "block").agg(
        *(bit_xor(col).alias(col) for col in _HASH_COLUMNS)
    )
    return materialize(blocks.selectExpr("conv_id", "block", *carry_exprs).dropna())


def _build_nodes(prefixes: DataFrame) -> DataFrame:
    """Build one row per distinct prefix, materialized to keep the generated `node` ids stable."""
    node_cols = ["depth", "size", *(f"parent_{col}" for col in _HASH_COLUMNS)]
    return materialize(
        prefixes.groupBy(*_HASH_COLUMNS)
        .agg(
            count("*").alias("n_convs"),
            *(F.min(col).alias(col) for col in ("conv_id", *node_cols)),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _with_parent_and_child_counts(nodes: DataFrame) -> DataFrame:
    parent_keys = [f"parent_{col}" for col in _HASH_COLUMNS]
    parents = nodes.select(*_HASH_COLUMNS, "node", "conv_id").toDF(
        *parent_keys, "parent", "parent_conv_id"
    )
    child_counts = (
        nodes.groupBy(*parent_keys).count().toDF(*_HASH_COLUMNS, "n_children")
    )
    return (
        salted_join(nodes, parents, parent_keys)
        .join(child_counts, _HASH_COLUMNS, "left")
        .fillna(0, ["n_children"])
        .select(
            "node",
            "parent",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "size",
        )
    )


def _compute_end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_blocks(blocks: Iterator[tuple[int, bytes]]) -> str:
        digest = hashlib.sha256(next(blocks)[1])
        for _, ids in blocks:
            digest.update(b"," + ids)
        return digest.hexdigest()

    blocks = (
        block
        for batch in batches
        for block in zip(
            batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True
        )
    )
    digests = (
        (node, hash_blocks(group)) for node, group in groupby(blocks, itemgetter(0))
    )
    for rows in batched(digests, _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), ["node", "ends_sha256"])
