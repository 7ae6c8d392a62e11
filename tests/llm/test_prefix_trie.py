"""Test the prefix trie and tree contraction against plain recursion. Chat turns are synthetic."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from quayside.llm import contraction, prefix_trie, queries
from quayside.llm.corpus import SCHEMAS, word_count
from quayside.llm.prefix_trie import build_trie, with_end_digests
from quayside.plans.scratch import materialize
from tests.llm.corpora import create_docs_df
from tests.support import assert_same_rows, create_df, collect_sorted_rows

CONVERSATIONS_SCHEMA = SCHEMAS["conversations"]


def build_conversation_paths(rows):
    paths = defaultdict(tuple)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        if conv_id is not None:
            paths[conv_id] += ((role or "", text or ""),)
    return paths


def reference_trie_nodes(paths):
    """Recursively build the expected trie node rows from each conversation's turns."""
    nodes = []

    def visit(conv_ids, depth, parent):
        ids_by_next_turn = defaultdict(list)
        for conv_id in conv_ids:
            ids_by_next_turn[paths[conv_id][depth : depth + 1]].append(conv_id)
        end_digest = sha256(
            ",".join(map(str, ids_by_next_turn.pop((), []))).encode()
        ).hexdigest()
        child_totals = [
            visit(group, depth + 1, conv_ids[0]) for group in ids_by_next_turn.values()
        ]
        node_savings = (
            (len(conv_ids) - 1) * len(paths[conv_ids[0]][depth - 1][1]) if depth else 0
        )
        totals = sum(n_leaves for n_leaves, _ in child_totals) or 1, node_savings + sum(
            savings for _, savings in child_totals
        )
        nodes.append(
            (
                conv_ids[0],
                depth,
                parent,
                len(conv_ids),
                len(child_totals),
                *totals,
                end_digest,
            )
        )
        return totals

    visit(sorted(paths), 0, None)
    return nodes


def test_subtree_sums_need_few_passes_on_deep_and_wide_forest(spark, monkeypatch):
    rng = random.Random(0)
    parents = {node: node - 1 if node else None for node in range(1000)}
    parents |= {
        node: rng.choice([7, node - 1, rng.randrange(node)])
        for node in range(1000, 3000)
    }
    parents |= {3000: None, 3001: None, 3002: 3001}
    child_counts = Counter(parents.values())
    sums = {node: rng.randrange(-5, 100) for node in parents}
    rows = [
        (node, parent, child_counts[node], sums[node])
        for node, parent in parents.items()
    ]
    for node, parent in reversed(parents.items()):
        if parent is not None:
            sums[parent] += sums[node]

    materialized_dfs = []
    monkeypatch.setattr(
        contraction,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    forest_df = create_df(
        spark, "node bigint, parent bigint, n_children bigint, weight bigint", rows
    )
    assert_same_rows(
        contraction.subtree_sums(forest_df, ["weight"]).collect(), sums.items()
    )
    assert len(materialized_dfs) < 25


def test_edge_case_conversations_match_reference_trie(spark):
    rng = random.Random(1)
    texts = [None, "", "Hi", "Hé 😀", "long " * 50_000 + "a", "long " * 50_000 + "b"]
    # These turn numbers and conversation IDs span many blocks.
    turn_numbers = [None, -(2**63), -1, 0, 1, 2, 70_000, 70_001, 2**40, 2**63 - 1]
    rows = [
        (
            conv_id,
            turn,
            rng.choice([None, "", "user"]),
            rng.choices(texts, [4, 4, 9, 9, 1, 1])[0],
        )
        for conv_id in range(-200_000, 400_000, 3001)
        for turn in rng.sample(turn_numbers, rng.randrange(1, 8))
    ]
    rows += [*rows[:5], (None, 0, "user", "Hi"), (1, 0, "ab", "c"), (2, 0, "a", "bc")]
    rows += [(3, 0, "", "x"), (3, 1, "", "y"), (4, 0, "", "y"), (4, 1, "", "x")]
    conv_ids_df = create_df(spark, "conv_id bigint", zip([1, 5, 5, -(2**63), None]))
    trie = build_trie(
        create_docs_df(spark, rows, CONVERSATIONS_SCHEMA), conversations=conv_ids_df
    )
    expected = reference_trie_nodes(
        {**build_conversation_paths(rows), 5: (), -(2**63): ()}
    )
    assert_same_rows(with_end_digests(trie).drop("node", "parent").collect(), expected)


def test_splits_long_conversations_regardless_of_turn_numbering(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_BLOCK_BITS", 3)
    turns_by_conv = {
        1: [None] * 40,
        2: [5] * 30,
        3: range(35),
        4: range(8),
        5: [0, 0, 1],
    }
    rows = [
        (conv_id, turn, "user", "Again")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    rows += [(2, 6, "user", "Enough"), (6, 0, "user", "Enough")]
    trie = build_trie(create_docs_df(spark, rows, CONVERSATIONS_SCHEMA))
    nodes_df = with_end_digests(trie).drop("node", "parent")
    assert_same_rows(
        nodes_df.collect(), reference_trie_nodes(build_conversation_paths(rows))
    )


def test_maps_conversations_to_terminal_nodes_with_custom_turn_size(spark):
    rows = [(conv_id, 0, "system", "Be very brief") for conv_id in (1, 2, 3)] + [
        (3, 1, "user", "Why")
    ]
    trie = build_trie(
        create_docs_df(spark, rows, CONVERSATIONS_SCHEMA), size=word_count()
    )
    nodes_df = trie.nodes.select("node", "depth", "saved_tokens")
    terminal_nodes_df = trie.ends.join(nodes_df, "node").drop("node")
    assert collect_sorted_rows(terminal_nodes_df) == [(1, 1, 6), (2, 1, 6), (3, 2, 0)]
    parents_df = trie.nodes.select(
        col("parent").alias("node"), col("depth").alias("below")
    )
    assert collect_sorted_rows(parents_df.join(nodes_df, "node"), "depth", "below") == [
        (0, 1),
        (1, 2),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversation_yields_root(spark):
    turns_df = create_docs_df(spark, [], CONVERSATIONS_SCHEMA)
    assert with_end_digests(build_trie(turns_df)).collect() == []
    trie = build_trie(
        turns_df, conversations=create_df(spark, "conv_id bigint", [(7,)])
    )
    assert_same_rows(
        with_end_digests(trie).drop("node", "parent").collect(),
        reference_trie_nodes({7: ()}),
    )


def test_job_matches_reference_trie(sample):
    paths = build_conversation_paths(
        sample.sql("SELECT conv_id, turn, role, text FROM conversations")
    )
    assert_same_rows(sample.run(queries.conversation_trie), reference_trie_nodes(paths))
