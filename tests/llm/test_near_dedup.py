"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import expected, hyperminhash, near_dedup, queries
from quayside.llm.near_dedup import SimilarityConfig, group_near_duplicates
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, create_df


def reference_near_dedup(rows):
    doc_shingles = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, min(len(words), 1)))
        doc_shingles.append(
            (doc_id, {tuple(words[start : start + 5]) for start in starts})
        )
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(doc_shingles, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 7 * len(left & right) >= 3 * (len(left) + len(right))
        ):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                node: min_id if label == max_id else label
                for node, label in component_ids.items()
            }
    return [
        (node, len(shingles), component_ids[node], component_ids[node] == node)
        for node, shingles in doc_shingles
    ]


def generate_edge_case_rows():
    rng = random.Random(0)
    base_doc = generate_words(1, 200)
    template = generate_words(2, 100)
    chain = generate_words(3, 400)
    long_doc = generate_words(4, 50_000)

    def mutate_words(words, edit_rate):
        return [
            f"x{rng.random()}" if rng.random() < edit_rate else word for word in words
        ]

    word_lists = [
        *(mutate_words(base_doc, rng.uniform(0, 0.05)) for _ in range(60)),
        *(template + generate_words(i + 100, rng.randrange(8, 35)) for i in range(60)),
        *(chain[start : start + 100] for start in range(0, 300, 12)),
        *(
            generate_words(5, 104),
            generate_words(5, 79),
            generate_words(6, 104),
            generate_words(6, 78),
            generate_words(7, 8),
            generate_words(7, 7),
        ),
        *(
            long_doc,
            mutate_words(long_doc, 0.01),
            long_doc[:30_000] + generate_words(8, 20_000),
        ),
        *(
            ["One", "TWO"],
            ["one\t", "two"],
            ["two", "one"],
            ["É"],
            ["é"],
            ["la"] * 5,
            ["la"] * 90,
        ),
    ]
    rng.shuffle(word_lists)
    shared_text = " ".join(generate_words(9, 40))
    return [
        *((doc_id, " ".join(words)) for doc_id, words in enumerate(word_lists)),
        *(
            (-1, None),
            (-2, None),
            (-3, ""),
            (-4, " \n"),
            (None, shared_text),
            (None, shared_text),
        ),
        *(
            (-5, shared_text),
            (-5, shared_text),
            (-6, shared_text + " more"),
            (-5, "another text"),
        ),
    ]


@pytest.mark.parametrize("crowd", [4, 1000])
def test_components_match_all_pairs_reference(spark, crowd):
    rows = generate_edge_case_rows()
    result_df = group_near_duplicates(
        create_docs_df(spark, rows), SimilarityConfig(crowd=crowd, tangle=crowd)
    )
    assert_same_rows(result_df.collect(), reference_near_dedup(rows))


# The lower `tangle` threshold triggers LSH band splitting even on this small corpus.
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(tangle=64)]
)
def test_templated_docs_yield_few_candidates_without_missing_duplicates(
    spark, monkeypatch, similarity
):
    # Synthetic templated documents: 20 slots, each filled with one of three 15-word passages.
    choices = np.random.default_rng(0).integers(0, 3, (8000, 20))
    choices[:300, 2:] = choices[300:600, 2:]
    word_sequences = (enumerate(doc_choices.repeat(15)) for doc_choices in choices)
    rows = [
        (doc_id, " ".join(f"w{position}-{variant}" for position, variant in words))
        for doc_id, words in enumerate(word_sequences)
    ]
    component_ids = np.arange(len(rows))
    for doc_id, doc_choices in enumerate(choices):
        slot_matches = choices[:doc_id] == doc_choices
        n_shared_shingles = 11 * slot_matches.sum(axis=1) + 4 * (
            slot_matches[:, 1:] & slot_matches[:, :-1]
        ).sum(axis=1)
        linked_components = component_ids[
            [doc_id, *np.flatnonzero(7 * n_shared_shingles >= 3 * 2 * 296)]
        ]
        component_ids[np.isin(component_ids, linked_components)] = (
            linked_components.min()
        )

    candidate_counts = []
    original_confirmed = near_dedup._confirmed

    def confirmed_spy(pairs, **tables):
        candidate_counts.append(pairs.count())
        return original_confirmed(pairs, **tables)

    monkeypatch.setattr(near_dedup, "_confirmed", confirmed_spy)
    result_df = group_near_duplicates(create_docs_df(spark, rows), similarity).select(
        "doc_id", "component_id"
    )
    assert_same_rows(result_df.collect(), enumerate(component_ids.tolist()))
    assert 200 < sum(candidate_counts) < math.comb(len(rows), 2) / 500


def test_digest_collisions_do_not_cause_false_matches(spark, monkeypatch):
    original_sketch = hyperminhash.sketch

    def sketch_with_collisions(texts, width):
        rows = [
            {**row, "digest": b"same"}
            for row in original_sketch(texts, width).to_pylist()
        ]
        return pa.array(rows)

    monkeypatch.setattr(hyperminhash, "sketch", sketch_with_collisions)
    rows = [
        (1, "first text"),
        (2, "second text"),
        (3, "Second text"),
        (4, "first text"),
    ]
    assert_same_rows(
        group_near_duplicates(create_docs_df(spark, rows)).collect(),
        reference_near_dedup(rows),
    )


def estimate_similarities(left, right):
    left_sketches, right_sketches = (
        hyperminhash.sketch(pa.array(map(" ".join, side)), 1) for side in (left, right)
    )
    registers = left_sketches.field("registers"), right_sketches.field("registers")
    sizes = left_sketches.field("size"), right_sketches.field("size")
    return hyperminhash.estimate_jaccard(*registers, *sizes).to_numpy()


@pytest.mark.parametrize("size", [40, 400, 4000])
def test_jaccard_estimates_have_low_bias_and_variance(size):
    word_sets = [[f"{i}-{word}" for word in range(size)] for i in range(100)]
    estimates = estimate_similarities(
        word_sets, [words[: size * 3 // 4] for words in word_sets]
    )
    assert abs(estimates.mean() - 0.75) < 0.01 and estimates.std() < 0.035


def test_expected_collisions_match_observed_for_disjoint_sets():
    texts = [" ".join(f"{i}-{word}" for word in range(1000)) for i in range(300)]
    sketches = hyperminhash.sketch(pa.array(texts), 1).field("registers").to_pylist()
    register_arrays = [np.frombuffer(registers, "<u2") for registers in sketches]
    observed = np.mean(
        [np.sum((a == b) & (a != 0)) for a, b in combinations(register_arrays, 2)]
    )
    size = np.array([1000])
    assert observed == pytest.approx(
        hyperminhash.expected_collisions(size, size)[0], rel=0.1
    )


def test_pairs_at_threshold_share_band_key_even_after_splitting(spark):
    config = SimilarityConfig()
    sizes = [4 * (1 + i % 60) for i in range(3000)] + [2000] * 300
    word_sets = [
        [f"{i}-{word}" for word in range(size)] for i, size in enumerate(sizes)
    ]
    band_keys, split_keys, last_bits = [], [], []
    for side in (word_sets, [words[: len(words) * 3 // 4] for words in word_sets]):
        sketches = hyperminhash.sketch(pa.array(map(" ".join, side)), 1)
        registers = sketches.field("registers")
        rows_per_band = config.band_rows()
        keys = hyperminhash.band_keys(registers, rows_per_band)
        extended_keys = hyperminhash.longer_keys(
            keys, registers, rows_per_band, config.split_ways()
        )
        band_keys.append(keys.to_pylist())
        split_keys.append(
            extended_keys.flatten()
            .flatten()
            .to_numpy()
            .reshape(len(word_sets), -1)
            .tolist()
        )
        last_bits.append(sketches.field("last_bits").to_pylist())
    for level_keys in (band_keys, split_keys):
        assert all(
            set(left) & set(right) for left, right in zip(*level_keys, strict=True)
        )

    schema = "size bigint, one array<bigint>, other array<bigint>"
    hamming_distance_sql = hyperminhash.differing_last_bits("one", "other")
    pairs_df = create_df(spark, schema, zip(sizes, *last_bits, strict=True))
    assert pairs_df.filter(
        f"{hamming_distance_sql} > {config.most_differing_bits('size * 7 / 4')}"
    ).isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_job_matches_reference_sql(sample):
    assert not all(
        row.kept for row in sample.check(queries.near_dedup, expected.NEAR_DEDUP)
    )
