"""Tests for SimHash clustering against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quayside.llm import golay, queries, simhash
from quayside.llm.corpus import WORD_PATTERN
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(values, max_distance):
    """Map each value to its connected component, linking pairs within the given Hamming distance."""
    components = {value: {value} for value in values}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= max_distance and components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components([value for _, value in fingerprints], 2)
    for doc_id, value in fingerprints:
        ids = (
            n
            for n, other in fingerprints
            if other in components[value] and n is not None
        )
        canonical_id = min(ids, default=None)
        yield doc_id, value, canonical_id, doc_id == canonical_id


def test_golay_word_has_one_or_six_indices_and_retains_one_after_two_bit_flips():
    words = np.random.default_rng(0).integers(0, 1 << golay.WORD_BITS, 3000)
    indices = golay.nearby_indices(words)
    assert set(np.count_nonzero(indices >= 0, axis=1)) == {1, 6}
    for bit_a, bit_b in combinations(range(golay.WORD_BITS), 2):
        flipped_indices = golay.nearby_indices(words ^ 1 << bit_a ^ 1 << bit_b)
        assert (
            (
                (indices[:, :, None] == flipped_indices[:, None, :]).any(axis=2)
                & (indices >= 0)
            )
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_lsh_keys_collide_for_nearby_but_not_unrelated_fingerprints(distance):
    masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    values = np.random.default_rng(distance).integers(0, 1 << 64, len(masks), np.uint64)
    keys = simhash.compute_lsh_keys(values, distance).to_pylist()
    flipped_keys = simhash.compute_lsh_keys(
        values ^ np.array(masks, np.uint64), distance
    ).to_pylist()
    assert all(set(a) & set(b) for a, b in zip(keys, flipped_keys, strict=True))
    assert not any(
        set(a) & set(b) for a, b in zip(keys, flipped_keys[1:], strict=False)
    )


@pytest.mark.parametrize(
    ("distance", "crowd"), [(1, 1), (2, 1), (2, 6), (2, 10_000), (3, 6)]
)
def test_connected_components_match_reference(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(8)))
        for centre in centres
        for _ in range(150)
    }
    roots = {
        signed(v): min(map(signed, component))
        for v, component in find_connected_components(values, distance).items()
    }
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(roots))
    result = simhash.fingerprint_components(fingerprints_df, distance, crowd)
    assert_same_rows(
        result.collect(), [pair for pair in roots.items() if pair[0] != pair[1]]
    )
    assert len(centres) < len(set(roots.values())) < len(values)


def test_clusters_edge_cases_using_full_text(spark, at_scale):
    base_words = generate_words(1, 1500)
    long_words = generate_words(2, 60_000)
    texts = [
        *(" ".join(base_words + generate_words(n, n % 7)) for n in range(40)),
        *(
            " ".join(words)
            for words in (
                long_words,
                long_words[1:],
                long_words[:20_000] + generate_words(3, 40_000),
            )
        ),
        *(
            "One TWO",
            "one\x0btwo ",
            "two one",
            "É",
            "é",
            "a b c d",
            "la " * 3,
            "la " * 50,
        ),
    ]
    rows = [
        *enumerate(texts),
        *((-1, None), (-2, ""), (-3, " \n"), (None, "one two"), (None, "alone")),
        *((-4, "twice"), (-4, "twice"), (-4, "two one")),
    ]
    expected_rows = [
        (n, signed(value), *rest) for n, value, *rest in reference_simhash_dedup(rows)
    ]
    docs = create_docs_df(spark, rows)
    assert_same_rows(simhash.cluster_near_duplicates(docs).collect(), expected_rows)


def test_dedup_preserves_columns_and_clustering_handles_empty_input(spark):
    docs = create_docs_df(spark, [(2, "a b"), (1, "A  b"), (3, "c")])
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(1,), (3,)]
    assert simhash.cluster_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_job_matches_reference(sample):
    rows = reference_simhash_dedup(sample.sql("SELECT doc_id, text FROM documents"))
    expected_rows = [(n, f"{value:016x}", *rest) for n, value, *rest in rows]
    assert_same_rows(sample.run(queries.simhash_dedup), expected_rows)
    assert not all(is_canonical for *_, is_canonical in expected_rows)
