"""Near-duplicate clustering by Hamming distance of 64-bit SimHash fingerprints (Charikar 2002).

1. Texts are read once. Matching runs on distinct fingerprints, so exact duplicates add no cost.
2. Each fingerprint is split into `max_distance + 1` segments, so near duplicates match exactly in
   at least one. An LSH key combines a segment with one of the error-tolerant Golay indices of the
   next 23 bits. Fingerprints that share a key are joined into candidate pairs and verified.
3. Large clusters of near duplicates create hot buckets. These are neither capped nor compared
   pairwise: members are linked in linear time through intermediate values a few bit flips away.
"""

from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, col, explode

from quayside.functions.sql import exprs, with_exprs
from quayside.llm import arrays, golay
from quayside.llm.corpus import (
    ROW_KEY,
    alias_columns,
    row_key,
    text_bytes,
    exclude_rows,
)
from quayside.operators.graphs import connected_components
from quayside.operators.joins import lookup_join, salted_join
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize, staged, tidy

_FINGERPRINT_BITS = 64
_SEED = 42
_MAX_DISTANCE = 3

# A bucket is hot if it contains more than this many fingerprints.
HOT_BUCKET_THRESHOLD = 32


def fingerprint(text: Column | str = "text", width: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    A shingle is `width` words, split on ASCII whitespace, lowercased (ASCII only) and joined by
    spaces. Every occurrence of a shingle counts. A text with fewer than `width` words is a single
    shingle, and a text with no words has fingerprint 0.
    """
    if width < 1:
        raise ValueError("a shingle must have at least one word")
    fingerprint_udf = arrays.blockwise_udf(
        partial(_compute_fingerprints, width=width), "bigint", arrays.WORD_BLOCK
    )
    return fingerprint_udf(text_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    width: int = 3,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and a `kept` flag for each row.

    A component contains all rows transitively connected by fingerprints within Hamming distance
    `max_distance`. Its id is its smallest `doc_id`, and rows with that id are kept.

    Every row is returned and fingerprinted on its own full `text`, including duplicate rows and
    rows that share an id. Null and empty texts have fingerprint 0 and are clustered like any other.
    A row with a null id is kept only if all ids in its component are null. Other columns are
    ignored, and empty input gives empty output.
    """
    return _assign_components(docs, max_distance, width, crowd).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = 2,
    width: int = 3,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the input rows that `cluster_near_duplicates` marks as kept, unchanged."""
    return exclude_rows(
        docs, _assign_components(docs, max_distance, width, crowd).filter("NOT kept")
    )


@tidy
def fingerprint_components(
    distinct: DataFrame, max_distance: int, crowd: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Map each `fingerprint` to `root`, the minimum of its connected component. Roots are omitted.

    There are no false negatives. `crowd`, the hot bucket threshold, affects only performance.
    """
    if not 1 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 1 to {_MAX_DISTANCE}")

    @arrow_udf("array<bigint>")
    def lsh_keys_udf(values: pa.Array) -> pa.Array:
        return compute_lsh_keys(values.to_numpy(), max_distance)

    keyed = distinct.select(
        "fingerprint", explode(lsh_keys_udf("fingerprint")).alias("key")
    )
    with staged(keyed) as keys:
        buckets = keys.groupBy("key").agg(
            *exprs(
                "count(*) AS size",
                "bit_or(fingerprint) ^ bit_and(fingerprint) AS varying",
            )
        )
        members = materialize(
            salted_join(keys, buckets.filter("size > 1"), ["key"], "inner")
        )

    small_buckets = members.filter(f"size <= {crowd}").select("key", "fingerprint")
    candidates = (
        small_buckets.toDF("key", "src")
        .join(small_buckets.toDF("key", "dst"), "key")
        .filter("src > dst")
    )
    edges = (
        candidates.drop("key")
        .union(_link_hot_buckets(members.filter(f"size > {crowd}"), max_distance))
        .filter(f"bit_count(src ^ dst) <= {max_distance}")
    )
    return connected_components(edges.distinct()).toDF("fingerprint", "root")


def compute_lsh_keys(fingerprints: np.ndarray, max_distance: int) -> pa.ListArray:
    """Compute LSH keys such that any two fingerprints within `max_distance` bits share a key.

    If `max_distance` exceeds the error tolerance of one Golay word, a second word is used, so at
    least one of the two stays within tolerance.
    """
    values = fingerprints.view(np.uint64)
    boundaries = [
        _FINGERPRINT_BITS * n // (max_distance + 1) for n in range(max_distance + 2)
    ]
    num_words = max_distance // (golay.TOLERATED_ERRORS + 1) + 1
    tables = []
    for start, stop in pairwise(boundaries):
        for word_idx in range(num_words):
            exact = (
                _extract_circular_bits(values, start, stop - start)
                | len(tables) << _FINGERPRINT_BITS // 2
            )
            fuzzy = _extract_circular_bits(
                values, stop + word_idx * golay.WORD_BITS, golay.WORD_BITS
            )
            tables.append(
                exact[:, None] << golay.INDEX_BITS | golay.nearby_indices(fuzzy)
            )
    keys = np.hstack(tables)
    return arrays.to_list_array(
        keys[keys >= 0], arrays.lengths_to_offsets(np.count_nonzero(keys >= 0, axis=1))
    )


def _extract_circular_bits(values: np.ndarray, start: int, length: int) -> np.ndarray:
    """Extract `length` bits starting at `start`, wrapping from the highest bit to the lowest."""
    rotated = values >> start % _FINGERPRINT_BITS | values << -start % _FINGERPRINT_BITS
    return (rotated & (1 << length) - 1).view(np.int64)


def _link_hot_buckets(hot_buckets: DataFrame, max_distance: int) -> DataFrame:
    """Generate edges for hot buckets with the same connectivity as an all-pairs comparison.

    Two fingerprints within `max_distance` have a midpoint within half that distance (rounded up) of
    each. Every fingerprint probes its possible midpoints and links to the smallest fingerprint
    within `max_distance // 2` bits of each midpoint, which is at most `max_distance` bits away.
    """
    single_bit_masks = (
        f"transform(sequence(0, {_FINGERPRINT_BITS - 1}), n -> shiftleft(1L, n))"
    )
    two_bit_masks = (
        "flatten(transform(flips, (f, n) -> transform(slice(flips, 1, n), g -> f | g)))"
    )
    probe_masks = " || ".join(
        ["array(0L)", "flips", two_bit_masks][: 1 + max_distance - max_distance // 2]
    )
    min_neighbor = f"min(IF(bit_count(detour) <= {max_distance // 2}, src, NULL))"
    return (
        hot_buckets.groupBy(col("fingerprint").alias("src"))
        .agg(bit_or("varying").alias("varying"))
        .selectExpr(
            "src", f"filter({single_bit_masks}, bit -> bit & varying <> 0) AS flips"
        )
        .selectExpr("src", f"explode({probe_masks}) AS detour")
        .selectExpr("src", f"{min_neighbor} OVER (PARTITION BY src ^ detour) AS dst")
        .filter("src <> dst")
    )


@tidy
def _assign_components(
    docs: DataFrame, max_distance: int, width: int, crowd: int
) -> DataFrame:
    columns = alias_columns(**row_key(), fingerprint=fingerprint(width=width))
    rows = materialize(
        repartition_if_small(docs.select("doc_id", "text")).select("doc_id", *columns)
    )
    roots = fingerprint_components(
        rows.select("fingerprint").distinct(), max_distance, crowd
    )
    rows_with_root = with_exprs(
        lookup_join(rows, roots, ["fingerprint"]), root="coalesce(root, fingerprint)"
    )
    components = rows_with_root.groupBy("root").agg(
        *exprs("min(doc_id) AS first", "count(*) AS size")
    )
    return lookup_join(
        rows_with_root,
        materialize(components.filter("size > 1").drop("size")),
        ["root"],
    ).selectExpr(
        "doc_id",
        *ROW_KEY,
        "fingerprint",
        "coalesce(first, doc_id) AS component_id",
        "doc_id <=> coalesce(first, doc_id) AS kept",
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), _FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(words[shift:] for shift in range(min(width, len(words)))), strict=False
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return pa.array(np.packbits(majority_bits).view(np.int64))
