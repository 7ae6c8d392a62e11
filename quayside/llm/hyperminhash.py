"""HyperMinHash sketches (Yu and Weber 2017) over word shingles.

Shingles are bucketed by hash. Each bucket's register stores its minimum hash in a compact
floating-point form: the leading zero count and the 10 bits after the first set bit. This uses 16
bits instead of MinHash's 64, at the cost of random collisions, whose expected count is known.
"""

import numpy as np
import pyarrow as pa
import xxhash

from quayside.llm import arrays

SKETCH_TYPE = (
    "struct<size: bigint, digest: binary, registers: binary, last_bits: array<bigint>>"
)

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_HASH_BITS = 52
BUCKETS = 1 << _BUCKET_BITS


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's `shingles`."""
    # Avoid Arrow's `ascii_lower`, which corrupts array slices with a non-zero offset.
    data, byte_offsets = arrays.byte_values(texts)
    word_hashes, offsets = arrays.word_hashes(
        arrays.to_binary_array(data.tobytes().lower(), byte_offsets)
    )
    ngram_hashes = arrays.ngram_hashes(word_hashes, width)
    shingle_sets = []
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if stop - start < width:
            shingle_sets.append(
                arrays.ngram_hashes(word_hashes[start:stop], stop - start)
            )
        else:
            hashes = np.sort(ngram_hashes[start : stop - width + 1])
            shingle_sets.append(hashes[arrays.run_start_mask(hashes)])
    return shingle_sets


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return ASCII-lowercased shingles of `width` words. Shorter texts yield one, or none if blank."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def sketch(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute each shingle set's `size`, 128-bit `digest`, `registers` and their `last_bits`."""
    shingle_sets = shingle_hashes(texts, width)
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    hashes = np.concatenate(shingle_sets)
    register_indices = np.repeat(np.arange(len(shingle_sets)) * BUCKETS, sizes)
    register_indices += (hashes >> 64 - _BUCKET_BITS).view(np.int64)
    is_bucket_min = arrays.run_start_mask(register_indices)

    min_hashes = hashes[is_bucket_min] << _BUCKET_BITS >> 64 - _HASH_BITS | 1
    fraction, exponent = np.frexp(min_hashes.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    # The leading zero count is 1-based, which reserves 0 for empty buckets.
    registers = np.zeros(len(shingle_sets) * BUCKETS, "<u2")
    registers[register_indices[is_bucket_min]] = (
        _HASH_BITS + 1 - exponent
    ) << _MANTISSA_BITS | mantissa
    last_bits = np.packbits(registers & 1).view(np.int64)
    return arrays.to_struct_array(
        size=sizes,
        digest=[xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
        registers=[row.tobytes() for row in registers.reshape(-1, BUCKETS)],
        last_bits=arrays.to_list_array(
            last_bits, np.arange(len(shingle_sets) + 1) * BUCKETS // 64
        ),
    )


def band_keys(sketches: pa.Array, rows: int) -> pa.ListArray:
    """Hash each LSH band of `rows` registers into a key."""
    registers = _densify(sketches)
    n_bands = BUCKETS // rows
    keys = np.arange(n_bands, dtype=np.uint64) << 16
    for row in range(rows):
        keys = arrays.mix64(keys + registers[:, row * n_bands : (row + 1) * n_bands])
    return arrays.to_list_array(
        keys.ravel().view(np.int64), np.arange(len(keys) + 1) * n_bands
    )


def longer_keys(
    keys: pa.ListArray, sketches: pa.Array, rows: int, ways: int
) -> pa.ListArray:
    """Derive `ways` extended keys from each key by mixing in `rows` hash-selected registers."""
    registers = _densify(sketches)
    offsets = arrays.lengths_to_offsets(keys.value_lengths())
    sketch_ids = arrays.segment_ids(offsets)[:, None]
    base_keys = keys.flatten().to_numpy().view(np.uint64)[:, None]
    extended_keys = arrays.mix64(base_keys + np.arange(ways, dtype=np.uint64))
    for _ in range(rows):
        extended_keys = arrays.mix64(
            extended_keys + registers[sketch_ids, extended_keys >> 64 - _BUCKET_BITS]
        )
    by_key = arrays.to_list_array(
        extended_keys.ravel().view(np.int64), np.arange(len(extended_keys) + 1) * ways
    )
    return arrays.to_list_array(by_key, offsets)


def differing_last_bits(left: str, right: str) -> str:
    """Build SQL for the Hamming distance of two `last_bits`: about half the differing registers."""
    return " + ".join(
        f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(BUCKETS // 64)
    )


def estimate_jaccard(
    left: pa.Array, right: pa.Array, left_size: pa.Array, right_size: pa.Array
) -> pa.Array:
    """Estimate Jaccard similarity as (matching registers - expected collisions) / non-empty buckets."""
    left = _register_matrix(left)
    right = _register_matrix(right)
    n_matches = np.count_nonzero((left == right) & (left != 0), axis=1)
    n_occupied = np.count_nonzero(left | right, axis=1)
    collisions = expected_collisions(left_size.to_numpy(), right_size.to_numpy())
    return pa.array(np.maximum(n_matches - collisions, 0) / np.maximum(n_occupied, 1))


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. For each leading zero count, this
    integrates the product of both densities and multiplies it by the width of one mantissa step.
    """
    left_rate = left_size / BUCKETS
    right_rate = right_size / BUCKETS
    total_rate = np.maximum(left_rate + right_rate, 1 / BUCKETS)
    lower_bounds = 0.5 ** np.arange(1, _HASH_BITS + 1)
    tail_probs = np.exp(-total_rate[:, None] * lower_bounds)
    mean_step = (tail_probs * (1 - tail_probs) * lower_bounds).sum(axis=1) / (
        1 << _MANTISSA_BITS
    )
    return BUCKETS * left_rate * right_rate / total_rate * mean_step


def _register_matrix(sketches: pa.Array) -> np.ndarray:
    return arrays.byte_values(sketches)[0].view("<u2").reshape(-1, BUCKETS)


def _densify(sketches: pa.Array) -> np.ndarray:
    """Return the registers with each empty bucket filled from a non-empty one (Shrivastava 2017).

    Each bucket has its own probe order. Without densification, short texts would match on their
    empty bands.
    """
    registers = _register_matrix(sketches)
    probe_hashes = arrays.mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64))
    probe_order = np.argsort(probe_hashes.reshape(BUCKETS, BUCKETS), axis=0)
    densified = registers.ravel().copy()
    empty = np.flatnonzero(densified == 0)
    for probe in probe_order:
        if not len(empty):
            break
        densified[empty] = probed_values = registers.take(
            empty & -BUCKETS | probe[empty & BUCKETS - 1]
        )
        empty = empty[probed_values == 0]
    return densified.reshape(-1, BUCKETS)
