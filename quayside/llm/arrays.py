"""Vectorized helpers for processing batches of text as flat NumPy arrays inside Spark tasks.

Variable-length sequences (segments) are stored as one flat array plus `offsets`: segment n is
`values[offsets[n]:offsets[n + 1]]`.
"""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Character-level operations are fastest when a block fits in the CPU cache. Operations on distinct
# words are cheaper in larger blocks, which contain more duplicates.
CHARACTER_BLOCK = 128 * 1024
WORD_BLOCK = 2 * 1024 * 1024

BATCH_BYTES = 3 * WORD_BLOCK
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# The multipliers of the SplitMix64 generator.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    is_nonempty = offsets[:-1] < offsets[1:]
    nonempty_sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
    sums[is_nonempty] = nonempty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def iter_blocks(values: pa.Array, block_size: int) -> Iterator[slice]:
    """Yield slices of about `block_size` bytes or list elements each, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // block_size)).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to `BATCH_BYTES`, unless the session already configures a limit.

    Spark holds several off-heap copies of a batch, and these operators gain nothing from larger ones.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def blockwise_udf(
    func: Callable[..., pa.Array], return_type: str, block_size: int
) -> Callable[..., Column]:
    """Build an Arrow UDF that runs `func` on blocks sized by its first argument, to bound memory."""
    limit_arrow_batch_size(SparkSession.active())

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for block in iter_blocks(columns[0], block_size):
                yield func(*(column[block] for column in columns))
            pa.default_memory_pool().release_unused()

    return arrow_udf(run, return_type)


def to_struct_array(**fields) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat Unicode code points and offsets of valid texts."""
    strings = texts.to_pylist()
    codepoints = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    return codepoints, lengths_to_offsets([len(string) for string in strings])


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype
) -> np.ndarray:
    """Map every character through `func`, calling it once per distinct code point."""
    counts = np.bincount(codepoints)
    distinct_codepoints = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_codepoints] = [
        func(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup_table[codepoints]


def folded(character: str) -> int:
    """Return the lowercase code point of a Unicode letter or mark, or 0 for other characters."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


class Words(NamedTuple):
    """Dictionary-encoded texts: sequences of indices into a `vocabulary` of distinct words."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(words.indices.to_numpy().astype(np.int64), offsets, words.dictionary)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, along with the per-text offsets."""
    words = split_words(texts)
    vocabulary = words.vocabulary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[words.ids], words.offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    for multiplier in _MULTIPLIERS:
        values = values * multiplier
        values ^= values >> 32
    return values


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram by repeatedly doubling the window size."""
    hashes = values.astype(np.uint64, copy=False)
    window_size = 1
    while window_size < ngram_size:
        step = min(window_size, ngram_size - window_size)
        combined = hashes[:-step] * _MULTIPLIERS[0]
        combined ^= combined >> 32
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return mix64(hashes)
