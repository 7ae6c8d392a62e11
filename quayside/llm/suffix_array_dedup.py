"""Exact substring deduplication using suffix arrays and the Burrows-Wheeler transform (BWT).

`repeats` shards the corpus so that identical substrings land in the same shard. In each shard, the
longest common prefix (LCP) array is computed from the BWT in order of increasing length, by
breadth-first backward extension of suffix intervals (Beller et al. 2013). The search stops at the
minimum match length, and adjacent suffixes that still match at that point are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from quayside.llm import arrays, repeats
from quayside.llm.corpus import text_bytes, unpack_rows
from quayside.plans.scratch import materialize

_SEPARATOR = 256


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = 1 << 18,
    crowd: int = repeats.HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every sequence of at least `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. `docs` must have `doc_id` and `text` columns. Adds the removed `spans`
    (zero-based byte offsets, `stop` exclusive), the remaining `kept_bytes`, and their decoded form
    `kept_text`, with U+FFFD where a span splits a character. Existing columns with those names are
    overwritten.

    All rows are preserved. Null text is treated as empty, and long texts are never truncated. IDs
    may be null or non-unique; a duplicate row counts as another occurrence of its text.
    `shard_bytes` (the average shard size) and `crowd` (the hot anchor threshold) do not affect the
    result. Empty input produces empty output.
    """

    def search(shards: DataFrame) -> DataFrame:
        search_partition = partial(_search_shards, min_bytes=min_bytes)
        return materialize(
            shards.mapInArrow(search_partition, repeats.SEARCH_RESULT_SCHEMA)
        )

    spans_df = repeats.with_repeated_spans(
        docs, repeats.BYTES, min_bytes, search, shard_bytes, crowd
    )
    remove_spans_udf = arrays.blockwise_udf(
        _remove_byte_spans, "binary", arrays.WORD_BLOCK
    )
    return unpack_rows(
        spans_df.withColumn("kept", remove_spans_udf(text_bytes("row.text"), "spans")),
        spans=col("spans"),
        kept_bytes=col("kept"),
        kept_text=make_valid_utf8(col("kept").cast("string")),
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text, sorted by at least the first `depth` symbols."""
    size = len(symbols)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = (np.cumsum(np.bincount(symbols) > 0) - 1).astype(np.uint64)[symbols]
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = max((64 - position_bits) // rank_bits, 2)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_length)
        if ranks_per_key * rank_bits + position_bits <= 64:
            # Packing the position into the sort key is much faster than `argsort`.
            keys = np.sort(keys << position_bits | positions)
            suffix_array = (keys & (1 << position_bits) - 1).view(np.int64)
            keys >>= position_bits
        else:
            suffix_array = np.argsort(keys)
            keys = keys[suffix_array]
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array] = (
            np.cumsum(arrays.run_start_mask(keys), dtype=np.uint64) - 1
        )


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, capped at `max_lcp`.

    `bwt` holds the symbol preceding each sorted suffix. The result has an extra trailing 0.
    Iteration n prepends a symbol to the substrings of length n. Each extended interval ends between
    two suffixes with an LCP of n, unless the interval of a shorter substring already ended there.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_first = arrays.run_start_mask(bwt[symbol_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    prev_occurrence[symbol_order] = np.where(is_first, -1, np.roll(symbol_order, 1))
    next_occurrence[symbol_order] = np.where(
        np.roll(is_first, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        # A symbol's first and last rows in an interval map to the bounds of the extended interval.
        # Intervals within an iteration are disjoint, so sorting pairs up those bounds.
        widths = high - low
        rows = arrays.concat_ranges(low, widths)
        first_rows = rows.compress(prev_occurrence[rows] < low.repeat(widths))
        last_rows = rows.compress(next_occurrence[rows] >= high.repeat(widths))
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        is_new = lcp.take(high) == max_lcp
        low = low.compress(is_new)
        high = high.compress(is_new)
        if not len(low):
            break
        lcp[high] = length
    return lcp


def _search_shards(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for passages in (shard.values for batch in batches for shard in batch["passages"]):
        data, offsets = arrays.byte_values(passages.field("content"))
        symbols = np.insert(data.astype(np.uint16), offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        suffix_array = build_suffix_array(symbols, min_bytes)
        matches_previous = (
            build_lcp_array(symbols[suffix_array - 1], min_bytes) == min_bytes
        )

        lengths = np.diff(offsets)
        is_duplicate = np.repeat(passages.field("copies").to_numpy() > 1, lengths)
        is_duplicate[suffix_array[matches_previous[:-1] | matches_previous[1:]]] = True
        in_bounds = np.arange(len(symbols)) + min_bytes < np.repeat(
            offsets[1:], lengths
        )
        yield repeats.build_search_result(
            passages, np.flatnonzero(is_duplicate & in_bounds), offsets, min_bytes
        )


def _remove_byte_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    pairs = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [
            b"".join(repeats.iter_outside_spans(text, text_spans))
            for text, text_spans in pairs
        ]
    )
