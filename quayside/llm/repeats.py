"""Partitioning of a corpus into small shards so that identical text windows are always co-located.

A corpus-wide index does not fit on one machine, and comparing all pairs of shards is quadratic.
Each window is therefore keyed by its *anchor*, the minimum hash of its shorter n-grams (a
minimizer: Roberts et al. 2004, Schleimer et al. 2003). Identical windows have the same anchor.

* A window whose anchor is unique in the corpus cannot repeat and is filtered out.
* Other windows are routed by their anchor's shard key (`home`), the location of its first
  occurrence. Adjacent windows usually have the same shard key and are shuffled as one *passage*.
  Identical passages are deduplicated and carry a count.
* A hot anchor (`crowded`) would skew its shard. Its passages are resharded using longer anchors and
  finally whole windows, whose passages are identical. Shard size thus does not grow with the corpus.

Hashes are used only for routing. A per-shard index determines whether a window actually repeats.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, xxhash64

from quayside.functions.sql import exprs
from quayside.llm import arrays
from quayside.llm.corpus import (
    ROW_KEY,
    freeing_shuffles,
    find_hot_row_keys,
    alias_columns,
    pack_rows,
    row_key,
    text_bytes,
)
from quayside.operators.joins import is_hot_key, salted_join
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize, staged

SEARCH_RESULT_SCHEMA = (
    "id bigint, variant bigint, spans array<struct<start: bigint, stop: bigint>>"
)

# The occurrence count above which an anchor is hot, and a shard key's range in window lengths.
HOT_ANCHOR_THRESHOLD = 256
_SHARD_KEY_WINDOWS = 16

_RUNS_SCHEMA = (
    "id bigint, variant bigint, anchor bigint, start bigint, stop bigint, weight bigint"
)
_PASSAGES_SCHEMA = """
    id bigint, variant bigint, copies bigint, start bigint, home bigint, crowded boolean,
    content binary"""

_CHUNK_SIZE = 1 << 15


class TextUnits(NamedTuple):
    """Functions to split a text into units, join them back, and hash the units of a batch of texts."""

    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    hashes: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


BYTES = TextUnits(bytes, bytes, arrays.byte_values)
WORDS = TextUnits(bytes.split, b" ".join, arrays.word_hashes)


def with_repeated_spans(
    docs: DataFrame,
    units: TextUnits,
    window: int,
    search: Callable[[DataFrame], DataFrame],
    shard_bytes: int,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return each document as `row`, with the maximal `spans` of units covered by repeated windows.

    `search` receives one row per `shard`, whose `passages` have an `id`, `variant`, `content` and
    `copies` count. It must return their spans as a materialized DataFrame with
    `SEARCH_RESULT_SCHEMA`. `crowd` is the hot anchor threshold.
    """
    if window < 1:
        raise ValueError("a window must have at least one unit")
    arrays.limit_arrow_batch_size(docs.sparkSession)
    hot_keys = find_hot_row_keys(docs)
    texts = _deduplicate_hot_texts(docs, hot_keys)
    with freeing_shuffles(docs.sparkSession):
        levels = []
        for reach in _minimizer_window_sizes(window):
            levels.append(_passages(texts, units, window, reach, crowd))
            texts = materialize(
                _deduplicate_passages(levels[-1].filter("crowded")).drop("home")
            )
            if texts.isEmpty():
                break
        matches = search(
            _shard_passages(
                reduce(DataFrame.union, levels).filter("NOT crowded"), shard_bytes
            )
        )

    spans = _map_spans_to_texts(levels.pop(), matches)
    for passages in reversed(levels):
        spans = _map_spans_to_texts(passages, matches.union(spans))
    joined = salted_join(pack_rows(docs, **row_key()), spans, ROW_KEY, splits=hot_keys)
    return joined.selectExpr("row", "coalesce(spans, array()) AS spans")


def build_search_result(
    passages: pa.StructArray, starts: np.ndarray, offsets: np.ndarray, window: int
) -> pa.RecordBatch:
    """Build a search result batch from the sorted `starts` of a shard's repeated windows.

    `offsets` holds the start of each passage, in the same coordinates as `starts`.
    """
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    is_span_start = arrays.run_start_mask(passage_idx) | (
        np.diff(starts, prepend=0) > window
    )
    local_starts = starts - offsets[passage_idx]
    spans = arrays.to_struct_array(
        start=local_starts[is_span_start],
        stop=local_starts[np.roll(is_span_start, -1)] + window,
    )
    matched_idx, counts = np.unique(passage_idx[is_span_start], return_counts=True)
    keys = {name: passages.field(name).take(matched_idx) for name in ROW_KEY}
    return pa.record_batch(
        {
            **keys,
            "spans": arrays.to_list_array(spans, arrays.lengths_to_offsets(counts)),
        }
    )


def iter_outside_spans(units: Sequence, spans: Sequence[dict]) -> Iterator[Sequence]:
    """Yield the slices of `units` before, between and after the sorted `spans`."""
    position = 0
    for span in spans:
        yield units[position : span["start"]]
        position = span["stop"]
    yield units[position:]


def _deduplicate_hot_texts(docs: DataFrame, hot_keys: Mapping[int, int]) -> DataFrame:
    """Return the texts to search, deduplicating rows with hot keys and counting their `copies`."""
    texts = docs.select(
        *alias_columns(**row_key(), content=text_bytes(), copies=lit(1))
    )
    if hot_keys:
        is_hot = is_hot_key(ROW_KEY, hot_keys)
        deduplicated = materialize(
            texts.filter(is_hot).groupBy(*ROW_KEY, "content").count()
        )
        texts = texts.filter(~is_hot).union(deduplicated)
    return repartition_if_small(texts)


def _minimizer_window_sizes(window: int) -> list[int]:
    """Return the number of candidate n-grams per window at each level; 1 hashes the whole window."""
    max_size = math.ceil(window * 2 / 3)
    return sorted(
        {max_size, math.ceil(max_size / 12) if max_size > 32 else 1, 1}, reverse=True
    )


def _passages(
    texts: DataFrame, units: TextUnits, window: int, reach: int, crowd: int
) -> DataFrame:
    """Extract candidate passages from `texts`. Each window that may repeat is in exactly one."""
    find_runs = partial(_find_anchor_runs, units=units, window=window, reach=reach)
    location_sql = f"shiftleft(xxhash64(id, variant), 24) | (start DIV {_SHARD_KEY_WINDOWS * window})"
    first_location_sql = f"min({location_sql}) AS at"
    with staged(texts.mapInArrow(find_runs, _RUNS_SCHEMA)) as runs:
        shard_keys = (
            runs.groupBy("anchor")
            .agg(
                *exprs(
                    f"count(*) > {crowd} AS crowded",
                    "sum(weight) AS n",
                    first_location_sql,
                )
            )
            .filter("n > 1")
            .selectExpr("anchor", "IF(crowded, anchor, at) AS home", "crowded")
        )
        runs_by_text = (
            salted_join(runs.drop("weight"), shard_keys, ["anchor"], "inner")
            .repartition(*ROW_KEY)
            .groupBy(*ROW_KEY)
            .agg(
                expr(
                    "sort_array(collect_set(struct(start, stop, home, crowded))) AS runs"
                )
            )
        )
        passages = texts.join(runs_by_text, ROW_KEY).mapInArrow(
            partial(_extract_passages, units=units, window=window), _PASSAGES_SCHEMA
        )
        return materialize(
            passages.withColumns(
                {
                    "crowded": col("crowded") & lit(reach > 1),
                    "size": length("content"),
                    "passage_id": xxhash64("home", "content"),
                    "passage_variant": xxhash64("content"),
                }
            )
        )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    keys = exprs("passage_id AS id", "passage_variant AS variant", "home", "content")
    return passages.groupBy(*keys).agg(F.sum("copies").alias("copies"))


def _shard_passages(passages: DataFrame, shard_bytes: int) -> DataFrame:
    num_shards = (passages.agg(F.sum("size")).first()[0] or 0) // shard_bytes + 1
    return (
        _deduplicate_passages(passages)
        .withColumn("shard", pmod(xxhash64("home"), lit(num_shards)))
        .repartition("shard")
        .groupBy("shard")
        .agg(expr("collect_list(struct(id, variant, copies, content)) AS passages"))
    )


def _map_spans_to_texts(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Map passage spans back to every source text, merging overlapping and adjacent spans."""
    join_keys = ["passage_id", "passage_variant"]
    locations = passages.select(*ROW_KEY, *join_keys, col("start").alias("at"))
    shifted_spans = (
        "transform(spans, s -> struct(s.start + at AS start, s.stop + at AS stop))"
    )
    spans_by_text = (
        salted_join(locations, matches.toDF(*join_keys, "spans"), join_keys, "inner")
        .groupBy(*ROW_KEY)
        .agg(expr(f"sort_array(flatten(collect_list({shifted_spans}))) AS parts"))
    )
    # Passages contain distinct windows of equal length, so no span is strictly nested in another.
    first_spans = (
        "filter(parts, (s, n) -> coalesce(s.start > get(parts, n - 1).stop, true))"
    )
    last_spans = (
        "filter(parts, (s, n) -> coalesce(s.stop < get(parts, n + 1).start, true))"
    )
    merged_spans = f"zip_with({first_spans}, {last_spans}, (a, b) -> struct(a.start AS start, b.stop AS stop))"
    return spans_by_text.selectExpr(*ROW_KEY, f"{merged_spans} AS spans")


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], units: TextUnits, window: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield window runs `[start, stop)` that share an `anchor`; `weight` counts its occurrences."""
    for batch in batches:
        for block in arrays.iter_blocks(batch["content"], arrays.WORD_BLOCK):
            texts = batch[block]
            unit_hashes, offsets = units.hashes(texts["content"])
            if len(unit_hashes) < window:
                continue
            run_starts, positions, anchors = _find_minimizers(
                unit_hashes, window, reach
            )

            ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
            boundaries = np.sort(np.concatenate([run_starts, offsets, ends]))
            boundaries = boundaries[arrays.run_start_mask(boundaries)]
            text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            in_bounds = boundaries[:-1] < ends[text_idx]
            text_idx, start, stop = (
                text_idx[in_bounds],
                boundaries[:-1][in_bounds],
                boundaries[1:][in_bounds],
            )
            anchor_idx = np.searchsorted(run_starts, start, "right") - 1

            # Periodic text reselects the same anchor every period. Emit one run per window length.
            is_run_start = arrays.run_start_mask(
                text_idx,
                anchors[anchor_idx],
                (positions[anchor_idx] - offsets[text_idx]) // window,
            )
            occurrences = np.diff(
                np.flatnonzero(is_run_start), append=len(is_run_start)
            )
            text_idx = text_idx[is_run_start]
            yield pa.record_batch(
                {
                    **{name: texts[name].take(text_idx) for name in ROW_KEY},
                    "anchor": anchors[anchor_idx[is_run_start]].view(np.int64),
                    "start": start[is_run_start] - offsets[text_idx],
                    "stop": stop[np.roll(is_run_start, -1)] - offsets[text_idx],
                    "weight": occurrences * texts["copies"].to_numpy()[text_idx],
                }
            )


def _find_minimizers(
    unit_hashes: np.ndarray, window: int, reach: int
) -> list[np.ndarray]:
    """Return the window indices where the minimizer changes, with its position and hash."""
    position_mask = np.uint64((1 << (_CHUNK_SIZE + window).bit_length()) - 1)
    chunk_results = []
    for chunk_start in range(0, len(unit_hashes) - window + 1, _CHUNK_SIZE):
        hashes = arrays.ngram_hashes(
            unit_hashes[chunk_start : chunk_start + _CHUNK_SIZE + window - 1],
            window - reach + 1,
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while covered < reach:
            step = min(covered, reach - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts = np.flatnonzero(arrays.run_start_mask(minima))
        positions = (minima[run_starts] & position_mask).astype(np.int64)
        chunk_results.append(
            (chunk_start + run_starts, chunk_start + positions, hashes[positions])
        )
    run_starts, positions, hashes = map(
        np.concatenate, zip(*chunk_results, strict=True)
    )
    is_new_position = arrays.run_start_mask(positions)
    return [
        run_starts[is_new_position],
        positions[is_new_position],
        hashes[is_new_position],
    ]


def _extract_passages(
    batches: Iterator[pa.RecordBatch], units: TextUnits, window: int
) -> Iterator[pa.RecordBatch]:
    """Extract runs as passages, merging adjacent runs with the same shard key unless they are hot."""
    for batch in batches:
        for block in arrays.iter_blocks(batch["content"], arrays.CHARACTER_BLOCK):
            texts = batch[block]
            run_fields = texts["runs"].flatten().flatten()
            start, stop, shard_key, is_hot = (
                field.to_numpy(zero_copy_only=False) for field in run_fields
            )
            text_idx = arrays.segment_ids(texts["runs"].offsets.to_numpy())
            is_passage_start = (
                arrays.run_start_mask(text_idx, shard_key)
                | is_hot
                | (start != np.roll(stop, 1))
            )
            text_idx, start, stop = (
                text_idx[is_passage_start],
                start[is_passage_start],
                stop[np.roll(is_passage_start, -1)] + window - 1,
            )

            split_texts = [
                units.split(content) for content in texts["content"].to_pylist()
            ]
            locations = zip(
                text_idx.tolist(), start.tolist(), stop.tolist(), strict=True
            )
            yield pa.record_batch(
                {
                    **{name: texts[name].take(text_idx) for name in ROW_KEY},
                    "copies": texts["copies"].take(text_idx).cast(pa.int64()),
                    "start": start,
                    "home": shard_key[is_passage_start],
                    "crowded": is_hot[is_passage_start],
                    "content": pa.array(
                        [units.join(split_texts[i][lo:hi]) for i, lo, hi in locations]
                    ),
                }
            )
