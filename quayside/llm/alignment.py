"""Token alignment between two tokenizers, for cross-tokenizer model distillation.

`token_spans` maps tokens to byte ranges in a text. Two tokens are *linked* if their ranges overlap,
and boundaries shared by both tokenizers divide the tokens into *groups* that decode to the same
bytes. Counting links over a corpus then gives a mapping between the IDs of the two vocabularies.
Both tokenizers split before every word, so each task aligns the distinct words and assembles its
per-text results from them. Texts are scanned once and are not shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
)

from quayside.functions.sql import exprs
from quayside.llm import arrays
from quayside.llm.corpus import pack_rows, unpack_rows, sanitize_text
from quayside.llm.token_spans import (
    PIECE_SPACE,
    SpanTokenizer,
    Tokens,
    tokenize_with_offsets,
)
from quayside.operators.joins import lookup_join
from quayside.plans.scratch import materialize
from quayside.sources.tables import to_ddl

_SIDES = ("a", "b")
_SUMMARY_FIELDS = {
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], "bigint"),
    "groups": "string",
    "pairs": "array<struct<a_id: int, b_id: int, links: int>>",
}
_SPAN_FIELDS = dict.fromkeys(
    ["a_tokens", "b_tokens"], "array<struct<id: int, start: bigint, stop: bigint>>"
)

# A space after one of these may share a token with it. U+180E was whitespace in older Unicode.
_WHITESPACE_CHARS = [
    *filter(str.isspace, map(chr, range(0x3001))),
    "\u180e",
    PIECE_SPACE,
]

# The tokenizer libraries are fastest on strings of about this many words.
_WORDS_PER_CALL = 32

# Number of word alignments each task caches across batches. Only affects performance.
_WORD_CACHE_SIZE = 500_000


@dataclass(frozen=True)
class Aligner:
    """Aligns tokenizers `a` and `b`. If `spans` is set, results include each token's byte range."""

    a: SpanTokenizer
    b: SpanTokenizer
    spans: bool = True

    @property
    def fields(self) -> dict[str, str]:
        return _SUMMARY_FIELDS | _SPAN_FIELDS if self.spans else _SUMMARY_FIELDS

    def align(self, text: Column | str) -> Column:
        """Return a struct column with the fields described in `align_tokens`."""
        arrays.limit_arrow_batch_size(SparkSession.active())

        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return self.align_batches(batches)

        return arrow_udf(run, to_ddl(self.fields))(sanitize_text(text))

    def align_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Align the Arrow batches of one task, yielding results in small blocks of texts."""
        cached_words = pa.array([b" "], pa.large_binary())
        alignments = self._align_words(cached_words)
        for texts in batches:
            # Keep the oldest cache entries, since frequent words tend to appear first.
            cached_words = cached_words[:_WORD_CACHE_SIZE]
            alignments = alignments[:_WORD_CACHE_SIZE]
            words, offsets = _split_words(texts)
            words = pa.concat_arrays([cached_words, words]).dictionary_encode()[
                len(cached_words) :
            ]
            cached_words, new_words = (
                words.dictionary,
                words.dictionary[len(cached_words) :],
            )
            word_blocks = (
                new_words[block]
                for block in arrays.iter_blocks(new_words, arrays.CHARACTER_BLOCK)
            )
            alignments = pa.concat_arrays(
                [alignments, *map(self._align_words, word_blocks)]
            )
            pa.default_memory_pool().release_unused()
            for block in arrays.iter_blocks(texts, 4 * arrays.CHARACTER_BLOCK):
                bounds = offsets[block.start : block.stop + 1]
                yield self._join_words(
                    alignments,
                    words.indices[bounds[0] : bounds[-1]],
                    bounds - bounds[0],
                )

    def _align_words(self, words: pa.Array) -> pa.StructArray:
        """Compute each word's tokens, links and groups; empty unless both tokenizers round-trip it."""
        data, offsets = arrays.byte_values(words)
        is_boundary = _follows_whitespace(data, offsets)
        is_boundary[::_WORDS_PER_CALL] = is_boundary[-1] = True
        chunks = arrays.to_binary_array(data, offsets[is_boundary])
        a, b = tokenize_with_offsets(self.a, chunks), tokenize_with_offsets(
            self.b, chunks
        )
        # Only an empty text produces a word consisting of just the prefix space.
        is_valid = (
            _decodes_to_words(self.a, a, words)
            & _decodes_to_words(self.b, b, words)
            & (np.diff(offsets) > 1)
        )
        in_valid_word = np.repeat(is_valid, np.diff(offsets))
        a, b = (
            Tokens(*(column[in_valid_word[t.starts]] for column in t)) for t in (a, b)
        )

        # A boundary in either tokenizer starts a link; a boundary in both starts a group.
        a_boundaries, b_boundaries = (
            np.bincount(tokens.starts, minlength=len(data)) for tokens in (a, b)
        )
        link_starts = np.flatnonzero(a_boundaries | b_boundaries)
        group_starts = np.flatnonzero(a_boundaries & b_boundaries)
        a_ids = a.ids[np.cumsum(a_boundaries)[link_starts] - 1]
        b_ids = b.ids[np.cumsum(b_boundaries)[link_starts] - 1]
        pair_keys = a_ids.astype(np.int64) * len(self.b.spellings) + b_ids
        a_offsets = np.searchsorted(a.starts, offsets)
        b_offsets = np.searchsorted(b.starts, offsets)
        group_bytes, byte_offsets = arrays.byte_values(
            _format_groups(a, b, np.cumsum(a_boundaries & b_boundaries))
        )
        return arrays.to_struct_array(
            spelt=is_valid,
            a=arrays.to_list_array(a.ids, a_offsets),
            b=arrays.to_list_array(b.ids, b_offsets),
            links=arrays.to_list_array(
                pair_keys, np.searchsorted(link_starts, offsets)
            ),
            n_groups=np.diff(np.searchsorted(group_starts, offsets)),
            groups=arrays.to_binary_array(
                group_bytes, byte_offsets[a_offsets + b_offsets]
            ),
        )

    def _join_words(
        self, alignments: pa.StructArray, word_ids: pa.Array, offsets: np.ndarray
    ) -> pa.StructArray:
        """Assemble per-text results from the word `alignments` indexed by `word_ids`."""
        is_invalid_word = (
            ~alignments.field("spelt").take(word_ids).to_numpy(zero_copy_only=False)
        )
        is_valid_text = arrays.segment_sums(is_invalid_word, offsets) == 0
        words = alignments.take(
            word_ids.filter(np.repeat(is_valid_text, np.diff(offsets)))
        )
        offsets = arrays.lengths_to_offsets(np.diff(offsets) * is_valid_text)

        def flatten_field(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = words.field(name)
            return lists.values.to_numpy(), lists.offsets.to_numpy()[offsets].astype(
                np.int64
            )

        group_bytes, byte_offsets = arrays.byte_values(words.field("groups"))
        groups = pc.binary_replace_slice(
            arrays.to_binary_array(group_bytes, byte_offsets[offsets]), 0, 1, b""
        )
        columns = {
            **{
                f"n_{name}": np.diff(flatten_field(name)[1])
                for name in (*_SIDES, "links")
            },
            "n_groups": arrays.segment_sums(
                words.field("n_groups").to_numpy(), offsets
            ),
            "groups": groups.cast(pa.binary()).view(pa.string()),
            "pairs": self._counted_pairs(*flatten_field("links")),
        }
        if self.spans:
            for side, tokenizer in zip(_SIDES, (self.a, self.b), strict=True):
                columns[f"{side}_tokens"] = _token_spans(
                    tokenizer, *flatten_field(side)
                )
        return arrays.to_struct_array(**{name: columns[name] for name in self.fields})

    def _counted_pairs(
        self, pair_keys: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        n_possible_pairs = len(self.a.spellings) * len(self.b.spellings)
        keys = np.sort(arrays.segment_ids(offsets) * n_possible_pairs + pair_keys)
        run_starts = np.flatnonzero(arrays.run_start_mask(keys))
        a_id, b_id = np.divmod(
            keys[run_starts] % n_possible_pairs, len(self.b.spellings)
        )
        columns = {
            "a_id": a_id,
            "b_id": b_id,
            "links": np.diff(run_starts, append=len(keys)),
        }
        pairs = arrays.to_struct_array(
            **{name: column.astype(np.int32) for name, column in columns.items()}
        )
        return arrays.to_list_array(pairs, np.searchsorted(run_starts, offsets))


def align_tokens(docs_df: DataFrame, aligner: Aligner) -> DataFrame:
    """Add token alignment columns for each row's full `text`, tokenized with a prefix space.

    `n_a`, `n_b`, `n_groups` and `n_links` count the tokens, groups and links. `groups` lists the
    IDs in the format `a1,a2|b1;a3|b2,b3`. `pairs` holds each distinct linked (`a_id`, `b_id`) with
    its `links` count. If `aligner.spans` is set, `a_tokens` and `b_tokens` hold each token's `id`
    and byte range [`start`, `stop`), where the prefix space is byte 0.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it.
    Invalid UTF-8 is read as U+FFFD. All rows are preserved, including duplicates. Existing columns
    with these names are replaced, and empty input produces empty output.
    """
    packed_df = pack_rows(docs_df, aligned=aligner.align("text"))
    return unpack_rows(
        packed_df, **{name: col("aligned")[name] for name in aligner.fields}
    )


def pair_counts(aligned_df: DataFrame) -> DataFrame:
    """Count the rows of `align_tokens` output that link each (`a_id`, `b_id`), as `documents`.

    `is_best` flags the pairs with the highest count for each `a_id`, including ties.
    """
    return (
        aligned_df.selectExpr("inline(pairs)")
        .groupBy("a_id", "b_id")
        .agg(count("*").alias("documents"))
        .selectExpr(
            "*", "documents = max(documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace `pairs` in `align_tokens` output with scores based on link document frequency.

    `n_best` counts the links whose pair `is_best`, and `count_sum` sums `documents` over all links;
    both are 0 for rows without links. The input is materialized, so drop unneeded columns first.
    """
    packed_df = materialize(pack_rows(aligned_df, row_no=monotonically_increasing_id()))
    counts_df = materialize(pair_counts(packed_df.select("row.pairs")))
    scores_df = (
        lookup_join(
            packed_df.selectExpr("row_no", "inline(row.pairs)"),
            counts_df,
            ["a_id", "b_id"],
            "inner",
        )
        .groupBy("row_no")
        .agg(
            *exprs(
                "sum(IF(is_best, links, 0)) AS n_best",
                "sum(links * documents) AS count_sum",
            )
        )
    )
    totals = {name: coalesce(name, lit(0)) for name in ("n_best", "count_sum")}
    other_columns = [name for name in aligned_df.columns if name != "pairs"]
    pruned_row = struct(
        *(col("row")[name].alias(name) for name in other_columns)
    ).alias("row")
    return unpack_rows(
        packed_df.select("row_no", pruned_row).join(scores_df, "row_no", "left"),
        **totals,
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space, then split before spaces guaranteed to start a token."""
    data, offsets = arrays.byte_values(pc.binary_join_element_wise("", texts, " "))
    space_positions = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~_follows_whitespace(data, space_positions)]] = True
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def _follows_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    whitespace_bytes = [char.encode() for char in _WHITESPACE_CHARS]
    mask = np.zeros(len(positions), bool)
    prev_bytes = np.zeros(len(positions), np.int32)
    for width in (1, 2, 3):
        prev_bytes |= data.take(positions - width, mode="clip").astype(
            np.int32
        ) << 8 * (width - 1)
        mask |= np.isin(
            prev_bytes,
            [int.from_bytes(char) for char in whitespace_bytes if len(char) == width],
        )
    return mask


def _decodes_to_words(
    tokenizer: SpanTokenizer, tokens: Tokens, words: pa.Array
) -> np.ndarray:
    """Test whether the tokens that start in each word decode to exactly that word."""
    decoded, byte_offsets = arrays.byte_values(tokenizer.spellings.take(tokens.ids))
    token_offsets = np.searchsorted(tokens.starts, arrays.byte_values(words)[1])
    return pc.equal(
        arrays.to_binary_array(decoded, byte_offsets[token_offsets]), words
    ).to_numpy(zero_copy_only=False)


def _format_groups(a: Tokens, b: Tokens, group_ids: np.ndarray) -> pa.Array:
    """Format IDs in group and side order, prefixed with `;` (new group), `|` (new side) or `,`."""
    sort_keys = np.concatenate([2 * group_ids[a.starts], 2 * group_ids[b.starts] + 1])
    order = np.argsort(sort_keys, kind="stable")
    delimiter_indices = np.where(
        arrays.run_start_mask(sort_keys[order]), sort_keys[order] % 2, 2
    )
    ids = pa.array(np.concatenate([a.ids, b.ids])[order]).cast(pa.string())
    return pc.binary_join_element_wise(
        pa.array([";", "|", ","]).take(delimiter_indices), ids, ""
    )


def _token_spans(
    tokenizer: SpanTokenizer, ids: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Compute each token's byte range in its text. The tokens must decode exactly to the texts."""
    byte_offsets = arrays.lengths_to_offsets(
        pc.binary_length(tokenizer.spellings).to_numpy()[ids]
    )
    text_starts = np.repeat(byte_offsets[offsets[:-1]], np.diff(offsets))
    spans = arrays.to_struct_array(
        id=ids,
        start=byte_offsets[:-1] - text_starts,
        stop=byte_offsets[1:] - text_starts,
    )
    return arrays.to_list_array(spans, offsets)
