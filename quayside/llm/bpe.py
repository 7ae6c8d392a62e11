"""Byte-level BPE that tokenizes greedily and validates the result instead of replaying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe 2023). Words are therefore tokenized by longest match,
all adjacent pairs are validated at once, and only words with an incompatible pair fall back to
exact BPE. Each step runs on the distinct words in a batch of texts. No shuffle is required.
"""

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size

from quayside.llm import arrays
from quayside.llm.corpus import pack_rows, unpack_rows, sanitize_text
from quayside.llm.pieces import split_pieces

# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate((value for value in range(256) if value not in _PRINTABLE_BYTES), 0x100)
)

# Vectorized merging rescans each word on every merge, so longer words are merged individually.
_LONG_WORD = 256


def entry_bytes(entry: str) -> bytes:
    """Convert a byte-level vocabulary entry to its raw bytes."""
    return entry.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class Bpe:
    """A BPE tokenizer backed by flat tables: merge rules, token derivations and a token trie."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[Sequence[int]],
        special_tokens: Mapping[str, int],
    ) -> None:
        """Build the tables. `merges` lists (left, right, merged) token ids in rank order."""
        self._tokens = pa.array(tokens, pa.large_binary())
        self._specials = list(special_tokens)
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._byte_ids = np.array([token_to_id[bytes([value])] for value in range(256)])

        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._never = len(merged)
        self._pairs = pd.Index(left * len(tokens) + right)
        self._joined = merged
        self._made_at, self._left, self._right = np.full((3, len(tokens)), -1)
        ranks = np.arange(len(merged))
        self._made_at[merged], self._left[merged], self._right[merged] = (
            ranks,
            left,
            right,
        )
        max_part_ranks = np.maximum(self._made_at[left], self._made_at[right])
        if np.any(self._made_at[merged] != ranks) or np.any(max_part_ranks >= ranks):
            raise ValueError("every token must be made by one merge of earlier tokens")

        # Exclude tokens that BPE can never produce from greedy matching.
        _, offsets = self._merge(*arrays.byte_values(self._tokens))
        reachable_ids = [
            *np.flatnonzero(np.diff(offsets) == 1),
            *special_tokens.values(),
        ]
        self._trie, self._token_at = _trie(
            {tokens[token_id]: token_id for token_id in reachable_ids}
        )

    @classmethod
    def from_file(cls, path: str) -> "Bpe":
        """Load a byte-level BPE from a JSON file in the `tokenizers` library's format."""
        config = json.loads(Path(path).read_text("utf-8"))
        _require_byte_level(config)
        vocab = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: text.encode() for text, token_id in special_tokens.items()
        }
        for text in vocab.keys() - special_tokens.keys():
            id_to_token[vocab[text]] = entry_bytes(text)
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        return cls(
            [id_to_token[token_id] for token_id in range(len(id_to_token))],
            merges,
            special_tokens,
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each full text as token ids, mapping special token strings to their ids.

        Null or empty text yields no tokens. Invalid UTF-8 is replaced with U+FFFD.
        """
        encode_udf = arrays.blockwise_udf(
            self.encode_texts, "array<int>", arrays.WORD_BLOCK
        )
        return encode_udf(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
        is replaced with U+FFFD.
        """
        return arrays.blockwise_udf(
            self.decode_lists, "string", arrays.CHARACTER_BLOCK
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return `token_ids` and `decoded_text` together; nesting the two calls would encode twice."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_texts(texts)
            return arrays.to_struct_array(
                token_ids=ids, decoded_text=self.decode_lists(ids)
            )

        schema = "token_ids array<int>, decoded_text string"
        return arrays.blockwise_udf(encode_and_decode, schema, arrays.WORD_BLOCK)(
            sanitize_text(text)
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode one batch of texts. See `encode`."""
        pieces, counts = split_pieces(texts, self._specials)
        pieces = pieces.dictionary_encode()
        encoded = self._encode_words(pieces.dictionary).take(pieces.indices)
        return arrays.to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[arrays.lengths_to_offsets(counts)],
        )

    def decode_lists(self, ids: pa.ListArray) -> pa.Array:
        """Decode one batch of token id lists. See `decode`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        data, offsets = arrays.byte_values(self._tokens.take(flat_ids[is_known]))
        row_offsets = arrays.lengths_to_offsets(is_known)[
            arrays.lengths_to_offsets(ids.value_lengths().fill_null(0))
        ]
        texts = arrays.to_binary_array(data, offsets[row_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding each token pair's bytes yields the same two tokens.

        Merges are undone in reverse rank order. A pair is incompatible if, at any point, the two
        subtokens at its boundary would have merged before the merge that was just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pair_indices):
            has_conflict = self._rank(left, right) < rank_limit
            is_compatible[pair_indices[has_conflict]] = False
            left_rank = self._made_at[left]
            right_rank = self._made_at[right]
            active = np.flatnonzero(
                ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            )
            # Equal-rank merges apply left to right, so on a tie the right token is split first.
            split_left = left_rank > right_rank
            rank_limit = np.where(split_left, left_rank, right_rank + 1)[active]
            left = np.where(split_left, self._right[left], left)[active]
            right = np.where(split_left, right, self._left[right])[active]
            pair_indices = pair_indices[active]
        return is_compatible

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        candidates, offsets = self._propose(*arrays.byte_values(words))
        word_ids = arrays.segment_ids(offsets)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_ids = word_ids[
            pair_starts[
                ~self.compatible(candidates[pair_starts], candidates[pair_starts + 1])
            ]
        ]
        failed_ids = failed_ids[arrays.run_start_mask(failed_ids)]

        is_long = pc.binary_length(words).to_numpy()[failed_ids] > _LONG_WORD
        short_ids = failed_ids[~is_long]
        long_ids = failed_ids[is_long]
        merged, merged_offsets = self._merge(*arrays.byte_values(words.take(short_ids)))
        encodings = [
            arrays.to_list_array(candidates.astype(np.int32), offsets),
            arrays.to_list_array(merged.astype(np.int32), merged_offsets),
            pa.array(
                map(self._merge_by_heap, words.take(long_ids).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        encoding_indices = np.arange(len(words))
        encoding_indices[np.append(short_ids, long_ids)] = len(words) + np.arange(
            len(failed_ids)
        )
        return pa.concat_arrays(encodings).take(encoding_indices)

    def _propose(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_matches, match_ends = np.empty((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        length = 0
        while len(starts):
            nodes = self._trie.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            tokens = self._token_at[nodes]
            hits = np.flatnonzero(tokens >= 0)
            match_starts = starts[hits]
            longest_matches[match_starts], match_ends[match_starts] = (
                tokens[hits],
                match_starts + length,
            )
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(data), bool)
        cursors = offsets[:-1]
        while len(cursors):
            is_token_start[cursors] = True
            next_starts = match_ends[cursors]
            cursors = next_starts[next_starts < word_ends[cursors]]
        return (
            longest_matches[is_token_start],
            arrays.lengths_to_offsets(is_token_start)[offsets],
        )

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE, applying each unfinished word's lowest-rank merge on every iteration."""
        tokens = self._byte_ids[data]
        word_ids = arrays.segment_ids(offsets)
        positions = np.arange(len(data))
        ranks = self._rank(tokens, np.roll(tokens, -1))
        result = np.full(len(data), -1)
        while len(tokens):
            word_starts = np.flatnonzero(arrays.run_start_mask(word_ids))
            ranks[word_starts - 1] = self._never
            min_ranks = np.minimum.reduceat(ranks, word_starts).repeat(
                np.diff(word_starts, append=len(ranks))
            )
            is_active = min_ranks < self._never
            result[positions[~is_active]] = tokens[~is_active]

            # When pairs overlap, as in "aaaa", merge every other one.
            pair_starts = np.flatnonzero(is_active & (ranks == min_ranks))
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
            )
            pair_starts = pair_starts[(pair_starts - run_starts) % 2 == 0]
            tokens[pair_starts] = self._joined[ranks[pair_starts]]
            ranks[pair_starts], is_active[pair_starts + 1] = -1, False

            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate([merged - 1, merged])
            ranks[stale] = self._rank(
                tokens[stale], tokens.take(stale + 1, mode="wrap")
            )
        return result[result >= 0], arrays.lengths_to_offsets(result >= 0)[offsets]

    def _merge_by_heap(self, word: bytes) -> list[int]:
        """Run exact BPE on one word using a linked list of tokens and a heap of candidate pairs."""
        tokens = [*self._byte_ids[list(word)].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = [*range(1, len(tokens)), -1]
        heap = []

        def push_pair(pos: int) -> None:
            pair = tokens[pos], tokens[next_pos[pos]]
            if pair in self._merges:
                heapq.heappush(heap, (*self._merges[pair], pos, pair))

        for pos in range(len(word)):
            push_pair(pos)
        while heap:
            _, merged, pos, pair = heapq.heappop(heap)
            if pair == (tokens[pos], tokens[right := next_pos[pos]]):
                tokens[pos], tokens[right] = merged, None
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token for token in tokens if token is not None]

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each mergeable pair to its rank and merged token id."""
        pairs = (
            divmod(pair_key, len(self._tokens)) for pair_key in self._pairs.tolist()
        )
        return dict(zip(pairs, enumerate(self._joined.tolist()), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left * len(self._tokens) + right)
        return np.where(ranks < 0, self._never, ranks)


def with_tokens(docs: DataFrame, bpe: Bpe) -> DataFrame:
    """Tokenize `text` and add the `token_ids`, `n_tokens` and `decoded_text` columns.

    All rows are preserved, including duplicates, and existing columns with those names are replaced.
    Null, empty and long texts are handled as in `Bpe.encode`. Empty input yields an empty result.
    """
    return unpack_rows(
        pack_rows(docs, encoded=bpe.round_trip("text")),
        token_ids=col("encoded.token_ids"),
        n_tokens=size("encoded.token_ids").cast("bigint"),
        decoded_text=col("encoded.decoded_text"),
    )


def _trie(token_to_id: Mapping[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie as edges (`node << 8 | byte`) and per-node token ids. Edge n leads to node n + 1."""
    edges, node_tokens = {}, [-1]
    for token, token_id in token_to_id.items():
        node = 0
        for byte in token:
            node = edges.setdefault(node << 8 | byte, len(node_tokens))
            if node == len(node_tokens):
                node_tokens.append(-1)
        node_tokens[node] = token_id
    return pd.Index(list(edges)), np.array(node_tokens)


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only a plain byte-level BPE with the usual split pattern is supported"
        )
