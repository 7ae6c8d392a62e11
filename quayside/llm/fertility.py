"""Tokenizer fertility metrics, which measure how well public vocabularies cover a text.

These vocabularies are trained on natural language, so they split prose into long, varied tokens.
Garbled text, tables and keyword lists produce short tokens, single bytes or a few repeated tokens.
"""

import base64
import re
from collections.abc import Sequence
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from quayside.llm import arrays

METRICS = ("chars_per_token", "fallback_share", "token_entropy")


class Vocabulary(Protocol):
    """A tokenizer that encodes words independently. `is_fallback` flags byte-fallback tokens."""

    name: str
    is_fallback: np.ndarray

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        """Encode each word as if it were preceded by a space."""


class PieceVocabulary:
    """A SentencePiece model with byte fallback for out-of-vocabulary characters."""

    def __init__(self, path: str) -> None:
        self.name = Path(path).stem
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        token_ids = range(len(model))
        self.is_fallback = np.array(
            [model.is_byte(i) or model.is_unknown(i) for i in token_ids]
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        return pa.array(
            self._model.encode(list(words), num_threads=1), pa.list_(pa.int32())
        )


class RankVocabulary:
    """A byte-level BPE from a tiktoken rank file. Tokens that split a character count as fallback."""

    def __init__(self, path: str) -> None:
        self.name = Path(path).stem
        lines = (line.split() for line in Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = sorted(ranks, key=ranks.get)
        self._encoding = tiktoken.Encoding(
            self.name, pat_str=" ?[^ ]+", mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.array([len(token) for token in tokens])
        self.is_fallback = np.array(
            [t.decode(errors="ignore").encode() != t for t in tokens]
        )

    def encode(self, words: Sequence[str]) -> pa.ListArray:
        text = " ".join(["", *words])
        tokens = np.array(self._encoding.encode_ordinary(text), np.int32)
        data = np.frombuffer(text.encode() + b" ", np.uint8)
        is_word_start = data[arrays.lengths_to_offsets(self._lengths[tokens])] == ord(
            " "
        )
        return arrays.to_list_array(tokens, np.flatnonzero(is_word_start))


def column_names(vocabulary: Vocabulary) -> list[str]:
    """Return the output column names for a vocabulary's `METRICS`."""
    return [f"{re.sub(r'\W', '_', vocabulary.name)}_{name}" for name in METRICS]


def compute_metrics(
    words: arrays.Words, char_counts: np.ndarray, vocabulary: Vocabulary
) -> dict[str, pa.Array]:
    """Compute `METRICS` from each text's `words` and `char_counts`. Texts with no words get null.

    Entropy is the order-2 Rényi (collision) entropy in bits: the negative log probability that two
    of the text's tokens are equal. Unlike Shannon entropy, its estimate does not grow with length.
    """
    encoded = vocabulary.encode(words.vocabulary.to_numpy(zero_copy_only=False)).take(
        words.ids
    )
    tokens = encoded.values.to_numpy()
    offsets = encoded.offsets.to_numpy()[words.offsets]
    vocab_size = len(vocabulary.is_fallback)
    token_counts = np.diff(offsets).astype(float)

    doc_token_keys = np.sort(arrays.segment_ids(offsets) * vocab_size + tokens)
    run_starts = np.flatnonzero(arrays.run_start_mask(doc_token_keys))
    freqs = np.diff(run_starts, append=len(doc_token_keys))
    equal_pairs = np.bincount(
        doc_token_keys[run_starts] // vocab_size, freqs * (freqs - 1), len(token_counts)
    )

    metrics = (
        char_counts / np.maximum(token_counts, 1),
        arrays.segment_sums(vocabulary.is_fallback[tokens], offsets)
        / np.maximum(token_counts, 1),
        np.log2((token_counts * (token_counts - 1) + 1) / (equal_pairs + 1)),
    )
    columns = zip(column_names(vocabulary), metrics, strict=True)
    return {name: pa.array(values, mask=token_counts == 0) for name, values in columns}
