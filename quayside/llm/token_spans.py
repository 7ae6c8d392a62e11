"""Exact token byte offsets, derived from the spans that tokenizer libraries report.

Both libraries align spans to character boundaries. When a character is split across tokens,
`tokenizers` assigns its full span to each of them. SentencePiece assigns that span to the last
fallback byte and an empty span to the others. These *coarse* offsets are exact for tokens that
start on a character boundary. A token that starts mid-character begins where the decoded bytes of
the preceding tokens end.
"""

import json
import re
from collections.abc import Iterable
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from quayside.llm import arrays
from quayside.llm.bpe import entry_bytes

PIECE_SPACE = "▁"


class Tokens(NamedTuple):
    """Token `ids` and their byte offsets (`starts`) in the concatenated texts."""

    ids: np.ndarray
    starts: np.ndarray


class SpanTokenizer(Protocol):
    """A tokenizer that reports spans. `spellings` holds the decoded bytes of each token ID."""

    spellings: pa.Array

    def coarse_tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize space-prefixed texts, rounding offsets down to character boundaries."""


class ByteLevelTokenizer:
    """A byte-level tokenizer in the `tokenizers` format. Treats special tokens as plain text."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text("utf-8"))
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "only a byte-level tokenizer with the usual split is supported"
            )
        overrides = {
            "added_tokens": [],
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = tokenizer = Tokenizer.from_str(json.dumps(spec | overrides))
        entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.spellings = _to_binary_array([entry_bytes(entry) for entry in entries])

    def coarse_tokens(self, texts: pa.Array) -> Tokens:
        strings = [text.decode() for text in texts.to_pylist()]
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in strings
        )
        ids, char_offsets, text_indices = _joined(
            (encoding.ids, encoding.offsets) for encoding in encodings
        )
        char_offsets += arrays.lengths_to_offsets(list(map(len, strings)))[text_indices]
        char_to_byte = np.flatnonzero(_is_utf8_start_byte(arrays.byte_values(texts)[0]))
        return Tokens(ids, char_to_byte[char_offsets])


class PieceTokenizer:
    """A SentencePiece model that adds its own leading space to each text."""

    def __init__(self, path: str) -> None:
        self._model = model = sentencepiece.SentencePieceProcessor(model_file=path)

        def decode_token(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            if model.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(PIECE_SPACE, " ").encode()

        self.spellings = _to_binary_array(
            [decode_token(token_id) for token_id in range(len(model))]
        )

    def coarse_tokens(self, texts: pa.Array) -> Tokens:
        unprefixed_texts = (text[1:] for text in texts.to_pylist())
        mappings = (
            self._model.encode(text, return_type="offset_mapping")
            for text in unprefixed_texts
        )
        ids, starts, text_indices = _joined(
            (mapping["ids"], mapping["offsets"]) for mapping in mappings
        )
        # The reported spans exclude the leading space, which belongs to the first token.
        starts += ~arrays.run_start_mask(text_indices)
        return Tokens(ids, arrays.byte_values(texts)[1][text_indices] + starts)


def tokenize_with_offsets(tokenizer: SpanTokenizer, texts: pa.Array) -> Tokens:
    """Tokenize space-prefixed UTF-8 texts and compute the exact byte offset of each token."""
    ids, coarse_starts = tokenizer.coarse_tokens(texts)
    decoded, offsets = arrays.byte_values(tokenizer.spellings.take(ids))
    is_char_aligned = _is_utf8_start_byte(decoded[offsets[:-1]])
    last_aligned = np.maximum.accumulate(
        np.where(is_char_aligned, np.arange(len(ids)), 0)
    )
    return Tokens(
        ids, coarse_starts[last_aligned] + offsets[:-1] - offsets[last_aligned]
    )


def _joined(
    encodings: Iterable[tuple[list, list]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-text IDs and spans into arrays of token IDs, span starts and text indices."""
    ids, starts, text_offsets = [], [], [0]
    for token_ids, spans in encodings:
        ids += token_ids
        starts += map(itemgetter(0), spans)
        text_offsets.append(len(ids))
    return (
        np.array(ids, np.int32),
        np.array(starts, np.int64),
        arrays.segment_ids(np.array(text_offsets)),
    )


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _to_binary_array(tokens: list[bytes]) -> pa.Array:
    if any(re.search(r"\S ", token.decode(errors="ignore")) for token in tokens):
        raise ValueError(
            "tokens that reach from one word into the next are not supported"
        )
    return pa.array(tokens, pa.large_binary())
