"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The standard pattern matches contractions, then runs of letters, digits or other symbols with an
optional leading space, then whitespace. Each boundary depends on at most three neighbouring
characters, so all boundaries are found at once by comparing shifted arrays.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm import arrays

_LETTER, _DIGIT, _SIGN, _WHITE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LOOKAHEAD = 3


def split_pieces(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    """Return all pieces as bytes, and the piece count per text. A special token is one piece."""
    blocks = arrays.iter_blocks(texts, arrays.CHARACTER_BLOCK)
    pieces, counts = zip(
        *(_split_block(texts[block], special_tokens) for block in blocks), strict=True
    )
    return pa.concat_arrays(pieces), np.concatenate(counts)


def _character_class(character: str) -> int:
    """Classify a character with `tokenizers`, since Python may use a different Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _WHITE


def _split_block(
    texts: pa.Array, special_tokens: Sequence[str]
) -> tuple[pa.Array, np.ndarray]:
    code_points, offsets = arrays.code_points(texts)
    num_chars = len(code_points)
    code_points = np.append(code_points, [0] * _LOOKAHEAD)
    char_classes = arrays.map_characters(code_points, _character_class, np.uint8)
    special_spans = _special_spans(texts, offsets, special_tokens)
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[offsets] = is_boundary[special_spans] = True

    # Split off the last character of a whitespace run. Only a space merges into the next piece.
    starts = arrays.run_start_mask(char_classes)
    is_whitespace = char_classes == _WHITE
    is_last_whitespace = is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
    starts[:-1] |= is_last_whitespace
    starts[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))
    starts |= is_boundary

    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_boundary[matches + i]
            ]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True

    for start, stop in special_spans:
        starts[start + 1 : stop] = False

    piece_offsets = np.flatnonzero(starts[: num_chars + 1])
    data, _ = arrays.byte_values(texts)
    byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    return arrays.to_binary_array(data, byte_offsets[piece_offsets]), np.diff(
        np.searchsorted(piece_offsets, offsets)
    )


def _special_spans(
    texts: pa.Array, offsets: np.ndarray, special_tokens: Sequence[str]
) -> np.ndarray:
    spans = []
    if special_tokens:
        pattern = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        joined = "".join(texts.to_pylist())
        for start, stop in pairwise(offsets.tolist()):
            spans += (match.span() for match in pattern.finditer(joined, start, stop))
    return np.array(spans, np.int64).reshape(-1, 2)
