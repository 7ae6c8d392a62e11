"""Test BPE encoding and decoding against the `tokenizers` library."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.bpe import Bpe, with_tokens
from quayside.llm.corpus import vocabulary_file
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, create_df, collect_sorted_rows

FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "S",
        "a",
        "aa",
        "the",
        "é",
        "語",
        "1",
        "²",
        "!",
        "<",
        "|>",
        "\0",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\x1c",
        "\x85",
        "\u0301",
        "😀",
        "<|endoftext|>",
        "<|endof",
    ),
]


@pytest.fixture(scope="module")
def bpe():
    return Bpe.from_file(vocabulary_file(queries.BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file(queries.BPE_FILE))


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_library_and_round_trips(bpe, library, texts):
    encoded = bpe.encode_texts(pa.array(texts))
    assert encoded.to_pylist() == encode_with_library(library, texts)
    assert bpe.decode_lists(encoded).to_pylist() == texts


def test_tokens_are_compatible_iff_reencoding_preserves_pair(bpe, library):
    left, right = np.random.default_rng(0).integers(0, 2000, (2, 20_000))
    right[:2000] = left[:2000]
    pairs = list(zip(left.tolist(), right.tolist(), strict=True))
    reencoded = (
        library.model.tokenize("".join(map(library.id_to_token, pair)))
        for pair in pairs
    )
    expected = [
        tuple(token.id for token in tokens) == pair
        for tokens, pair in zip(reencoded, pairs, strict=True)
    ]
    assert bpe.compatible(left, right).tolist() == expected
    assert 0.1 < np.mean(expected) < 0.99


def test_does_not_emit_token_unreachable_by_merges():
    tokens = [bytes([value]) for value in range(256)] + [b"bc", b"ab", b"abc"]
    toy_bpe = Bpe(tokens, [(98, 99, 256), (97, 98, 257), (257, 99, 258)], {})
    assert toy_bpe.encode_texts(pa.array(["abc"])).to_pylist() == [[97, 256]]


def test_encodes_edge_case_rows_without_truncation(spark, bpe, library):
    long_word = "".join(np.random.default_rng(0).choice(list("acgt"), 30_000))
    texts = [
        None,
        "",
        "a b",
        "a b",
        " ".join(generate_words(0, 500_000)),
        long_word,
        "=" * 50_001,
    ]
    encoded_df = with_tokens(
        create_docs_df(spark, [(None, text) for text in texts]), bpe
    )
    rows = encoded_df.select(
        "text", "token_ids", "n_tokens", bpe.decode("token_ids")
    ).collect()
    expected_ids = encode_with_library(library, [text or "" for text in texts])
    assert_same_rows(
        rows,
        [
            (text, ids, len(ids), text or "")
            for text, ids in zip(texts, expected_ids, strict=True)
        ],
    )
    assert with_tokens(create_docs_df(spark, []), bpe).collect() == []


def test_decoding_invalid_token_ids_matches_library(spark, bpe, library):
    id_lists = [None, [], [127], [64, None, -1, 60_000, 50256], [172, 253, 64]]
    decoded_df = create_df(
        spark, "ids array<int>", [(ids,) for ids in id_lists]
    ).select(bpe.decode("ids"))
    filtered_ids = (
        [token_id for token_id in ids or [] if token_id is not None and token_id >= 0]
        for ids in id_lists
    )
    expected = library.decode_batch(list(filtered_ids), skip_special_tokens=False)
    assert collect_sorted_rows(decoded_df) == sorted(zip(expected))


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Bpe.from_file(vocabulary_file("word_bpe_49k.json"))


def test_job_matches_library(sample, library):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    doc_ids, texts = zip(*sample.sql("SELECT doc_id, text FROM documents"), strict=True)
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in zip(
            doc_ids, texts, encode_with_library(library, texts), strict=True
        )
    ]
    assert_same_rows(sample.run(queries.bpe_round_trip), expected)
