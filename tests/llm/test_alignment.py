"""Test token alignment against a reference that encodes full texts and compares all token spans."""

import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate, batched, pairwise

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.alignment import Aligner, align_tokens, pair_counts, score_links
from quayside.llm.bpe import entry_bytes
from quayside.llm.corpus import vocabulary_file
from quayside.llm.token_spans import (
    ByteLevelTokenizer,
    PieceTokenizer,
    tokenize_with_offsets,
)
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *(
        "'",
        "s",
        "the",
        "ing",
        "é",
        "語",
        "𓀀",
        "😀",
        "1",
        "!",
        "\0",
        "\ufffd",
        "\u0301",
        "▁",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
        "\u3000",
        "\u180e",
        "\x1c",
        "\x85",
    ),
    *("<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


@pytest.fixture(scope="module")
def aligner():
    byte_tokenizer = ByteLevelTokenizer(vocabulary_file(queries.BPE_FILE))
    return Aligner(byte_tokenizer, PieceTokenizer(vocabulary_file(queries.PIECE_FILE)))


@cache
def libraries():
    tokenizer = Tokenizer.from_file(vocabulary_file(queries.BPE_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer, sentencepiece.SentencePieceProcessor(
        vocabulary_file(queries.PIECE_FILE)
    )


def piece_bytes(piece):
    byte_fallback = re.fullmatch("<0x(..)>", piece)
    return (
        bytes.fromhex(byte_fallback[1])
        if byte_fallback
        else piece.replace("▁", " ").encode()
    )


def tokenize_full_text(text):
    """Return a list of (token ID, start byte, stop byte) tuples for each tokenizer."""
    tokenizer, sp_model = libraries()
    bpe_encoding = tokenizer.encode(f" {text or ''}", add_special_tokens=False)
    piece_ids = sp_model.encode(text or "")
    pieces = map(sp_model.id_to_piece, piece_ids)
    encodings = [
        (bpe_encoding.ids, list(map(entry_bytes, bpe_encoding.tokens))),
        (piece_ids, list(map(piece_bytes, pieces))),
    ]
    if not text or any(
        b"".join(token_bytes) != f" {text}".encode() for _, token_bytes in encodings
    ):
        return [], []
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, token_bytes), initial=0))
            )
        ]
        for ids, token_bytes in encodings
    ]


def aligned_whole(text):
    tokens_a, tokens_b = tokenize_full_text(text)
    tokens_by_byte = [
        [token for token in tokens for _ in range(*token[1:])]
        for tokens in (tokens_a, tokens_b)
    ]
    link_counts = Counter(
        (token_a[0], token_b[0])
        for token_a, token_b in set(zip(*tokens_by_byte, strict=True))
    )
    shared_boundaries = {stop for *_, stop in tokens_a} & {
        stop for *_, stop in tokens_b
    }
    serialized = (
        "".join(
            f"{token_id}{' ' if stop in shared_boundaries else ','}"
            for token_id, _, stop in tokens
        )
        for tokens in (tokens_a, tokens_b)
    )
    groups = ";".join(map("|".join, zip(*map(str.split, serialized), strict=True)))
    pairs = sorted((*pair, count) for pair, count in link_counts.items())
    return (
        len(tokens_a),
        len(tokens_b),
        len(shared_boundaries),
        link_counts.total(),
        groups,
        pairs,
        tokens_a,
        tokens_b,
    )


def reference_alignment_scores(rows):
    alignments = [(doc_id, *aligned_whole(text)[:6]) for doc_id, text in rows]
    doc_counts = Counter(
        (a_id, b_id) for *_, pairs in alignments for a_id, b_id, _ in pairs
    )
    max_counts = defaultdict(int)
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for *fields, groups, pairs in alignments:
        n_best = sum(
            n_links
            for a_id, b_id, n_links in pairs
            if doc_counts[a_id, b_id] == max_counts[a_id]
        )
        yield *fields, n_best, sum(
            n_links * doc_counts[a_id, b_id] for a_id, b_id, n_links in pairs
        ), groups


def test_coarse_offsets_are_refined_within_multibyte_characters(aligner):
    texts = pa.array([" a 𓀀".encode()])
    for tokenizer in (aligner.a, aligner.b):
        assert tokenizer.coarse_tokens(texts).starts[-3:].tolist() == [3, 3, 3]
        assert tokenize_with_offsets(tokenizer, texts).starts[-3:].tolist() == [4, 5, 6]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_alignment_matches_full_text_reference(aligner, texts):
    def structs_to_tuples(value):
        return (
            [tuple(item.values()) for item in value]
            if isinstance(value, list)
            else value
        )

    batches = map(pa.array, batched(texts, 4))
    actual = pa.chunked_array(aligner.align_batches(batches)).to_pylist()
    assert [tuple(map(structs_to_tuples, row.values())) for row in actual] == list(
        map(aligned_whole, texts)
    )


def test_edge_case_scores_match_reference(spark, aligner, at_scale):
    texts = [
        None,
        "",
        " ",
        "a▁b",
        "twice",
        "twice",
        " ".join(generate_words(0, 100_000)),
        "=" * 50_001,
    ]
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    docs_df = create_docs_df(spark, rows)
    scored_df = score_links(align_tokens(docs_df, aligner))
    columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    ]
    assert_same_rows(
        collect_sorted_rows(scored_df, *columns), reference_alignment_scores(rows)
    )
    assert scored_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert score_links(align_tokens(create_docs_df(spark, []), aligner)).collect() == []


def test_counts_pairs_once_per_document_and_marks_all_ties_best(spark, aligner):
    aligned_df = align_tokens(
        create_docs_df(spark, [(1, "12 12 12"), (2, "12")]), aligner
    )
    counts_df = pair_counts(aligned_df)
    assert (
        collect_sorted_rows(counts_df, "a_id", "documents", "is_best")
        == [(1105, 2, True)] * 3
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteLevelTokenizer(vocabulary_file("word_bpe_49k.json"))


def test_job_matches_full_text_reference(sample):
    scores = reference_alignment_scores(
        sample.sql("SELECT doc_id, text FROM documents")
    )
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest())
        for *row, groups in scores
    ]
    assert_same_rows(sample.run(queries.token_alignment), expected)
