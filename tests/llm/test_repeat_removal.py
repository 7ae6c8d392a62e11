"""Tests for substring and suffix-array deduplication against brute-force window counting."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from quayside.llm import expected, queries, repeats
from quayside.llm.substring_dedup import Automaton, remove_repeated_words
from quayside.llm.suffix_array_dedup import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, collect_sorted_rows


def reference_repeated_spans(texts, window):
    """Yield each text's maximal spans covered by windows that occur more than once in the corpus."""
    starts = [range(len(text) - window + 1) for text in texts]
    counts = Counter(
        t[n : n + window] for t, ns in zip(texts, starts, strict=True) for n in ns
    )
    for text, positions in zip(texts, starts, strict=True):
        spans = []
        for n in (n for n in positions if counts[text[n : n + window]] > 1):
            start = spans.pop()[0] if spans and n <= spans[-1][1] else n
            spans.append((start, n + window))
        yield spans


def reference_remove_spans(text, spans):
    removed = {n for span in spans for n in range(*span)}
    return [token for n, token in enumerate(text) if n not in removed]


def generate_edge_case_rows():
    """Build rows with duplicates, partially shared passages, internal repeats, nulls and blanks."""
    rng = random.Random(0)
    passage = generate_words(1, 120)
    near_match = generate_words(2, 35)
    long_words = generate_words(3, 60_000)
    texts = [
        *(
            generate_words(n + 10, rng.randrange(40))
            + passage[rng.randrange(30) : -rng.randrange(1, 60)]
            + generate_words(n + 100, rng.randrange(40))
            for n in range(40)
        ),
        *(
            ["x", *near_match[:34], "y"],
            ["z", *near_match[:34]],
            generate_words(4, 35),
            ["q", *generate_words(4, 35)],
        ),
        *(passage[:20], passage[20:40], generate_words(5, 50) * 2),
        *(["la"] * 35, ["di"] * 36, ["a", "b"] * 900),
        *(
            long_words + long_words[100:300],
            ["-" * 200],
            ["=" * 201],
            ["." * 50_000],
            generate_words(6, 3000, 2),
        ),
    ]
    separators = [" ", "\n", " \t\x0b"]
    rows = [(n, rng.choice(separators).join(words)) for n, words in enumerate(texts, 1)]
    duplicate, first, second = (" ".join(generate_words(n, 70)) for n in (7, 8, 9))
    return [
        *rows,
        *(
            (-1, None),
            (-2, ""),
            (-3, " \r\n"),
            (-4, duplicate),
            (-4, duplicate),
            (0, "a\u00a0b\x1cc"),
        ),
        *(
            (-5, first),
            (-5, " ".join(passage)),
            (None, second),
            (None, " ".join(passage[5:])),
        ),
    ]


def test_remove_repeated_words_matches_reference(spark):
    rows = generate_edge_case_rows()
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    expected_rows = [
        (
            doc_id,
            len(words),
            spans,
            b" ".join(reference_remove_spans(words, spans)).decode(),
            "extra",
        )
        for (doc_id, _), words, spans in zip(
            rows, texts, reference_repeated_spans(texts, 35), strict=True
        )
    ]
    result = remove_repeated_words(
        create_docs_df(spark, rows), shard_bytes=4000, crowd=6
    )
    assert_same_rows(
        result["doc_id", "n_words", "spans", "kept_text", "`a.b`"].collect(),
        expected_rows,
    )


def test_remove_repeated_bytes_matches_reference(spark, at_scale):
    rows = generate_edge_case_rows()
    texts = [(text or "").encode() for _, text in rows]
    expected_rows = [
        (doc_id, spans, bytes(reference_remove_spans(data, spans)), "extra")
        for (doc_id, _), data, spans in zip(
            rows, texts, reference_repeated_spans(texts, 200), strict=True
        )
    ]
    result = remove_repeated_bytes(
        create_docs_df(spark, rows), shard_bytes=20_000, crowd=6
    )
    assert_same_rows(
        result["doc_id", "spans", "kept_bytes", "row"].collect(), expected_rows
    )


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(create_docs_df(spark, [])).collect() == []


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    passage = generate_words(0, 30)
    rows = [
        (n, " ".join(generate_words(n, 40) + passage + generate_words(-n, 40, 999)))
        for n in range(1, 2001)
    ]
    sizes = []

    def record_shard_sizes(shards):
        sizes.extend(
            sum(len(p.content) for p in shard.passages) for shard in shards.collect()
        )
        return spark.createDataFrame([], repeats.SEARCH_RESULT_SCHEMA)

    repeats.with_repeated_spans(
        create_docs_df(spark, rows),
        repeats.WORDS,
        35,
        record_shard_sizes,
        5000,
        crowd=20,
    )
    assert max(sizes, default=0) < 20_000


def test_heavily_duplicated_row_is_searched_once_without_partition_skew(
    spark, at_scale, monkeypatch
):
    def passages_spy(texts, *args):
        input_counts.append(texts.count())
        return original_passages(texts, *args)

    input_counts = []
    original_passages = repeats._passages
    monkeypatch.setattr(repeats, "_passages", passages_spy)
    texts = {
        0: generate_words(0, 50),
        1: generate_words(1, 9) + generate_words(0, 50)[:40],
        2: generate_words(2, 50),
    }
    rows = [(doc_id, " ".join(texts[doc_id])) for doc_id in [1, 2, *[0] * 3000]]
    result = remove_repeated_words(create_docs_df(spark, rows).repartition(16))
    actual = collect_sorted_rows(result.select("doc_id", "spans", spark_partition_id()))
    assert [spans for _, spans, _ in actual] == [*[[(0, 50)]] * 3000, [(9, 49)], []]
    assert (
        input_counts[0] == 3
        and max(Counter(partition_id for *_, partition_id in actual).values()) < 2000
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=12), st.integers(1, 2)),
        min_size=1,
    )
)
def test_matching_statistics_returns_longest_repeat_ending_at_each_word(text_counts):
    texts, copies = zip(*text_counts, strict=True)
    substring_counts = Counter(
        text[a:b]
        for text, n in text_counts
        for b in range(len(text) + 1)
        for a in [*range(b)] * n
    )
    expected_lengths = [
        max((b - a for a in range(b) if substring_counts[text[a:b]] > 1), default=0)
        for text in texts
        for b in range(1, len(text) + 1)
    ]
    encoded = [" ".join(text).encode() for text in texts]
    automaton = Automaton.of_repeats(pa.array(encoded), np.array(copies))
    assert (
        automaton.matching_statistics([text.split() for text in encoded]).tolist()
        == expected_lengths
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 7, 256]), min_size=1, max_size=90), st.integers(1, 70)
)
def test_lcp_array_matches_sorted_rotations(symbols, limit):
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text, limit)
    rotations = [(symbols * (limit + 1))[n : n + limit] for n in suffix_array]
    expected_lcp = [
        next((n for n in range(limit) if a[n] != b[n]), limit)
        for a, b in zip(rotations, rotations[1:], strict=False)
    ]
    assert rotations == sorted(rotations)
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == [
        0,
        *expected_lcp,
        0,
    ]


def test_suffix_array_sorts_text_too_long_for_packed_keys():
    text = np.random.default_rng(0).integers(0, 256, 2_300_000).astype(np.uint8)
    data = text.tobytes() * 2
    prefixes = [data[n : n + 9] for n in build_suffix_array(text, 9)[:50_000]]
    assert prefixes == sorted(prefixes)


def test_substring_job_matches_reference_sql(sample):
    rows = sample.check(queries.substring_dedup, expected.SUBSTRING_DEDUP)
    assert any(0 < row.n_removed < row.n_words for row in rows)


def test_suffix_array_job_matches_reference(sample):
    ids, texts = zip(
        *sample.sql("SELECT doc_id, encode(text) FROM documents"), strict=True
    )
    expected_rows = []
    for doc_id, data, spans in zip(
        ids, texts, reference_repeated_spans(texts, 200), strict=True
    ):
        deduplicated = bytes(reference_remove_spans(data, spans))
        counts = len(data), len(data) - len(deduplicated), len(spans)
        expected_rows.append((doc_id, *counts, sha256(deduplicated).hexdigest()))
    assert_same_rows(sample.run(queries.suffix_array_dedup), expected_rows)
