"""Tests for word statistics, tokenizer fertility metrics and their thresholds."""

import base64
import math
import random
import re
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from quayside.llm import arrays, fertility, quality, queries
from quayside.llm.corpus import WORD_PATTERN, vocabulary_file
from quayside.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.llm.corpora import create_docs_df, generate_words
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, lang string, text string"

ENGLISH = """
    the of and to in is that for it with as was on be by at this have from or one had not but what
    all were when we there can an your which their said if do will each about how up out them then
    many some so these would other into has more her two like him see time could no make than first
""".split()


@pytest.fixture(scope="module")
def vocabularies():
    return [
        fertility.PieceVocabulary(vocabulary_file(queries.PIECE_FILE)),
        fertility.RankVocabulary(vocabulary_file(queries.RANK_FILE)),
    ]


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        n + k for n, gram in enumerate(trigrams) if counts[gram] > 1 for k in range(3)
    }
    return (
        *(len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))),
        *(len(lines) - len(set(lines)), len(repeated)),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_counts_match_reference_on_edge_cases(spark, vocabularies):
    half_repeated = " ".join(generate_words(1, 13) * 2 + generate_words(2, 26))
    texts = [
        *(
            None,
            "",
            " \n \n",
            "a a a a",
            "a a a a",
            "x\r\nx\nx\n \n \nx ",
            "<é>| \x1c #😀\x0bb",
        ),
        *(half_repeated, half_repeated.rpartition(" ")[0], "a b", "c a b c"),
        *("z" * 300_000, "\n".join(generate_words(3, 200_000))),
    ]
    docs = create_docs_df(spark, [(None, None, text) for text in texts], SCHEMA)
    result = evaluate_quality(docs, vocabularies)
    assert_same_rows(
        collect_sorted_rows(result, *COUNT_COLUMNS, "base_failed"),
        [reference_quality_metrics(t or "") for t in texts],
    )
    assert (
        evaluate_quality(create_docs_df(spark, [], SCHEMA), vocabularies).collect()
        == []
    )


def test_piece_vocabulary_metrics_match_full_text_encoding(vocabularies):
    text = "The fertility of a tokenizer, of a made-up one: 𓀀 and 語 and the end"
    model = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary_file(queries.PIECE_FILE)
    )
    tokens = model.encode(text)
    num_chars = len(text.replace(" ", ""))
    equal_pairs = sum(n * (n - 1) for n in Counter(tokens).values())
    words = arrays.split_words(pa.array(["", text]))
    metrics = fertility.compute_metrics(
        words, np.array([0, num_chars]), vocabularies[0]
    )
    assert [values.to_pylist() for values in metrics.values()] == [
        [None, num_chars / len(tokens)],
        [None, 4 / len(tokens)],
        [
            None,
            pytest.approx(
                math.log2((len(tokens) ** 2 - len(tokens) + 1) / (equal_pairs + 1))
            ),
        ],
    ]


def test_rank_vocabulary_metrics_match_naive_bpe(vocabularies):
    text = f"{'information' * 100} a 𓀀語 b {'z' * 999} é"
    lines = Path(vocabulary_file(queries.RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    tokens = []
    for word in text.split():
        parts = [bytes([byte]) for byte in f" {word}".encode()]
        while candidates := ranks.keys() & (
            pairs := [a + b for a, b in pairwise(parts)]
        ):
            n = pairs.index(min(candidates, key=ranks.get))
            parts[n : n + 2] = [pairs[n]]
        tokens += parts

    num_chars = len(text.replace(" ", ""))
    num_partial_tokens = sum("\ufffd" in t.decode(errors="replace") for t in tokens)
    metrics = fertility.compute_metrics(
        arrays.split_words(pa.array([text])), num_chars, vocabularies[1]
    )
    assert [v[0].as_py() for v in metrics.values()][:2] == [
        num_chars / len(tokens),
        num_partial_tokens / len(tokens),
    ]


# Generators for synthetic English, Amharic and gibberish text.
def generate_english_text(rng):
    return " ".join(rng.choices(ENGLISH, k=200))


def generate_text_from_letters(rng, letters):
    return " ".join("".join(rng.choices(letters, k=5)) for _ in range(200))


def test_thresholds_use_language_with_script_fallback(spark, vocabularies):
    rng = random.Random(0)
    ethiopic = [chr(code_point) for code_point in range(0x1200, 0x1240)]
    cases = [
        ("am", generate_text_from_letters(rng, ethiopic), True),
        (None, generate_text_from_letters(rng, ethiopic), True),
        ("en", generate_text_from_letters(rng, ethiopic), False),
        ("rare", generate_english_text(rng), True),
        ("rare", generate_text_from_letters(rng, "qxzjkvw"), False),
        ("en", generate_english_text(rng).replace(" ", " | "), False),
        (None, generate_text_from_letters(rng, "αβγδεζηθικλμνξοπρστυφχψω"), True),
        (None, generate_text_from_letters(rng, "αβγδεζ"), False),
    ]
    peers = [(-1, "en", generate_english_text(rng)) for _ in range(25)]
    peers += [(-1, "am", generate_text_from_letters(rng, ethiopic)) for _ in range(25)]
    docs = create_docs_df(
        spark, peers + [(n, *case[:2]) for n, case in enumerate(cases)], SCHEMA
    )
    actual = set(
        collect_sorted_rows(evaluate_quality(docs, vocabularies), "doc_id", "kept")
    )
    assert actual == {(-1, True), *((n, case[2]) for n, case in enumerate(cases))}


@pytest.mark.parametrize("peers", [0, 18, 19])
def test_rejects_gibberish_in_small_language_groups(spark, vocabularies, peers):
    rng = random.Random(peers)
    rare_cjk_chars = [chr(code_point) for code_point in range(0x3400, 0x3800)]
    rows = [(1, "en", generate_english_text(rng)) for _ in range(peers)] + [
        (0, "en", generate_text_from_letters(rng, "qxzjkvw"))
    ]
    rows += [
        (0, "zh", generate_text_from_letters(rng, rare_cjk_chars)) for _ in range(19)
    ]
    result = evaluate_quality(create_docs_df(spark, rows, SCHEMA), vocabularies)
    assert (
        collect_sorted_rows(result, "doc_id", "kept")
        == [(0, False)] * 20 + [(1, True)] * peers
    )


def test_script_detection_breaks_ties_alphabetically(vocabularies):
    metrics = quality.measure_texts(pa.array(["ab αβ", "abc αβ", "12"]), vocabularies)
    assert metrics.field("script").to_pylist() == ["GREEK", "LATIN", None]


def reference_thresholds(values, kind):
    values = sorted(round(100 * value) / 100 for value in values)
    q1, median, q3 = (values[math.ceil(len(values) * n / 4) - 1] for n in (1, 2, 3))
    margin = 6 * min(median - q1, q3 - median) / 0.6745
    min_below, min_above = {"chars_per_token": (median / 4, median / 2)}.get(
        kind, (1, 0.1)
    )
    return {
        "low": median - max(margin, min_below),
        "high": median + max(margin, min_above),
    }


def reference_quality_filter(rows, lang_by_id):
    """Yield the IDs of rows that pass the base rules and have every metric within its thresholds."""
    valid_rows = [row for row in rows if not row.base_failed]
    for lang, script in {(lang_by_id[row.doc_id], row.script) for row in valid_rows}:
        lang_rows = [row for row in valid_rows if lang_by_id[row.doc_id] == lang]
        script_rows = [row for row in valid_rows if row.script == script]
        passing_rows = [row for row in lang_rows if row.script == script]
        weighted_groups = [
            (script_rows, max(len(script_rows) - len(lang_rows), 0)),
            (lang_rows, len(lang_rows)),
        ]
        script_type = [
            script in quality.LETTER_SCRIPTS,
            script in quality.BYTE_SCRIPTS,
            True,
        ].index(True)
        for name, kind in zip(
            rows[0].__fields__[-6:], fertility.METRICS * 2, strict=True
        ):
            for bound, defaults in quality.DEFAULT_BOUNDS[kind].items():
                threshold = defaults[script_type]
                for group_rows, weight in weighted_groups:
                    group_threshold = reference_thresholds(
                        [row[name] for row in group_rows], kind
                    )[bound]
                    threshold = (weight * group_threshold + 20 * threshold) / (
                        weight + 20
                    )
                passing_rows = [
                    r
                    for r in passing_rows
                    if (
                        r[name] >= threshold if bound == "low" else r[name] <= threshold
                    )
                ]
        yield from (row.doc_id for row in passing_rows)


def test_job_matches_reference_and_labels(sample):
    rows = {row.doc_id: row for row in sample.run(queries.quality_rules)}
    texts = sample.sql("SELECT doc_id, text FROM documents")
    assert_same_rows(
        (row[:7] for row in rows.values()),
        [(n, *reference_quality_metrics(t)) for n, t in texts],
    )
    labels = sample.sql("SELECT doc_id, quality FROM labels")
    assert (
        np.mean([rows[n].kept == label for n, label in labels if rows[n].n_words >= 50])
        > 0.97
    )

    lang_by_id = dict(sample.sql("SELECT doc_id, lang FROM documents"))
    expected_ids = reference_quality_filter(list(rows.values()), lang_by_id)
    assert {n for n, row in rows.items() if row.kept} == set(expected_ids)
