"""Tests for the toxicity model trained on document-level labels. All insults are made up."""

import math
import random
import string
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import queries
from quayside.llm.corpus import SCHEMAS, read_table
from quayside.llm.toxicity import (
    SentenceBags,
    ToxicityModel,
    score_toxicity,
    split_sentences,
)
from tests.llm.corpora import create_docs_df
from tests.support import RawTables, assert_same_rows, collect_sorted_rows

LABELLED_SCHEMA = "text string, toxic int"
INSULTS = ["grumbler", "snöd", "blaggard"]


def generate_labelled_rows():
    rng = random.Random(0)
    words = ["".join(rng.choices("aeioumnt", k=4)) for _ in range(300)]
    for n in range(400):
        sentences = [rng.choices(words, k=8) for _ in range(rng.randrange(1, 30))]
        if n % 4 == 0:
            rng.choice(sentences)[3] = rng.choice(INSULTS)
        yield ". ".join(map(" ".join, sentences)), int(n % 4 == 0)
    yield from [(None, 1), ("", 0), ("snöd", None), ("snöd", 7)]


@pytest.fixture(scope="module")
def model(spark):
    return ToxicityModel.fit(
        create_docs_df(spark, generate_labelled_rows(), LABELLED_SCHEMA)
    )


def test_learns_toxic_sentences_from_document_labels(spark, model):
    text = "Fine 😀 day. You SNÖD, go!\nAll is well? What a blaggard"
    (row,) = score_toxicity(create_docs_df(spark, [(1, text)]), model).collect()
    assert [text[s.start : s.stop] for s in row.offending] == [
        "You SNÖD, go",
        "What a blaggard",
    ]


def noisy_or(sentences, bias, leak):
    """Compute a document's noisy-OR score from the feature word weights in each sentence."""
    log_odds = [leak, *(bias + sum(weights) for weights in sentences if weights)]
    return 1 - math.prod(1 / (1 + math.exp(value)) for value in log_odds)


def test_document_score_is_noisy_or_of_sentence_scores(model):
    weights = np.zeros_like(model.weights)
    for word, weight in [("snöd", 2.0), ("grumbler", 0.7)]:
        stem = split_sentences(pa.array([word])).words[:1]
        weights[model.words.find(stem)] = weight
    text = "Snöd grumbling snöd. Calm! Very calm\nA grumbler"
    (row,) = (
        ToxicityModel(model.words, weights, -3, -4)
        .score_texts(pa.array([text]))
        .to_pylist()
    )
    assert row["score"] == pytest.approx(noisy_or([[2, 0.7, 2], [], [], [0.7]], -3, -4))


def test_gradient_matches_finite_differences():
    documents = [[[0, 1], [1, 1]], [[2]], [], [[0], [2], [1]], []]
    toxic = [True, False, True, False, False]

    def loss(parameters):
        bags = (
            [[parameters[word] for word in words] for words in doc] for doc in documents
        )
        scores = (noisy_or(bag, *parameters[-2:]) for bag in bags)
        return -sum(
            math.log(p if label else 1 - p)
            for p, label in zip(scores, toxic, strict=True)
        )

    hits = [
        [{"sentence": n, "word": w} for n, s in enumerate(d) for w in s]
        for d in documents
    ]
    params = np.array([1.0, 0.3, 2.0, -2.0, -3.0])
    numerical_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(5) * 1e-6
    ]
    assert SentenceBags(pa.array(hits), np.array(toxic), 3).gradient(
        params
    ) == pytest.approx(numerical_grad)


def test_benign_sentences_do_not_raise_score_or_mask_toxicity(model):
    benign_text = "Fine day. " * 50_000
    texts = ["Fine day.", benign_text * 2, f"{benign_text}You snöd. {benign_text}"]
    short_row, long_row, toxic_row = model.score_texts(pa.array(texts)).to_pylist()
    assert long_row["score"] == short_row["score"] < 0.05
    assert [texts[2][s["start"] : s["stop"]] for s in toxic_row["offending"]] == [
        "You snöd"
    ]


def test_fit_does_not_truncate_predictive_vocabulary(spark):
    words = list(map("".join, product(string.ascii_lowercase, repeat=3)))
    toxic_words = words[:6000]
    neutral_words = words[6000:]
    rows = [
        (" ".join([*toxic_words[n % 20 :: 20], neutral_words[n]]), 1)
        for n in range(200)
    ]
    rows += [(word, 0) for word in neutral_words[:2000]]
    model = ToxicityModel.fit(
        create_docs_df(spark, rows, LABELLED_SCHEMA), max_hits=30_000
    )
    indices = model.words.find(split_sentences(pa.array([" ".join(words)])).words)
    assert (indices >= 0).tolist() == [True] * len(toxic_words) + [False] * len(
        neutral_words
    )


def test_scores_edge_cases_without_truncation(spark, model):
    long_text = "calm " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "1. 2!"),
        (4, long_text),
        (5, long_text + "snöd"),
        *[(None, "snöd")] * 2,
    ]
    scored = score_toxicity(create_docs_df(spark, rows), model)
    assert collect_sorted_rows(
        scored, "doc_id", "score = 0", "score >= 0.5", "size(offending)"
    ) == [
        *[(None, False, True, 1)] * 2,
        *((n, True, False, 0) for n in (1, 2, 3)),
        *((4, False, False, 0), (5, False, True, 1)),
    ]


def test_empty_tables(spark):
    untrained = ToxicityModel.fit(create_docs_df(spark, [], LABELLED_SCHEMA))
    assert (
        score_toxicity(create_docs_df(spark, [(1, "snöd")]), untrained).first().score
        < 0.01
    )
    assert score_toxicity(create_docs_df(spark, []), untrained).collect() == []


def test_held_out_labels_do_not_affect_scores(spark, sample, sample_dir, tmp_path):
    labels = read_table(spark, str(sample_dir), "labels")
    flip_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flip_expr).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert_same_rows(scores, sample.run(queries.toxicity_scores))


def test_job_finds_held_out_toxic_documents(spark, sample_dir):
    # The default sample has only six held-out toxic documents, too few to estimate recall.
    sample = RawTables(
        spark, sample_dir.with_name("sf0.1"), SCHEMAS, may_use_arrow=True
    )
    rows = {row.doc_id: row for row in sample.run(queries.toxicity_scores)}
    assert sorted(rows) == [
        n for (n,) in sample.sql("SELECT doc_id FROM documents ORDER BY 1")
    ]
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in rows.items()
    )
    labels = sample.sql("SELECT doc_id, toxic FROM labels")
    toxic, predicted = np.array(
        [(t, rows[n].predicted) for n, t in labels if rows[n].held_out]
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and predicted[toxic == 0].mean() < 0.02
