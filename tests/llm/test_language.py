"""Test language identification. The texts and hosts defined here are synthetic."""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import trim

from quayside.llm import language, queries
from quayside.llm.corpus import read_table
from quayside.llm.language import LanguageModel, identify_languages
from tests.llm.corpora import create_docs_df
from tests.support import assert_same_rows, create_df, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, host string, declared string"
LABELLED_SCHEMA = "lang string, text string"

GERMAN = "der schnelle braune fuchs springt über den hund hotel"
FRENCH = "le renard brun rapide saute par dessus le chien hotel"


@pytest.fixture(scope="module")
def model(spark):
    rows = [("de", GERMAN), ("fr", FRENCH), (None, "unlabelled"), ("de", None)]
    return LanguageModel.fit(create_docs_df(spark, rows, LABELLED_SCHEMA))


def test_priors_decide_language_only_for_ambiguous_text(spark, model, at_scale):
    context_rows = [
        *[(GERMAN, "www.zeitung.de", "de")] * 60,
        *[(FRENCH, "fr.zeitung.de", None)] * 20,
        *[(FRENCH, "www.journal.co.uk", "fr")] * 30,
        *[(GERMAN, "www.blatt.co.uk", "en")] * 30,
        *[(FRENCH, "journal.fr", None)] * 40,
    ]
    cases = [
        ("Hotel", "FR.zeitung.de:8080", None, "fr"),
        ("Hotel", "neu.zeitung.de", None, "de"),
        ("Hotel", "new.journal.co.uk", None, "fr"),
        ("Hotel", "new.blatt.co.uk", None, "de"),
        ("Hotel", "unseen.fr", None, "fr"),
        ("Hotel", "unseen.de", None, "de"),
        ("Hotel", None, "fr", "fr"),
        ("Hotel", "", "de", "de"),
        ("Hotel", None, "en", "de"),
        (FRENCH, "www.zeitung.de", "de", "fr"),
        (f"{GERMAN} " * 10_000 + f"{FRENCH} " * 30_000, None, None, "fr"),
    ]
    rows = [(None, *row) for row in context_rows] + [
        (doc_id, *case[:3]) for doc_id, case in enumerate(cases)
    ]
    predictions_df = identify_languages(create_docs_df(spark, rows, SCHEMA), model)
    actual = collect_sorted_rows(predictions_df, "doc_id", "language")
    assert actual[len(context_rows) :] == [
        (doc_id, case[3]) for doc_id, case in enumerate(cases)
    ]


def extract_trigrams(text):
    padded = f" {(text or '').lower()} "
    return [padded[i - 1 : i + 2] for i, char in enumerate(padded) if char.isalpha()]


def test_posteriors_match_bayes_rule_reference(spark, model):
    def normalize(weights):
        return np.divide(weights, np.sum(weights))

    def likelihood(text, training_text):
        frequencies = (
            extract_trigrams(training_text).count(trigram)
            / len(extract_trigrams(training_text))
            for trigram in extract_trigrams(text)
        )
        return math.prod(
            (0.9 * frequency * 2**17 + 0.1) ** (1 / 3) for frequency in frequencies
        )

    rng = random.Random(0)
    classes = ["und", "de", "fr"]
    host_levels = {
        "www.a.de": ("de", "a.de", "www.a.de"),
        "m.a.de": ("de", "a.de", "m.a.de"),
        "b.de": ("de", "b.de", "b.de"),
        "c.co.uk": ("co.uk", "c.co.uk", "c.co.uk"),
        "wiki": (None, None, "wiki"),
        None: (None, None, None),
    }
    texts = ["hotel", "hotel", "der", "le", "hund chien", "le hotel", None]
    column_choices = texts, list(host_levels), ["de", "fr", "en", None]
    rows = [(doc_id, *map(rng.choice, column_choices)) for doc_id in range(60)]
    group_keys = [
        ("corpus", *host_levels[host], declared) for _, _, host, declared in rows
    ]
    likelihoods = [
        normalize(
            [1, likelihood(text, GERMAN), likelihood(text, FRENCH)]
            if text
            else [1, 0, 0]
        )
        for _, text, *_ in rows
    ]

    def estimate_prior(doc_id, level, parent_prior):
        group_key = group_keys[doc_id][level]
        other_ids = [
            other_id
            for other_id, text, *_ in rows
            if text and other_id != doc_id and group_keys[other_id][level] == group_key
        ]
        return (
            normalize(
                sum(likelihoods[other_id] for other_id in other_ids) + 10 * parent_prior
            )
            if group_key
            else parent_prior
        )

    expected = []
    for doc_id, *_, declared in rows:
        corpus_prior = estimate_prior(doc_id, 0, normalize([1, 1, 1]))
        host_prior = estimate_prior(
            doc_id,
            3,
            estimate_prior(doc_id, 2, estimate_prior(doc_id, 1, corpus_prior)),
        )
        declared_prior = normalize(
            0.1 * corpus_prior
            + 0.9 * np.array([label == declared for label in classes])
        )
        posterior = normalize(
            likelihoods[doc_id]
            * host_prior
            * estimate_prior(doc_id, 4, declared_prior)
            / corpus_prior
        )
        expected.append(
            (
                doc_id,
                classes[posterior.argmax()],
                pytest.approx(posterior.max(), rel=1e-5),
            )
        )
    predictions_df = identify_languages(create_docs_df(spark, rows, SCHEMA), model)
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "language", "confidence")
        == expected
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        create_docs_df(spark, [("nn", GERMAN), *[("nb", GERMAN)] * 2], LABELLED_SCHEMA)
    )
    predictions_df = identify_languages(
        create_docs_df(spark, [(1, GERMAN, None, None)], SCHEMA), tied_model
    )
    assert_same_rows(
        collect_sorted_rows(predictions_df, "language", "confidence", "kept"),
        [("nb", 0.5, False)],
    )


def test_fit_learns_all_languages_or_raises_above_limit(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(string.ascii_lowercase, k=60)) for _ in range(201)]
    labelled_df = create_docs_df(
        spark, [(f"l{i:03}", text) for i, text in enumerate(texts)], LABELLED_SCHEMA
    )
    scores = LanguageModel.fit(labelled_df).log_likelihoods(pa.array(texts)).to_pylist()
    assert np.argmax(scores, axis=1).tolist() == list(range(1, 202))
    with pytest.raises(ValueError, match="over 200 languages"):
        LanguageModel.fit(labelled_df, max_languages=200)


def test_rejects_texts_with_undetermined_language(spark, model):
    texts = [
        GERMAN,
        None,
        "",
        "12 + 34",
        "быстрая бурая лиса прыгает через ленивую собаку",
    ]
    docs_df = create_docs_df(
        spark,
        [(doc_id, text, "a.de", "de") for doc_id, text in enumerate(texts)],
        SCHEMA,
    )
    assert collect_sorted_rows(
        identify_languages(docs_df, model), "doc_id", "language", "kept"
    ) == [
        (0, "de", True),
        *((doc_id, "und", False) for doc_id in range(1, 5)),
    ]


def test_handles_empty_input_and_training_data(spark, model):
    assert identify_languages(create_docs_df(spark, [], SCHEMA), model).collect() == []
    untrained_model = LanguageModel.fit(create_docs_df(spark, [], LABELLED_SCHEMA))
    docs_df = create_docs_df(spark, [(1, GERMAN, None, None)], SCHEMA)
    assert collect_sorted_rows(
        identify_languages(docs_df, untrained_model), "language", "kept"
    ) == [("und", False)]


def test_extracts_declared_language_and_visible_text_from_html(spark):
    expected_by_html = {
        '<HTML a LANG="pt-BR"><script>x="</p>"</script><p>Olá&nbsp;<!-- a > b -->': (
            "pt",
            "Olá",
        ),
        '<meta content="de" http-equiv="Content-Language"><style>p{}</style>Tag': (
            "de",
            "Tag",
        ),
        '<html data-lang="fr"><p lang="es">1 < 2<script>cut': (None, "1 < 2"),
        None: (None, None),
    }
    parsed_df = create_df(
        spark, "html string", [(html,) for html in expected_by_html]
    ).select(
        "html",
        language.extract_declared_language(),
        trim(language.extract_visible_text()),
    )
    assert {
        html: (declared, text) for html, declared, text in parsed_df.collect()
    } == expected_by_html


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_table(spark, str(sample_dir), "documents")
    model = LanguageModel.fit(docs_df.filter("doc_id % 2 = 0"))
    held_out_df = docs_df.filter("doc_id % 2 = 1").selectExpr(
        "*", "source AS host", "'' AS declared"
    )
    rows = identify_languages(held_out_df, model, ["lang"]).collect()
    assert np.mean([row.kept and row.language == row.lang for row in rows]) > 0.97


def test_job_covers_documents_and_pages(sample):
    rows = sample.run(queries.language_id)
    labels_sql = """
        SELECT doc_id, NULL, lang FROM documents
        UNION ALL SELECT NULL, page_id, split_part(url, '/', 4) FROM pages"""
    expected = {
        (doc_id, page_id): lang for doc_id, page_id, lang in sample.sql(labels_sql)
    }
    assert len(rows) == len(expected)
    assert (
        np.mean([row.language == expected[row.doc_id, row.page_id] for row in rows])
        > 0.97
    )
