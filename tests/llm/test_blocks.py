"""Test that a task's result for a text is independent of its batch position and the machine."""

import subprocess
import sys
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from quayside.llm import hyperminhash, quality, queries, toxicity
from quayside.llm.bpe import Bpe
from quayside.llm.corpus import vocabulary_file
from quayside.llm.fertility import RankVocabulary
from quayside.llm.language import LanguageModel
from tests.llm.corpora import generate_words

TEXTS = pa.array([" A. ".join(generate_words(n, n * 7 % 40, 50)) for n in range(30)])


def sketches():
    return partial(hyperminhash.sketch, width=5), TEXTS.cast(pa.binary())


def bands():
    registers = hyperminhash.sketch(TEXTS, 5).field("registers")
    return partial(hyperminhash.band_keys, rows=5), registers


def encoding():
    return Bpe.from_file(vocabulary_file(queries.BPE_FILE)).encode_texts, TEXTS


def decoding():
    bpe = Bpe.from_file(vocabulary_file(queries.BPE_FILE))
    return bpe.decode_lists, bpe.encode_texts(TEXTS)


def likelihoods():
    ratios = np.random.default_rng(0).integers(-9, 9, (2, 1 << 17)).astype(np.float32)
    return LanguageModel(["a", "b"], ratios).log_likelihoods, TEXTS


def measures():
    vocabulary = RankVocabulary(vocabulary_file(queries.RANK_FILE))
    return partial(quality.measure_texts, vocabularies=[vocabulary]), TEXTS


def scores():
    slots = pd.Index(
        toxicity.split_sentences(TEXTS).words >> 64 - toxicity._SLOT_BITS
    ).unique()
    lexicon = toxicity.Lexicon(slots, np.full(len(slots), -1))
    return (
        toxicity.ToxicityModel(
            lexicon, 4.0 * np.arange(len(slots)), -8, -8
        ).score_texts,
        TEXTS,
    )


@pytest.mark.parametrize(
    "case", [sketches, bands, encoding, decoding, likelihoods, measures, scores]
)
def test_sliced_batch_results_match_full_batch(case):
    batch_fn, batch = case()
    assert batch_fn(batch[11:23]).to_pylist() == batch_fn(batch)[11:23].to_pylist()


@pytest.mark.parametrize("case", [encoding, likelihoods, measures, scores])
def test_pickled_tasks_run_without_package_installed(case, tmp_path):
    script = "import pickle, sys; compute, values = pickle.load(sys.stdin.buffer); compute(values)"
    pickled_task = cloudpickle.dumps(case())
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
