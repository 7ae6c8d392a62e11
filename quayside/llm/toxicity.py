"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is. Each sentence containing lexicon words gets a
logistic score `p` from those words, and the document score is the noisy-OR
`1 - (1 - leak) * prod(1 - p)`. Fitting this to document labels attributes each toxic label to some
sentence, which lets the model identify offending sentences. A single leak term per document covers
toxicity that no word explains. Sentences without lexicon words contribute nothing, so benign text
can neither accumulate into a toxic score nor dilute one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright, size

from quayside.functions.sql import exprs
from quayside.llm import arrays
from quayside.llm.corpus import pack_rows, unpack_rows, sanitize_text
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import staged
from quayside.sources.tables import create_empty_df

_SCORES_SCHEMA = """struct<
    score: double, offending: array<struct<start: bigint, stop: bigint, score: double>>>"""
_HITS_SCHEMA = "array<struct<sentence: bigint, word: bigint>>"

_SENTENCE_TERMINATORS = ".!?\n。！？؟।"
_SENTENCE_END_CODE = 1

# Approximate a longer word's stem by its prefix, so that inflected forms share a feature.
_STEM_LENGTH = 5

# Blocked Bloom filter: a word's hash selects one of 2 ** 20 slots and four of that slot's 64 bits.
_SLOT_BITS = 20
_MARK_SHIFTS = (0, 6, 12, 18)

# Minimum effect size. With many labels, words that are merely typical of one language or of long
# texts show a small but statistically significant association with toxicity.
_MIN_ODDS_RATIO = 4

# A word's prior odds are a tenth of the odds that its documents are toxic, smoothed with three
# extra non-toxic documents. Without a prior, only one of two co-occurring words would get weight.
_OWN_SHARE = 0.1
_ASSUMED_MISSES = 3
_PRIOR_BIAS = -8.0

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1


class Sentences(NamedTuple):
    """Word and stem hashes with their sentence indices, sentence spans and per-text `offsets`."""

    words: np.ndarray
    sentence: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of hashed words and stems.

    A word is a case-insensitive run of letters. A sentence spans from its first word to its last.
    """
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise("", texts, "", "\n")
    )
    char_codes = arrays.map_characters(code_points, _encode_character, np.uint64)
    is_letter = char_codes > _SENTENCE_END_CODE
    starts, stops = (
        (np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1).reshape(-1, 2).T
    )
    lengths = stops - starts
    positions = arrays.concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
    char_hashes = arrays.mix64(char_codes[is_letter] | positions << 21)
    prefix_sums = np.cumsum(np.append(np.uint64(0), char_hashes))
    word_offsets = arrays.lengths_to_offsets(lengths)
    has_stem = np.flatnonzero(lengths > _STEM_LENGTH)
    stems = ~(
        prefix_sums[word_offsets[has_stem] + _STEM_LENGTH]
        - prefix_sums[word_offsets[has_stem]]
    )
    terms = np.insert(np.diff(prefix_sums[word_offsets]), has_stem, stems).view(
        np.int64
    )

    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[
        np.searchsorted(starts, np.flatnonzero(char_codes == _SENTENCE_END_CODE))
    ] = True
    sentence_ids = np.repeat(
        np.cumsum(is_boundary[:-1]) - 1, 1 + (lengths > _STEM_LENGTH)
    )
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    sentence_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1] + 1, np.diff(sentence_offsets))
    return Sentences(
        terms, sentence_ids, starts - text_starts, stops - text_starts, sentence_offsets
    )


@dataclass(frozen=True)
class Lexicon:
    """A bounded-memory set of word hashes: the occupied `slots` and their bitmasks in `marks`.

    Words in the same slot share a weight. The bitmasks form a Bloom filter that rejects other words.
    """

    slots: pd.Index
    marks: np.ndarray

    @classmethod
    def of(cls, words: DataFrame) -> "Lexicon":
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(word, {n}) & 63))" for n in _MARK_SHIFTS
        )
        by_slot = words.groupBy(shiftright("word", 64 - _SLOT_BITS).alias("slot"))
        occupied = (
            by_slot.agg(expr(f"bit_or({mask_expr}) AS marks")).toArrow().sort_by("slot")
        )
        return cls(pd.Index(occupied["slot"].to_numpy()), occupied["marks"].to_numpy())

    def find(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index in `slots`, or -1 if the word is not in the lexicon."""
        indices = self.slots.get_indexer(words >> 64 - _SLOT_BITS)
        candidates = np.flatnonzero(indices >= 0)
        masks = np.bitwise_or.reduce(
            [1 << (words[candidates] >> n & 63) for n in _MARK_SHIFTS]
        )
        indices[candidates[self.marks[indices[candidates]] & masks != masks]] = -1
        return indices


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model in which a sentence's logit is `bias` plus its lexicon words' `weights`.

    `leak` is the log-odds that a document is toxic without any offending sentence.
    """

    words: Lexicon
    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_documents: int = 50_000,
        max_hits: int = 5_000_000,
        penalty: float = 0.1,
    ) -> "ToxicityModel":
        """Train on the `text` of rows whose `toxic` label is 0 or 1. Other columns are ignored.

        The lexicon is built from all distinct labelled rows and holds every word that is
        significantly more common in toxic documents. Weights are then fitted on a hash-based sample
        of whole documents, which stops at `max_documents` documents or `max_hits` lexicon matches.
        `penalty` is the strength of L2 regularization towards the prior. If there are no toxic
        rows, all texts score near 0.
        """
        arrays.limit_arrow_batch_size(labelled_df.sparkSession)
        train_df = labelled_df.where("toxic IN (0, 1)").select(
            sanitize_text().alias("text"), (col("toxic") == 1).alias("toxic")
        )
        draw_expr = f"shiftrightunsigned(xxhash64(text, toxic), 11) / {2**53} AS draw"
        with staged(train_df.distinct().selectExpr("*", draw_expr)) as train_df:
            doc_count, toxic_rate = train_df.selectExpr(
                "count(*)", "avg(int(toxic))"
            ).first()
            lexicon = Lexicon.of(_select_toxic_words(train_df, doc_count, toxic_rate))
            hits_udf = arrays.blockwise_udf(
                partial(find_hits, words=lexicon), _HITS_SCHEMA, arrays.CHARACTER_BLOCK
            )
            candidates_df = repartition_if_small(
                train_df.where(col("draw") * doc_count < max_documents)
            )
            candidates_df = candidates_df.select(
                "draw", "toxic", hits_udf("text").alias("hits")
            )
            sample = _collect_bounded_sample(candidates_df, max_documents, max_hits)
        bags = SentenceBags(
            sample["hits"].combine_chunks(),
            sample["toxic"].to_numpy(),
            len(lexicon.slots),
        )
        *weights, bias, leak = bags.fit(penalty).tolist()
        return cls(lexicon, np.array(weights), bias, leak)

    def score_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return the `score` and `offending` sentences of each text."""
        sentences = split_sentences(texts)
        weights = np.append(self.weights, 0)[self.words.find(sentences.words)]
        weight_sums = np.bincount(sentences.sentence, weights, len(sentences.starts))
        hazards = np.logaddexp(0, self.bias + weight_sums) * (weight_sums > 0)
        leak_hazards = np.logaddexp(0, self.leak) * (np.diff(sentences.offsets) > 0)
        total_hazards = leak_hazards + arrays.segment_sums(hazards, sentences.offsets)

        # If a text is toxic but no single sentence reaches 0.5, flag its highest-scoring sentences.
        text_ids = arrays.segment_ids(sentences.offsets)
        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, text_ids, hazards)
        thresholds = np.where(
            total_hazards >= np.log(2), np.minimum(max_hazards / 2, np.log(2)), np.inf
        )
        is_offending = (hazards >= thresholds[text_ids]) & (weight_sums > 0)
        spans = arrays.to_struct_array(
            start=sentences.starts[is_offending],
            stop=sentences.stops[is_offending],
            score=-np.expm1(-hazards[is_offending]),
        )
        offending = arrays.to_list_array(
            spans, arrays.lengths_to_offsets(is_offending)[sentences.offsets]
        )
        return arrays.to_struct_array(
            score=-np.expm1(-total_hazards), offending=offending
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a 0-1 `score` for each full `text`, and its `offending` sentences if it is at least 0.5.

    Each sentence has a `score` and a zero-based character span from `start` to `stop` (exclusive).
    All rows are preserved, including duplicates, and existing `score` and `offending` columns are
    overwritten. Text that is null, empty or has no letters scores 0. Empty input returns no rows.
    """
    score_udf = arrays.blockwise_udf(
        model.score_texts, _SCORES_SCHEMA, arrays.CHARACTER_BLOCK
    )
    packed_df = pack_rows(docs, scores=score_udf(sanitize_text()))
    return unpack_rows(
        packed_df, score=col("scores.score"), offending=col("scores.offending")
    )


def _encode_character(character: str) -> int:
    return (
        _SENTENCE_END_CODE
        if character in _SENTENCE_TERMINATORS
        else arrays.folded(character)
    )


def _select_toxic_words(
    rows: DataFrame, doc_count: int, toxic_rate: float
) -> DataFrame:
    """Select each `word` that is strongly and significantly overrepresented in toxic documents.

    A word's `evidence` is the log-likelihood ratio of its documents' labels under their own toxic
    rate versus the overall `toxic_rate`. It must exceed a threshold that allows for multiple testing.
    """
    if not doc_count or toxic_rate in (0, 1):
        return create_empty_df(rows.sparkSession, {"word": "bigint"})

    def llr_term(count: str, base_rate: float) -> str:
        return f"IF({count} = 0, 0, ({count}) * ln(({count}) / (n * {base_rate}D)))"

    return (
        repartition_if_small(rows)
        .mapInArrow(_count_document_frequencies, "word bigint, n bigint, toxic bigint")
        .groupBy("word")
        .agg(*exprs("sum(n) AS n", "sum(toxic) AS toxic"))
        .where(
            f"toxic > (n - toxic) * {_MIN_ODDS_RATIO * toxic_rate / (1 - toxic_rate)}D"
        )
        .selectExpr(
            "word",
            f"{llr_term('toxic', toxic_rate)} + {llr_term('n - toxic', 1 - toxic_rate)} AS evidence",
        )
        .where(f"evidence > ln({doc_count})")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the documents, and toxic documents, that contain each word."""
    for batch in batches:
        for block_slice in arrays.iter_blocks(batch["text"], arrays.WORD_BLOCK):
            block = batch[block_slice]
            sentences = split_sentences(block["text"])
            codes, words = pd.factorize(sentences.words)
            pairs = np.sort(
                codes * len(block)
                + arrays.segment_ids(sentences.offsets)[sentences.sentence]
            )
            word_ids, text_ids = np.divmod(
                pairs[arrays.run_start_mask(pairs)], len(block)
            )
            is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            toxic_counts = np.bincount(word_ids[is_toxic], minlength=len(words))
            yield pa.record_batch(
                {"word": words, "n": np.bincount(word_ids), "toxic": toxic_counts}
            )


def _collect_bounded_sample(
    rows: DataFrame, max_documents: int, max_hits: int
) -> pa.Table:
    """Collect rows in `draw` order, up to and including the row that reaches either limit."""
    with staged(rows) as rows:
        sizes_df = (
            rows.select("draw", size("hits")).orderBy("draw").limit(max_documents)
        )
        draws, hit_counts = (column.to_numpy() for column in sizes_df.toArrow().columns)
        cutoff = draws[np.cumsum(hit_counts) - hit_counts < max_hits].max(initial=0)
        return rows.where(col("draw") <= float(cutoff)).toArrow().sort_by("draw")


def find_hits(texts: pa.Array, words: Lexicon) -> pa.ListArray:
    """Return each text's lexicon matches as (sentence index, word index) pairs."""
    sentences = split_sentences(texts)
    word_ids = words.find(sentences.words)
    sentence_ids = sentences.sentence[word_ids >= 0]
    offsets = np.searchsorted(sentence_ids, sentences.offsets)
    local_sentence_ids = sentence_ids - np.repeat(
        sentences.offsets[:-1], np.diff(offsets)
    )
    return arrays.to_list_array(
        arrays.to_struct_array(
            sentence=local_sentence_ids, word=word_ids[word_ids >= 0]
        ),
        offsets,
    )


class SentenceBags:
    """Labelled documents as bags of sentences. Parameters are word weights, a bias and a leak."""

    def __init__(self, hits: pa.ListArray, toxic: np.ndarray, word_count: int) -> None:
        self._toxic, self._word_count = toxic, word_count
        local_sentence_ids, self._word = (
            field.to_numpy() for field in hits.flatten().flatten()
        )
        self._hit_bag = arrays.segment_ids(hits.offsets.to_numpy())
        is_boundary = arrays.run_start_mask(self._hit_bag, local_sentence_ids)
        self._sentence, self._bag = (
            np.cumsum(is_boundary) - 1,
            self._hit_bag[is_boundary],
        )

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Compute the gradient of the labels' negative log-likelihood."""
        bias, leak = parameters[-2:]
        logits = bias + np.bincount(
            self._sentence, parameters[self._word], len(self._bag)
        )
        hazards = np.logaddexp(0, logits)
        leak_hazard = np.logaddexp(0, leak)
        scores = -np.expm1(
            -leak_hazard - np.bincount(self._bag, hazards, len(self._toxic))
        )
        hazard_grads = 1 - self._toxic / np.maximum(scores, 1e-300)
        logit_grads = hazard_grads[self._bag] * -np.expm1(-hazards)
        weight_grads = np.bincount(
            self._word, logit_grads[self._sentence], self._word_count
        )
        return np.append(
            weight_grads,
            [logit_grads.sum(), hazard_grads.sum() * -np.expm1(-leak_hazard)],
        )

    def fit(self, penalty: float) -> np.ndarray:
        """Fit the parameters by L2-regularized maximum likelihood, using projected Adam."""
        prior = self._first_guess()
        parameters = prior.copy()
        mean, variance = np.zeros((2, len(prior)))
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = self.gradient(parameters) + penalty * (parameters - prior)
            mean += 0.1 * (gradient - mean)
            variance += (gradient**2 - variance) / min(step, 100)
            parameters -= _LEARNING_RATE * mean / (np.sqrt(variance) + 1e-9)
            parameters[:-2] = np.maximum(parameters[:-2], 0)
        return parameters

    def _first_guess(self) -> np.ndarray:
        word_count = self._word_count
        bag_ids, word_ids = np.divmod(
            np.unique(self._hit_bag * word_count + self._word), max(word_count, 1)
        )
        is_toxic = self._toxic[bag_ids]
        toxic_counts, benign_counts = (
            np.bincount(word_ids[mask], minlength=word_count)
            for mask in (is_toxic, ~is_toxic)
        )
        odds = (toxic_counts + 0.5) / (benign_counts + _ASSUMED_MISSES) * _OWN_SHARE
        return np.append(
            np.maximum(np.log(odds) - _PRIOR_BIAS, 0), [_PRIOR_BIAS, _PRIOR_BIAS]
        )
