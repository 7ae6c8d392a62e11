"""Bayesian language identification that combines text, markup and hostname signals.

The text likelihood comes from a naive Bayes model over character trigrams. Everything else is
estimated from the input corpus by summing the text-only probabilities of the *other* rows
(leave-one-out):

* the prior is the language distribution of the row's host, smoothed hierarchically towards its
  domain, then its domain suffix, then the whole corpus;
* a declared language is weighted by how well it agrees with the texts that declare it.

The text likelihood dominates for long texts, while short or ambiguous ones rely on these signals.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
)

from quayside.functions.sql import prevent_filter_pushdown, exprs
from quayside.llm import arrays
from quayside.llm.corpus import alias_columns, sanitize_text
from quayside.operators.joins import lookup_join
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize

UNDETERMINED = "und"

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_SIZE = 3

# Fraction of a text assumed to be names, quotations or noise, with uniformly distributed trigrams.
_FOREIGN_SHARE = 0.1

# Prior probability that a declared language is correct, before any corpus evidence.
_DECLARED_TRUST = 0.9

# Matches a top-level domain or a common country-code second-level suffix, as in example.co.uk.
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+)"

_LEVELS = ("suffix", "domain", "host", "declared")


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed trigrams, relative to random text."""

    languages: Sequence[str]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame, max_languages: int = 500) -> "LanguageModel":
        """Fit trigram frequencies per `lang` on the full `text`, ignoring rows that lack either.

        All languages are included, duplicate rows all count, and empty input gives an empty model.
        Each language takes 0.5 MB, so more than `max_languages` distinct labels raise a ValueError.
        """
        arrays.limit_arrow_batch_size(labelled.sparkSession)
        labelled = labelled.filter(f"lang NOT IN ('', '{UNDETERMINED}')")
        labels = labelled.select("lang").distinct().take(max_languages + 1)
        if len(labels) > max_languages:
            raise ValueError(
                f"over {max_languages} languages: clean `lang` or raise max_languages"
            )
        languages = sorted(row.lang for row in labels)
        sparse_counts = (
            repartition_if_small(labelled.select("lang", sanitize_text().alias("text")))
            .mapInArrow(
                partial(_count_trigrams, languages=languages), "cell bigint, n bigint"
            )
            .groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS))
        counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        ratios = (1 - _FOREIGN_SHARE) * frequencies * _BUCKETS + _FOREIGN_SHARE
        return cls(languages, np.log(ratios).astype(np.float32))

    def log_likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Score each text: 0 for `UNDETERMINED`, then one log-likelihood ratio per language."""
        buckets, offsets = _trigrams(texts)
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for column, ratios in enumerate(self.log_ratios, 1):
            # Each character appears in three trigrams, so divide to count it only once.
            scores[:, column] = (
                arrays.segment_sums(ratios[buckets], offsets) / _NGRAM_SIZE
            )
        return arrays.to_list_array(
            scores.ravel(), np.arange(len(texts) + 1) * scores.shape[1]
        )


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    keys: Sequence[str] = ("doc_id",),
    min_confidence: float = 0.9,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each row's `keys`, most likely `language`, `confidence` and `kept` flag.

    `rows` must have `text`, `host` and `declared` (language) columns. `text_language` is the
    text-only prediction. A text is `UNDETERMINED` if it has no letters or fits random text better
    than any known language. `kept` is false for those rows and for rows below `min_confidence`.
    Each level of the prior gives its parent level a pseudo-count of `smoothing` rows.

    All rows, including duplicates, are returned and count as evidence. A null text has no letters,
    and a null or empty host or declaration adds no evidence. Texts are not truncated. Ties go to
    the language that sorts first. Other columns are ignored, and empty input gives empty output.
    """
    classes = [UNDETERMINED, *model.languages]
    evidence = materialize(_compute_evidence(rows, model, keys))
    votes_sql = (
        f"array({', '.join(f'sum(vote[{n}])' for n in range(len(classes)))}) AS votes"
    )
    levels = ", ".join(f"'{level}', {level}" for level in _LEVELS)
    vote_totals = materialize(
        evidence.selectExpr(
            "vote", f"explode(map('corpus', '', {levels})) AS (level, name)"
        )
        .filter("name IS NOT NULL")
        .groupBy("level", "name")
        .agg(expr(votes_sql))
    )
    for level in _LEVELS:
        level_votes = vote_totals.filter(F.col("level") == level).select(
            "name", "votes"
        )
        evidence = lookup_join(
            evidence, level_votes.toDF(level, f"{level}_votes"), [level]
        )

    def smooth_votes(level: str, parent: str) -> str:
        others = f"zip_with({level}_votes, vote, (sum, own) -> greatest(sum - own, 0))"
        return f"coalesce(zip_with({others}, {parent}, (n, p) -> n + {smoothing}D * p), {parent})"

    combined = evidence.withColumns(
        {
            "corpus_votes": vote_totals.filter("level = 'corpus'")
            .select("votes")
            .scalar(),
            "classes": lit(classes),
        }
    )
    declared_prior = (
        f"(1 - {_DECLARED_TRUST}D) * p + IF(class = declared, {_DECLARED_TRUST}D, 0)"
    )
    for name, weights in {
        "in_corpus": smooth_votes(
            "corpus", "array_repeat(1 / size(classes), size(classes))"
        ),
        "in_suffix": smooth_votes("suffix", "in_corpus"),
        "in_domain": smooth_votes("domain", "in_suffix"),
        "in_host": smooth_votes("host", "in_domain"),
        "as_declared": f"zip_with(classes, in_corpus, (class, p) -> {declared_prior})",
        "if_declared": smooth_votes("declared", "as_declared"),
        "posterior": "transform(fit, (p, n) -> p * in_host[n] * if_declared[n] / in_corpus[n])",
    }.items():
        combined = _with_normalized_weights(combined, name, weights)

    return prevent_filter_pushdown(combined, "posterior").selectExpr(
        "keys.*",
        f"{_most_likely_language('posterior')} AS language",
        "array_max(posterior) AS confidence",
        f"{_most_likely_language('fit')} AS text_language",
        f"language <> '{UNDETERMINED}' AND confidence >= {min_confidence}D AS kept",
    )


def extract_declared_language(html: Column | str = "html") -> Column:
    """Extract the primary language declared in a page's `html` or `meta` element, or null."""
    patterns = (
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
        r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?"
        r"""\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    )
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in patterns
    )
    return lower(coalesce(*matches))


def extract_visible_text(html: Column | str = "html") -> Column:
    """Replace HTML tags, comments, scripts, styles and character entities with spaces."""
    markup = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w++;"
    return regexp_replace(html, markup, " ")


def _compute_evidence(
    rows: DataFrame, model: LanguageModel, keys: Sequence[str]
) -> DataFrame:
    """Compute each row's level keys, text-only probabilities (`fit`) and `vote` in the priors."""
    score_udf = arrays.blockwise_udf(
        model.log_likelihoods, "array<double>", arrays.CHARACTER_BLOCK
    )
    host = lower(regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
    level_cols = {
        "suffix": regexp_extract(host, rf"\.({_SUFFIX})$", 1),
        "domain": regexp_extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX})$", 1),
        "host": host,
        "declared": F.col("declared"),
    }
    scored = repartition_if_small(rows).select(
        struct(*keys).alias("keys"),
        *alias_columns(
            **{level: nullif(col, lit("")) for level, col in level_cols.items()}
        ),
        score_udf(sanitize_text()).alias("scores"),
    )
    scored = scored.select(
        "*",
        *exprs(
            "array_max(scores) AS best", "exists(scores, s -> s <> 0) AS has_letters"
        ),
    )
    likelihoods = (
        "transform(scores, (s, n) -> IF(has_letters OR n = 0, exp(s - best), 0))"
    )
    return _with_normalized_weights(scored, "fit", likelihoods).selectExpr(
        "keys", *_LEVELS, "fit", "transform(fit, p -> IF(has_letters, p, 0)) AS vote"
    )


def _with_normalized_weights(rows: DataFrame, name: str, weights: str) -> DataFrame:
    """Add column `name` with the `weights` array normalized to sum to 1."""
    scaled = f"aggregate({name}, 0D, (sum, w) -> sum + w, sum -> transform({name}, w -> w / sum))"
    return rows.withColumn(name, expr(weights)).withColumn(name, expr(scaled))


def _most_likely_language(probabilities: str) -> str:
    return (
        f"classes[int(array_position({probabilities}, array_max({probabilities}))) - 1]"
    )


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each letter, and per-text offsets."""
    code_points, offsets = arrays.code_points(
        pc.binary_join_element_wise("", texts, "", " ")
    )
    letters = arrays.map_characters(code_points, arrays.folded, np.uint64)
    centers = np.flatnonzero(letters[1:-1] != 0)
    trigrams = (letters[:-2] << 42 | letters[1:-1] << 21 | letters[2:])[centers]
    buckets = arrays.mix64(trigrams) >> 64 - _BUCKET_BITS
    return buckets.view(np.int64), np.searchsorted(centers, offsets)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], languages: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) * _BUCKETS, np.int64)
    for batch in batches:
        lang_ids = (
            pc.index_in(batch["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        for block in arrays.iter_blocks(batch["text"], arrays.CHARACTER_BLOCK):
            buckets, offsets = _trigrams(batch["text"][block])
            np.add.at(
                counts,
                np.repeat(lang_ids[block] * _BUCKETS, np.diff(offsets)) + buckets,
                1,
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts[cells]})
