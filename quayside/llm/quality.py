"""Quality filtering of documents whose tokenization metrics are outliers for their language.

Typical values for a vocabulary depend on the language: two characters per token is poor for English
and good for Chinese. Each `fertility` metric therefore gets bounds around its median per language
and per script, computed from a histogram of the whole corpus. Small samples are unreliable, so
language bounds are shrunk towards script bounds, and script bounds towards fixed defaults. The
smaller the sample, the stronger the shrinkage. Texts are read once and never shuffled.
"""

import unicodedata
from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from quayside.functions.sql import exprs
from quayside.llm import arrays, fertility
from quayside.llm.corpus import sanitize_text
from quayside.llm.fertility import Vocabulary
from quayside.operators.joins import lookup_join
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize
from quayside.sources.tables import to_ddl

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Bounds lie six robust standard deviations from the median, with the minimum margins given here.
METRIC_BOUNDS = {
    "chars_per_token": (
        "median - greatest(reach, median / 4)",
        "median + greatest(reach, median / 2)",
    ),
    "fallback_share": ("NULL", "median + greatest(reach, 0.1)"),
    "token_entropy": ("median - greatest(reach, 1)", "NULL"),
}
_MAX_STDDEVS = 6
_QUARTILE_Z_SCORE = 0.6745

# Scripts that public vocabularies mostly tokenize per character and per byte, respectively.
LETTER_SCRIPTS = "ARABIC CJK GREEK HANGUL HEBREW HIRAGANA KATAKANA THAI".split()
BYTE_SCRIPTS = """
    ARMENIAN BENGALI DEVANAGARI ETHIOPIC GEORGIAN GUJARATI GURMUKHI KANNADA KHMER LAO MALAYALAM
    MYANMAR ORIYA SINHALA TAMIL TELUGU THAANA TIBETAN""".split()

# Loose default bounds for prose, ordered as (LETTER_SCRIPTS, BYTE_SCRIPTS, all other scripts).
DEFAULT_BOUNDS = {
    "chars_per_token": {"low": (0.45, 0.2, 1.2), "high": (6, 6, 8)},
    "fallback_share": {"high": (0.7, 1, 0.2)},
    "token_entropy": {"low": (3.3, 2, 5)},
}

_SYMBOLS = b"#*$%&|<>"


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    min_words: int = 50,
    max_repeat_percent: int = 50,
    prior_weight: float = 20.0,
) -> DataFrame:
    """Return `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept` and the quality metrics for each row.

    The counts cover words (split on ASCII whitespace), word characters, the symbols `#*$%&|<>`,
    non-blank lines that duplicate an earlier line, and words in a repeated word trigram.
    `base_failed` is true if `text` has fewer than `min_words` words, or if more than
    `max_repeat_percent` percent of them are in repeated trigrams. Other rows are kept unless a
    metric is out of bounds, in which case it is listed in `out_of_band`.

    A row's bounds are a weighted mean of the bounds for its `lang`, weighted by the number of texts
    in that language that pass the base checks, and a prior weighted by `prior_weight`. The prior
    combines the bounds for its `script` with `DEFAULT_BOUNDS` in the same way, weighting the script
    by how many more texts it has than the language. `script` is the most frequent script among the
    text's letters, with ties broken alphabetically.

    All rows, including duplicates, are returned and considered for the bounds. A null or empty text
    has zero words and null metrics, and long texts are not truncated. A null `lang` has no
    language-level bounds. Other columns are ignored, and empty input gives empty output.
    """
    if prior_weight <= 0:
        raise ValueError("prior_texts must be positive")
    metrics = {
        name: kind
        for vocabulary in vocabularies
        for name, kind in zip(
            fertility.column_names(vocabulary), fertility.METRICS, strict=True
        )
    }
    fields = dict.fromkeys(COUNT_COLUMNS, "bigint") | {"script": "string"}
    metrics_udf = arrays.blockwise_udf(
        partial(measure_texts, vocabularies=vocabularies),
        to_ddl(fields | dict.fromkeys(metrics, "double")),
        arrays.BATCH_BYTES,
    )
    base_failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    rows = materialize(
        repartition_if_small(docs.select("doc_id", "lang", "text"))
        .select("doc_id", "lang", metrics_udf(sanitize_text()).alias("measured"))
        .select("doc_id", "lang", "measured.*")
    ).selectExpr("*", f"{base_failed_sql} AS base_failed")

    bounds = materialize(_compute_bounds(rows.where("NOT base_failed"), metrics))
    for level in ("lang", "script"):
        level_bounds = bounds.where(col("level") == level).select("peers", "bands")
        rows = lookup_join(rows, level_bounds.toDF(level, f"{level}_bands"), [level])
    bounds_checks = (
        _out_of_bounds_sql(name, kind, prior_weight) for name, kind in metrics.items()
    )
    reasons_sql = f"nullif(concat_ws(',', {', '.join(bounds_checks)}), '')"
    return rows.withColumn("out_of_band", expr(reasons_sql)).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "NOT base_failed AND out_of_band IS NULL AS kept",
        "out_of_band",
        "script",
        *metrics,
    )


def _out_of_bounds_sql(name: str, kind: str, prior_weight: float) -> str:
    """Build SQL that returns the metric name if its value is out of bounds, and null otherwise."""
    lang_bounds, script_bounds = (
        f"{level}_bands['{name}']" for level in ("lang", "script")
    )
    lang_count = f"coalesce({lang_bounds}.texts, 0)"

    def shrink_to_prior(estimate: str, texts: str, prior: str) -> str:
        weighted_sum = f"coalesce({texts} * {estimate}, 0) + {prior_weight}D * {prior}"
        return f"({weighted_sum}) / ({texts} + {prior_weight}D)"

    def build_bound_check(side: str) -> str:
        letter_default, byte_default, other_default = DEFAULT_BOUNDS[kind][side]
        default = f"""CASE WHEN script IN {tuple(LETTER_SCRIPTS)} THEN {letter_default}D
            WHEN script IN {tuple(BYTE_SCRIPTS)} THEN {byte_default}D ELSE {other_default}D END"""
        prior = shrink_to_prior(
            f"{script_bounds}.{side}",
            f"greatest({script_bounds}.texts - {lang_count}, 0)",
            default,
        )
        return f"{name} {'<' if side == 'low' else '>'} {shrink_to_prior(f'{lang_bounds}.{side}', lang_count, prior)}"

    return f"IF({' OR '.join(map(build_bound_check, DEFAULT_BOUNDS[kind]))}, '{name}', NULL)"


def _compute_bounds(rows: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Compute metric bounds per language and per script, keyed by `level` and `peers`.

    `bands` maps each metric to its `low` and `high` bounds and its sample size, `texts`.
    """
    map_args = ", ".join(f"'{name}', {name}" for name in metrics)
    partition_by = "PARTITION BY level, peers, measure"
    quartiles = (f"min(IF(4 * through >= {n} * total, value, NULL))" for n in (1, 2, 3))
    when_clauses = " ".join(
        f"WHEN '{name}' THEN struct({METRIC_BOUNDS[kind][0]} AS low, {METRIC_BOUNDS[kind][1]} AS high, texts)"
        for name, kind in metrics.items()
    )
    # Low-quality text skews one tail, so estimate the spread of clean text from the nearer quartile.
    margin_sql = (
        f"least(median - lower, upper - median) * {_MAX_STDDEVS / _QUARTILE_Z_SCORE}D"
    )
    return (
        rows.selectExpr(
            "*", "explode(map('lang', lang, 'script', script)) AS (level, peers)"
        )
        .selectExpr("level", "peers", f"explode(map({map_args})) AS (measure, value)")
        .where("peers IS NOT NULL AND value IS NOT NULL")
        .groupBy("level", "peers", "measure", expr("rint(value * 100) / 100 AS value"))
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({partition_by} ORDER BY value) AS through",
            f"sum(count) OVER ({partition_by}) AS total",
        )
        .groupBy("level", "peers", "measure")
        .agg(*exprs(*quartiles, "max(total)"))
        .toDF("level", "peers", "measure", "lower", "median", "upper", "texts")
        .withColumn("reach", expr(margin_sql))
        .groupBy("level", "peers")
        .agg(
            expr(
                f"map_from_entries(collect_list((measure, CASE measure {when_clauses} END))) AS bands"
            )
        )
    )


def measure_texts(
    texts: pa.Array, vocabularies: Sequence[Vocabulary]
) -> pa.StructArray:
    """Compute `COUNT_COLUMNS`, `script` and each vocabulary's metrics for one block of texts."""
    words = arrays.split_words(texts)
    char_counts = arrays.segment_sums(
        pc.utf8_length(words.vocabulary).to_numpy()[words.ids], words.offsets
    )
    encoded = texts.cast(pa.large_binary()).to_pylist()
    columns = {
        "n_words": np.diff(words.offsets),
        "word_chars": char_counts,
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": _count_repeated_words(words),
        "script": _detect_dominant_scripts(texts),
    }
    for vocabulary in vocabularies:
        columns |= fertility.compute_metrics(words, char_counts, vocabulary)
    return arrays.to_struct_array(**columns)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    text_idx = arrays.segment_ids(words.offsets)
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    first, second, third = (words.ids[starts + shift] for shift in range(3))
    bigram_ids, _ = pd.factorize(
        (text_idx[starts] * vocab_size + first) * vocab_size + second
    )
    starts = starts[pd.Index(bigram_ids * vocab_size + third).duplicated(keep=False)]
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return arrays.segment_sums(is_covered, words.offsets)


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return each text's most frequent script, or null if it has no letters.

    A letter's script is the first word of its Unicode name.
    """
    script_ids, dominant_scripts = {"": 0}, []

    def get_script_id(character: str) -> int:
        name = (
            unicodedata.name(character, "").partition(" ")[0]
            if character.isalpha()
            else ""
        )
        return script_ids.setdefault(name, len(script_ids))

    for block in arrays.iter_blocks(texts, arrays.CHARACTER_BLOCK):
        code_points, offsets = arrays.code_points(texts[block])
        scripts = arrays.map_characters(code_points, get_script_id, np.int16)
        names = sorted(script_ids)
        counts = np.array(
            [
                arrays.segment_sums(scripts == script_ids[name], offsets)
                for name in names
            ]
        )
        counts[0] = 0
        dominant_scripts += (names[idx] or None for idx in counts.argmax(axis=0))
    return pa.array(dominant_scripts, pa.string())
