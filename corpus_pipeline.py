"""Turn raw documents into training tokens: identify languages, deduplicate, mix and encode.

Each stage consumes the previous stage's output and is materialized before the next one starts.
All but the last return unmodified rows of `documents`. Every stage processes texts of any length
without truncation, returns an empty table for empty input, and passes extra columns through.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from quayside.llm import mixing, queries
from quayside.llm.bpe import Bpe
from quayside.llm.corpus import (
    ROW_KEY,
    alias_columns,
    pack_rows,
    read_table,
    row_key,
    unpack_rows,
    sanitize_text,
    vocabulary_file,
    exclude_rows,
    word_count,
)
from quayside.llm.exact_dedup import drop_exact_duplicates
from quayside.llm.language import LanguageModel, identify_languages
from quayside.llm.near_dedup import drop_near_duplicates
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize, tidy

logger = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose detected language is one of the labels in the `documents` table.

    A document's source is used as its host, and its own `lang` is ignored. Null and empty texts
    are dropped. Duplicate rows are kept or dropped together, and null ids and sources are allowed.

    If `documents` has no labels, languages cannot be identified. The stage then logs a warning
    and drops only the texts that contain no letters.
    """
    model = LanguageModel.fit(read_table(spark, sf_dir, "documents"))
    if not model.languages:
        logger.warning(
            "no document in %s has a `lang`, so none is dropped as foreign", sf_dir
        )
        return docs.filter(col("text").rlike(r"[\p{L}\p{M}]"))
    metadata_cols = alias_columns(**row_key(), host=col("source"), declared=lit(""))
    predictions = identify_languages(
        docs.select("text", *metadata_cols), model, ROW_KEY
    )
    return exclude_rows(docs, predictions.filter("NOT kept"))


def keep_one_of_each_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null texts are treated as empty."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_family(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no id or no words."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to each source's target share of words, preserving ids.

    Null is its own source, null texts have zero words, and duplicates are sampled equally often.
    """
    weights = queries.assign_source_weights(docs)
    plan = mixing.plan_mix(
        docs, word_count(), weights, queries.MIX_SCALE, queries.MAX_EPOCHS
    )
    return mixing.sample_mix(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode `text`, replacing it with `token_ids`, `n_tokens` and a `round_trips` flag.

    All rows are kept, null texts have no tokens, and existing output columns are overwritten.
    """
    bpe = Bpe.from_file(vocabulary_file(queries.BPE_FILE))
    encoded = unpack_rows(
        pack_rows(repartition_if_small(docs), encoded=bpe.round_trip("text")),
        token_ids=col("encoded.token_ids"),
        n_tokens=size("encoded.token_ids").cast("bigint"),
        round_trips=col("encoded.decoded_text") == sanitize_text("row.text"),
    )
    return encoded.drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_each_text),
    ("near_dedup", keep_one_of_each_family),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    return _materialize_stages(spark, [stage for _, stage in STAGES], sf_dir)


@tidy
def _materialize_stages(
    spark: SparkSession, stages: Sequence[Stage], sf_dir: str
) -> DataFrame:
    """Materialize and return the last stage's output, then clean up its intermediate input."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    return materialize(
        stages[-1](spark, _materialize_stages(spark, stages[:-1], sf_dir), sf_dir)
    )
