"""Predefined corpus jobs. Each applies one operator to a whole table and reports per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, get, lit, sha2

from quayside.functions.sql import literal
from quayside.llm import language, mixing
from quayside.llm.alignment import Aligner, align_tokens, score_links
from quayside.llm.bpe import Bpe, with_tokens
from quayside.llm.corpus import (
    alias_columns,
    read_table,
    text_bytes,
    vocabulary_file,
    word_count,
)
from quayside.llm.exact_dedup import mark_duplicates
from quayside.llm.fertility import PieceVocabulary, RankVocabulary
from quayside.llm.near_dedup import group_near_duplicates
from quayside.llm.prefix_trie import build_trie, with_end_digests
from quayside.llm.quality import evaluate_quality
from quayside.llm.simhash import cluster_near_duplicates
from quayside.llm.substring_dedup import remove_repeated_words
from quayside.llm.suffix_array_dedup import remove_repeated_bytes
from quayside.llm.token_spans import ByteLevelTokenizer, PieceTokenizer
from quayside.llm.toxicity import ToxicityModel, score_toxicity
from quayside.llm.url_filter import RULE_COLUMNS, apply_url_rules, url_host
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import number_rows
from quayside.plans.parallel import repartition_if_small
from quayside.plans.scratch import materialize

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Weights are assigned to sources round-robin. The target mix is 1.5 times the corpus size.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SCALE = 1.5
MAX_EPOCHS = 2

_N_REMOVED_EXPR = (
    "aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start) AS n_removed"
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word sequences and summarize each document's remaining text."""
    docs = remove_repeated_words(_read_texts(spark, data_dir), min_words=35)
    return docs.selectExpr(
        "doc_id", "n_words", _N_REMOVED_EXPR, "sha2(kept_text, 256) AS kept_sha256"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 75% of their five-word shingles."""
    return group_near_duplicates(_read_texts(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identical documents, keeping the one with the largest id."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(text_bytes(), 256)
    )
    marked = mark_duplicates(docs, keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    values = ", ".join(f"({', '.join(map(literal, rule))})" for rule in URL_RULES)
    return apply_url_rules(
        pages, spark.sql(f"VALUES {values}").toDF(*RULE_COLUMNS)
    ).drop("url")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as BPE tokens and decode it back to text."""
    bpe = Bpe.from_file(vocabulary_file(BPE_FILE))
    return with_tokens(
        repartition_if_small(_read_texts(spark, data_dir)), bpe
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample sources by weight and report the number of words sampled from each document."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = mixing.plan_mix(
        doc_sizes, col("size"), assign_source_weights(doc_sizes), MIX_SCALE, MAX_EPOCHS
    )
    return mixing.with_sample_counts(doc_sizes, plan).selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and page. Rows have either `doc_id` or `page_id`."""
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        *alias_columns(
            text=language.extract_visible_text(),
            host=url_host(),
            declared=language.extract_declared_language(),
        ),
    )
    docs_and_pages = docs.selectExpr("doc_id", "text", "source AS host").unionByName(
        pages, True
    )
    model = language.LanguageModel.fit(docs)
    return language.identify_languages(docs_and_pages, model, ["doc_id", "page_id"])


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize each document's remaining text."""
    return remove_repeated_bytes(
        _read_texts(spark, data_dir), min_bytes=200
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate document quality using word statistics and two vocabularies' tokenization metrics."""
    vocabularies = [
        PieceVocabulary(vocabulary_file(PIECE_FILE)),
        RankVocabulary(vocabulary_file(RANK_FILE)),
    ]
    return evaluate_quality(read_table(spark, data_dir, "documents"), vocabularies)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on an 80% split of the labeled documents and score all documents."""
    docs = _read_texts(spark, data_dir).selectExpr(
        "*", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = ToxicityModel.fit(
        lookup_join(docs.filter("NOT held_out"), labels, ["doc_id"], "inner")
    )
    return score_toxicity(repartition_if_small(docs), model).selectExpr(
        "doc_id",
        "held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(offending) AS n_offending",
        "get(offending, 0).start AS first_offending_at",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and score the links by frequency."""
    tokenizer_a = ByteLevelTokenizer(vocabulary_file(BPE_FILE))
    tokenizer_b = PieceTokenizer(vocabulary_file(PIECE_FILE))
    aligned = align_tokens(
        repartition_if_small(_read_texts(spark, data_dir)),
        Aligner(tokenizer_a, tokenizer_b, spans=False),
    )
    summary_columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    digest_sql = "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    scored = score_links(aligned.selectExpr(*summary_columns, digest_sql, "pairs"))
    return scored.select(*summary_columns, "n_best", "count_sum", "groups_sha256")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHashes of three-word shingles are within Hamming distance 2."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), max_distance=2, width=3
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct conversation prefix and the savings from sharing it."""
    trie = build_trie(read_table(spark, data_dir, "conversations"))
    return with_end_digests(trie).drop("node", "parent")


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to sources sorted by name, nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [asc_nulls_last("source")], "n"
    ).rows
    weight = get(
        lit(SOURCE_WEIGHTS), ((col("n") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    )
    return sources.select("source", weight.alias("weight"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
