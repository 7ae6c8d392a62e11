"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = """
    row id variant key content copies count size spans cut kept kept_text keep_id digest host path
    rule prefix score target token_ids n_tokens n_words bucket component language _salt a.b c`d
""".split()


def generate_words(seed: int, num_words: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    return [f"{'wé語'[n % 3]}{n}" for n in rng.choices(range(vocab_size), k=num_words)]


def create_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    docs_df = create_df(spark, schema, rows).repartition(3)
    extra_cols = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in docs_df.columns
    )
    return docs_df.select(
        "*", *extra_cols, create_map(lit(1), lit(2)).alias("settings")
    )
