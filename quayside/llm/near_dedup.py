"""Near-duplicate detection: HyperMinHash LSH finds candidates, and exact Jaccard verifies them.

1. Documents verified to have the same shingle set are collapsed to one representative.
2. Representatives that match on a band of registers share an LSH *bucket*.
3. Boilerplate and large duplicate clusters produce oversized (`crowded`) buckets. These are never
   truncated: their documents are re-bucketed by their rarest shingles. This prefix filtering
   cannot miss a similar pair (Xiao et al. 2008).
4. Each bucket member is compared with the bucket's leader, which resolves most buckets. If only a
   few members remain outside the largest component (`outsiders`), they are compared with the rest.
5. If many remain, the bucket is *unresolved*, as with templated texts that have no rare shingles.
   Its documents fall back to their band buckets, and unresolved bands are split on additional
   registers as long as that halves their candidate pairs (Christiani and Pagh 2017). Step 4
   applies at every level.
6. A comparison first checks the Hamming distance of the registers' last bits within the join, then
   estimates the similarity from the full sketches. Texts are joined in and their shingle sets
   intersected only for pairs that pass both filters.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from quayside.functions.sql import exprs
from quayside.llm import arrays, hyperminhash
from quayside.llm.corpus import (
    ROW_KEY,
    alias_columns,
    row_key,
    text_bytes,
    exclude_rows,
)
from quayside.operators.graphs import connected_components
from quayside.operators.joins import find_hot_keys, lookup_join, salted_join
from quayside.plans.parallel import repartition_if_small, run_concurrently
from quayside.plans.scratch import materialize, staged, tidy

# False negative rate: the probability that a pair exactly at the threshold shares no band.
_MISS_RATE = 2e-6

# An estimate may fall this many standard errors below the threshold. Sets smaller than
# `_ESTIMATED_SIZE` fill too few registers for that bound to hold, and are always compared exactly.
_ESTIMATE_ERRORS = 5.5
_ESTIMATED_SIZE = 32

# Sets the fan-out of a band split: a pair at the threshold shares this many sub-buckets on average.
_MAX_SPLIT_ROUNDS = 3

# Approximate maximum number of bucket members on each side of a task's pairwise join.
_TILE_SIZE = 2048

_MAX_REST_EXPR = "max(member.rest) AS rest"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: at least `percent` Jaccard similarity over `width`-word shingles.

    A bucket is oversized with more than `crowd` members, and unresolved with more than `tangle`
    members outside its largest component. Up to those limits, checking pairs within a join is
    cheaper than re-bucketing the documents.
    """

    percent: int = 75
    width: int = 5
    crowd: int = 16
    tangle: int = 256

    def __post_init__(self) -> None:
        if not 10 <= self.percent <= 100 or self.width < 1:
            raise ValueError("percent must be from 10 to 100, and width at least 1")

    def band_rows(self) -> int:
        """Return the largest number of registers per band that stays within `_MISS_RATE`."""
        return max(
            rows
            for rows in range(1, hyperminhash.BUCKETS + 1)
            if (1 - (self.percent / 100) ** rows) ** (hyperminhash.BUCKETS // rows)
            <= _MISS_RATE
        )

    def split_ways(self) -> int:
        """Return the fan-out of a band split, where each sub-bucket adds `band_rows` registers."""
        return math.ceil(_MAX_SPLIT_ROUNDS / (self.percent / 100) ** self.band_rows())

    def most_differing_bits(self, total_size: str) -> str:
        """Return SQL for the largest plausible last-bit Hamming distance of near-duplicates."""
        threshold = self.percent / 100
        buckets = hyperminhash.BUCKETS
        empty_fraction = f"exp(({total_size}) / {-(1 + threshold) * buckets}D)"
        mean = f"{buckets * (1 - threshold) / 2}D * (1 - {empty_fraction})"
        # The last term allows for the long upper tail of a small count.
        return (
            f"{mean} + {_ESTIMATE_ERRORS}D * sqrt({mean}) + {_ESTIMATE_ERRORS**2 / 8}D"
        )

    def holds(self, overlap: str, total_size: str) -> str:
        """Return SQL testing if two sets with this overlap and summed size meet the threshold."""
        return (
            f"{100 + self.percent}L * ({overlap}) >= {self.percent}L * ({total_size})"
        )

    def compare(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Check whether paired texts are near-duplicates, using exact shingles, not hashes."""
        return pa.array(
            map(self._are_near, left.to_pylist(), right.to_pylist()), pa.bool_()
        )

    def _are_near(self, left: bytes, right: bytes) -> bool:
        if left == right:
            return bool(left.strip())
        left_set, right_set = (
            hyperminhash.shingles(text, self.width) for text in (left, right)
        )
        overlap = len(left_set & right_set)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left_set) + len(right_set) - overlap
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `kept` flag.

    Documents are grouped into connected components of near-duplicates. A component is identified
    by its smallest id, and that document is kept. Shingles come from `hyperminhash.shingles` over
    the full `text`; a null or empty text has none and never matches. Other columns are ignored.

    All rows are returned. A row with a null id never matches and is kept. Rows with the same id
    form one document, with the matches of all its texts. Empty input gives empty output.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `group_near_duplicates` marks as kept, unchanged."""
    return exclude_rows(docs, _assign_components(docs, similarity).filter("NOT kept"))


@tidy
def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", *alias_columns(**row_key(), content=text_bytes()))
    sketch_udf = arrays.blockwise_udf(
        partial(hyperminhash.sketch, width=similarity.width),
        hyperminhash.SKETCH_TYPE,
        arrays.WORD_BLOCK,
    )
    sketches = materialize(
        repartition_if_small(texts)
        .withColumn("sketch", sketch_udf("content"))
        .select("doc_id", *ROW_KEY, "sketch.*")
    )
    eligible = sketches.filter("doc_id IS NOT NULL AND size > 0")
    texts = texts.filter("doc_id IS NOT NULL").select(*ROW_KEY, "content")
    duplicates = _find_shingle_set_duplicates(eligible, texts, similarity)
    representatives = lookup_join(eligible, duplicates, ROW_KEY, "left_anti")
    components = _find_components(representatives, texts, duplicates, similarity)

    joined = salted_join(
        sketches.select("doc_id", *ROW_KEY, "size"), components, ["doc_id"]
    )
    return joined.selectExpr(
        "doc_id",
        *ROW_KEY,
        "size AS n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "component IS NULL AS kept",
    )


@tidy
def _find_shingle_set_duplicates(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find rows with the same shingle digest as a smaller id (`first`), verified to be similar."""
    digest_groups = sketches.groupBy("digest").agg(
        *exprs("min(id) AS first", "count(*) AS n")
    )
    candidates = materialize(
        salted_join(
            sketches.select(*ROW_KEY, "digest"),
            digest_groups.filter("n > 1"),
            ["digest"],
            "inner",
        )
        .filter("id <> first")
        .selectExpr("id AS src", "variant", "first AS dst")
        .distinct()
    )
    ids = candidates.select("src").union(candidates.select("dst").distinct()).toDF("id")
    text_pairs = _join_pair_endpoints(
        candidates, materialize(lookup_join(texts, ids, ["id"], "left_semi").distinct())
    )
    confirmed = text_pairs.filter("of_src.variant = variant").filter(
        _texts_are_similar(similarity)
    )
    return materialize(confirmed.selectExpr("src AS id", "variant", "dst AS first"))


@tidy
def _find_components(
    sketches: DataFrame,
    texts: DataFrame,
    twins: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the `component` of every `doc_id` except the smallest in each component."""
    band_buckets = _band_buckets(sketches, similarity)
    candidate_ids = materialize(
        band_buckets.groupBy("id").agg(F.max("crowded").alias("crowded"))
    )

    def filter_to_candidates(table: DataFrame) -> DataFrame:
        return materialize(
            lookup_join(table, candidate_ids, ["id"], "inner").distinct()
        )

    tables = sketches.select("id", "size", "registers", "last_bits"), texts
    sketches, texts = run_concurrently(
        texts.sparkSession, *(partial(filter_to_candidates, table) for table in tables)
    )
    small_buckets = band_buckets.filter("NOT crowded").selectExpr(
        "bucket", "id", "size", "size AS rest"
    )
    buckets = small_buckets.union(
        _rare_shingle_buckets(texts.filter("crowded"), similarity)
    )
    linker = _Linker(
        sketches, texts, twins.select("id", "first").toDF("src", "dst"), similarity
    )

    is_unresolved = col("outsiders") > similarity.tangle
    using_bands = False
    while True:
        members = _with_leaders(buckets, sketches, similarity)
        linker.compare(_pairs(members, "leader", similarity))
        multi_component = _multi_component_buckets(members, linker.components)
        to_compare = multi_component.filter(~is_unresolved)
        unresolved = multi_component.filter(is_unresolved)
        if unresolved.isEmpty():
            buckets = buckets.limit(0)
        elif using_bands:
            buckets, unsplit = _split_buckets(unresolved, sketches, similarity)
            to_compare = to_compare.unionByName(unsplit)
        else:
            # The overlap bounds from prefix filtering also apply to band buckets.
            overlap_bounds = unresolved.groupBy("member.id", "member.size").agg(
                expr(_MAX_REST_EXPR)
            )
            buckets = band_buckets.filter("crowded").join(
                overlap_bounds, ["id", "size"]
            )
            using_bands = True
        linker.compare(
            _pairs(_cross_component_pairs(to_compare), "outsider", similarity)
        )
        if buckets.isEmpty():
            return linker.components.withColumnRenamed("node", "doc_id")


class _Linker:
    """Verifies each candidate pair once and maintains the connected `components` of all matches."""

    def __init__(
        self,
        sketches: DataFrame,
        texts: DataFrame,
        links: DataFrame,
        similarity: SimilarityConfig,
    ) -> None:
        self._confirmed = partial(
            _confirmed, sketches=sketches, texts=texts, similarity=similarity
        )
        self._links = links
        self._compared = links.limit(0)
        self.components: DataFrame | None = None

    def compare(self, pairs: DataFrame) -> None:
        new_pairs = links = materialize(pairs.subtract(self._compared))
        if not new_pairs.isEmpty():
            self._compared, links = self._compared.union(new_pairs), self._confirmed(
                new_pairs
            )
        if self.components is None or not links.isEmpty():
            self.components = self._links = connected_components(
                links.union(self._links)
            )


def _band_buckets(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of each non-singleton LSH `bucket`, flagged `crowded` if oversized."""
    band_keys = partial(hyperminhash.band_keys, rows=similarity.band_rows())
    keys = arrays.blockwise_udf(band_keys, "array<bigint>", arrays.WORD_BLOCK)(
        "registers"
    )
    with staged(sketches.select("id", "size", explode(keys).alias("bucket"))) as bands:
        oversized_sql = f"count > {similarity.crowd} AS crowded"
        return materialize(
            _filter_shared_buckets(bands).selectExpr(
                "bucket", "id", "size", oversized_sql
            )
        )


def _rare_shingle_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket each text by every shingle that could be the rarest it shares with a near-duplicate.

    `rest` is the prefix filter's suffix length: the number of shingles from that one to the most
    frequent, which is an upper bound on the pair's overlap.
    """
    shingle_udf = arrays.blockwise_udf(
        partial(_shingle_lists, width=similarity.width),
        "array<bigint>",
        arrays.WORD_BLOCK,
    )
    shingles = (
        repartition_if_small(texts)
        .withColumn("hashes", shingle_udf("content"))
        .selectExpr(
            *ROW_KEY, "bigint(size(hashes)) AS size", "explode_outer(hashes) AS bucket"
        )
    )
    suffix_len = "bigint(row_number() OVER (PARTITION BY id, variant ORDER BY count DESC, bucket))"
    with staged(shingles) as shingles:
        return materialize(
            _filter_shared_buckets(shingles)
            .selectExpr("bucket", "id", "size", f"{suffix_len} AS rest")
            .filter(similarity.holds("rest", "size + rest"))
        )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return salted_join(members, shared_buckets, ["bucket"], "inner")


def _with_leaders(
    buckets: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each viable `member` to its bucket's `leader`, the one with the fewest rarer shingles."""
    last_bits = sketches.select("id", "size", "last_bits")
    members = lookup_join(buckets, last_bits, ["id", "size"]).selectExpr(
        "bucket", "struct(size - rest AS rarer, id, size, rest, last_bits) AS member"
    )
    leaders = members.groupBy("bucket").agg(
        *exprs("min(member) AS leader", "min(member.size) AS smallest", "count(*) AS n")
    )
    hot_keys = find_hot_keys(buckets, ["bucket"])
    return materialize(
        salted_join(members, leaders.filter("n > 1"), ["bucket"], "inner", hot_keys)
        .filter(similarity.holds("member.rest", "member.size + smallest"))
        .select("bucket", "member", "leader")
    )


def _pairs(
    members: DataFrame, other_col: str, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct (`member`, `other_col`) id pairs that pass the size and last-bit filters."""
    total_size = f"member.size + {other_col}.size"
    distance = hyperminhash.differing_last_bits(
        "member.last_bits", f"{other_col}.last_bits"
    )
    # Each differing bit implies a shingle that is in only one of the two documents.
    max_overlap = (
        f"least(member.rest, {other_col}.rest, ({total_size} - ({distance})) DIV 2)"
    )
    ids = f"member.id, {other_col}.id"
    return (
        members.filter(
            f"member.id <> {other_col}.id AND {similarity.holds(max_overlap, total_size)}"
        )
        .filter(f"{distance} <= {similarity.most_differing_bits(total_size)}")
        .selectExpr(f"least({ids}) AS src", f"greatest({ids}) AS dst")
        .distinct()
    )


def _multi_component_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, with their component and bucket statistics."""
    assignments = materialize(
        lookup_join(
            members.selectExpr("bucket", "member", "member.id AS node"),
            components,
            ["node"],
        ).selectExpr("bucket", "member", "coalesce(component, node) AS component")
    )
    return materialize(
        salted_join(
            assignments,
            _bucket_component_stats(assignments, "bucket"),
            ["bucket"],
            "inner",
        )
    )


def _bucket_component_stats(assignments: DataFrame, *bucket_cols: str) -> DataFrame:
    """Count each multi-component bucket's `members` and those outside its `largest` component."""
    aggregates = exprs(
        "sum(count) AS members",
        "max(struct(count, component)).component AS largest",
        "sum(count) - max(count) AS outsiders",
    )
    component_sizes = assignments.groupBy(*bucket_cols, "component").count()
    return (
        component_sizes.groupBy(*bucket_cols).agg(*aggregates).filter("outsiders > 0")
    )


def _split_buckets(
    unresolved: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sub-buckets of `unresolved` buckets, and the rows of those not worth splitting."""
    fanout = similarity.split_ways()
    extend_keys = partial(
        hyperminhash.longer_keys, rows=similarity.band_rows(), ways=fanout
    )
    extend_udf = arrays.blockwise_udf(
        extend_keys, "array<array<bigint>>", arrays.CHARACTER_BLOCK
    )
    sub_buckets = (
        unresolved.groupBy("member.id", "member.size", "component")
        .agg(*exprs("collect_set(bucket) AS whole", _MAX_REST_EXPR))
        .join(sketches, ["id", "size"])
        .withColumn("parts", extend_udf("whole", "registers"))
        .selectExpr(
            "id", "size", "rest", "component", "inline_outer(arrays_zip(whole, parts))"
        )
        .selectExpr(
            "id", "size", "rest", "component", "whole", "explode(parts) AS bucket"
        )
    )
    with staged(sub_buckets) as sub_buckets:
        current_cost = unresolved.selectExpr(
            "bucket AS whole", "members * outsiders AS pairs"
        ).distinct()
        split_penalty = _bucket_component_stats(
            sub_buckets, "whole", "bucket"
        ).selectExpr("whole", "-2 * members * outsiders")
        gains = (
            current_cost.union(split_penalty)
            .groupBy("whole")
            .agg(F.sum("pairs").alias("gain"))
        )
        unsplit = materialize(gains.filter("gain < 0").select("whole"))
        accepted_splits = lookup_join(sub_buckets, unsplit, ["whole"], "left_anti")
        return (
            materialize(accepted_splits.select("bucket", "id", "size", "rest")),
            lookup_join(unresolved, unsplit.toDF("bucket"), ["bucket"], "left_semi"),
        )


def _cross_component_pairs(multi_component: DataFrame) -> DataFrame:
    """Pair each bucket `member` with each `outsider` of another component, tiled across tasks."""

    def assign_tile(count_col: str) -> str:
        return f"pmod(xxhash64(member.id), {count_col} DIV {_TILE_SIZE} + 1) AS tile_of_{count_col}"

    def explode_tiles(count_col: str) -> str:
        return (
            f"explode(sequence(0, {count_col} DIV {_TILE_SIZE})) AS tile_of_{count_col}"
        )

    members = multi_component.selectExpr(
        "*", assign_tile("members"), explode_tiles("outsiders")
    )
    outsiders = multi_component.filter("component <> largest").selectExpr(
        "bucket",
        "member AS outsider",
        "component AS outside",
        assign_tile("outsiders"),
        explode_tiles("members"),
    )
    joined = members.join(outsiders, ["bucket", "tile_of_members", "tile_of_outsiders"])
    return joined.filter("component = largest OR component < outside")


@tidy
def _confirmed(
    pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Filter `pairs` to near-duplicates, first by estimated and then by exact similarity."""
    threshold = similarity.percent / 100
    std_error = (
        math.sqrt(threshold * (1 - threshold) / hyperminhash.BUCKETS)
        + 1 / hyperminhash.BUCKETS
    )
    estimate = arrays.blockwise_udf(
        hyperminhash.estimate_jaccard, "double", arrays.WORD_BLOCK
    )("of_src.registers", "of_dst.registers", "of_src.size", "of_dst.size")
    too_small_to_estimate = col("of_src.size") < _ESTIMATED_SIZE
    candidates = materialize(
        _join_pair_endpoints(pairs, sketches)
        .filter(
            too_small_to_estimate
            | (estimate >= threshold - _ESTIMATE_ERRORS * std_error)
        )
        .select("src", "dst")
    )
    confirmed = _join_pair_endpoints(candidates, texts).filter(
        _texts_are_similar(similarity)
    )
    return materialize(confirmed.select("src", "dst"))


def _texts_are_similar(similarity: SimilarityConfig) -> Column:
    compare_udf = arrays.blockwise_udf(similarity.compare, "boolean", arrays.WORD_BLOCK)
    return compare_udf("of_src.content", "of_dst.content")


def _join_pair_endpoints(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Join the rows of `table` to both endpoints of each pair, as `of_src` and `of_dst`."""
    joined = pairs
    for endpoint in ("src", "dst"):
        rows = table.selectExpr(f"id AS {endpoint}", f"struct(*) AS of_{endpoint}")
        joined = salted_join(
            joined, rows, [endpoint], "inner", find_hot_keys(pairs, [endpoint])
        )
    return joined


def _shingle_lists(texts: pa.Array, width: int) -> pa.ListArray:
    shingle_sets = hyperminhash.shingle_hashes(texts, width)
    offsets = arrays.lengths_to_offsets([len(hashes) for hashes in shingle_sets])
    return arrays.to_list_array(np.concatenate(shingle_sets).view(np.int64), offsets)
