"""Approximate distinct counts using compact sketches that can be stored and merged.

A theta sketch retains the smallest hashes of a set. It is therefore exact for small sets, and its
estimate depends only on the set, not on row order, duplicates or partitioning.
"""

# 2 ** 14 hashes give a standard error of 0.8% and take at most 128 KiB.
_LG_CONFIG_K = 14


def distinct_sketch(*columns: str) -> str:
    """Aggregate the distinct combinations of `columns` into a sketch, skipping any with a null."""
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"theta_sketch_agg(IF({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_LG_CONFIG_K})"


def union_sketches(sketch: str) -> str:
    """Aggregate a column of sketches into their union."""
    return f"theta_union_agg({sketch}, {_LG_CONFIG_K})"


def estimate_distinct(sketch: str) -> str:
    """Estimate the number of distinct values from a sketch."""
    return f"theta_sketch_estimate({sketch})"
