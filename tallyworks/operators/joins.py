"""Skew-tolerant joins and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with unique join keys.

    Adaptive query execution broadcasts the lookup if its runtime size allows, and otherwise splits
    the skewed partitions of ``df``. Splitting requires both sides to come directly from a shuffle,
    which is not the case after an aggregate or join on the same key. The rebalance hint restores
    that shuffle.
    """
    return df.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, deduplicating map-side before the shuffle."""
    return _deduplicate_by_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``; see :func:`first_per_key`."""
    return _deduplicate_by_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(column for column in df.columns if column not in keys))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("chosen")).select(*keys, "chosen.*")
