"""Filtering, deduplicating and upserting rows by key, without collecting keys to the driver."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, max_by


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to a table whose join key may be skewed.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come
    directly from a shuffle, which an aggregate on the join key does not. Only the small side gets
    the extra shuffle, which also provides size statistics, so it is broadcast if it fits.
    """
    return aggregated_df.hint("rebalance")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns. Null keys never match."""
    distinct_keys_df = prepare_for_skew_join(keys_df.dropna().distinct())
    return df.join(distinct_keys_df, keys_df.columns, "left_semi").select(*df.columns)


def keep_last(
    df: DataFrame,
    key: Sequence[str],
    version: Column | str,
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the highest version and optionally adding the key's row count.

    Versions must be non-null and unique within a key; pass a struct to add a tie-breaker. Using
    an aggregation rather than a window allows partial aggregation before the shuffle.
    """
    latest_values = [
        max_by(name, version).alias(name) for name in df.columns if name not in key
    ]
    latest_df = df.groupBy(*key).agg(*latest_values, count("*").alias("_count"))
    return latest_df.select(
        *df.columns, *([col("_count").alias(count_as)] if count_as else [])
    )


def upsert_by_keys(
    existing_df: DataFrame, keys_df: DataFrame, updates_df: DataFrame
) -> DataFrame:
    """Replace all existing rows matching the distinct keys in ``keys_df`` with ``updates_df``."""
    unmatched_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
    return unmatched_df.unionByName(updates_df, allowMissingColumns=True).select(
        *existing_df.columns
    )
