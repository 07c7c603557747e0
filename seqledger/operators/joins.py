"""Skew-tolerant joins and balanced unions."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

_MAX_COALESCE_PARTITIONS = 2**24


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names."""
    df_list = list(dfs)
    if len(df_list) == 1:
        return df_list[0]
    # Use a balanced tree so Spark does not re-analyze the first DataFrame for every union.
    midpoint = len(df_list) // 2
    return union_all(df_list[:midpoint]).unionByName(union_all(df_list[midpoint:]))


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Enable skew join optimization for a DataFrame that was just grouped by the join key.

    Adaptive query execution only splits a skewed key across tasks if both sides come directly from
    a shuffle. A grouped side would reuse its partitioning and pin the key to one task. Coalescing
    to a higher partition count moves no rows, but makes Spark discard the known partitioning.
    """
    return lookup_df.coalesce(_MAX_COALESCE_PARTITIONS)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns."""
    return df.join(
        prepare_for_skew_join(keys_df.distinct()), keys_df.columns, "left_semi"
    )
