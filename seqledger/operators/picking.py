"""Aggregation and deduplication by key.

Deduplication uses aggregations rather than ranking windows. Each task reduces its input to one row
per key before the shuffle, so even a heavily skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.functions.sql import struct


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by SQL expressions and compute SQL aggregates."""
    return df.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def get_max_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by the SQL sort expressions. Null keys are grouped too."""
    return _select_row_per_key("max", df, key_columns, order_by)


def get_min_row_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key by the SQL sort expressions. Null keys are grouped too."""
    return _select_row_per_key("min", df, key_columns, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Select one row per key, breaking ties on the other columns so retries are deterministic."""
    value_struct = struct(column for column in df.columns if column not in key_columns)
    sort_struct = struct([*order_by, f"{value_struct} AS picked"])
    deduplicated_df = aggregate(
        df, key_columns, f"{agg_func}({sort_struct}).picked AS picked"
    )
    return deduplicated_df.selectExpr(*key_columns, "picked.*")
