"""Build upsert change sets by classifying source rows as inserts or updates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from seqledger.functions.sql import struct

INSERT, UPDATE = "insert", "update"


def build_insert_changes(df: DataFrame) -> DataFrame:
    """Return a change set that marks every row as an insert."""
    return df.selectExpr(
        "*", f"'{INSERT}' AS change_type", "string(NULL) AS changed_columns"
    )


def build_upsert_changes(
    source_df: DataFrame,
    target_df: DataFrame,
    key_columns: Sequence[str],
    update: Mapping[str, str],
    when: str,
) -> DataFrame:
    """Return the rows that the upsert inserts or updates, each with its ``change_type``.

    ``update`` maps column names to SQL expressions over ``old`` and ``new``, applied where ``when``
    is true. For updated rows, ``changed_columns`` lists the columns whose values actually changed.
    """
    diff_exprs = (
        f"IF(old.{column} <=> ({update[column]}), NULL, '{column}')"
        for column in sorted(update)
    )
    changed_columns_expr = f"concat_ws(',', {', '.join(diff_exprs) or 'NULL'})"
    value_exprs = (
        f"IF(matched, {update.get(column, f'old.{column}')}, new.{column}) AS {column}"
        for column in source_df.columns
        if column not in key_columns
    )
    return (
        source_df.alias("new")
        .join(
            target_df.selectExpr("*", "true AS matched").alias("old"),
            list(key_columns),
            "left",
        )
        .where(f"matched IS NULL OR (({when}) AND {changed_columns_expr} <> '')")
        .selectExpr(
            *key_columns,
            *value_exprs,
            f"IF(matched, '{UPDATE}', '{INSERT}') AS change_type",
            f"IF(matched, {changed_columns_expr}, NULL) AS changed_columns",
        )
    )


def build_update_mapping(*columns: str) -> dict[str, str]:
    """Return an ``update`` mapping that copies these columns from the source row."""
    return {column: f"new.{column}" for column in columns}


def build_changed_condition(*columns: str) -> str:
    """Return a SQL predicate for source rows that differ from the target in any of these columns."""
    return " <> ".join(_build_new_old_structs(columns))


def build_newer_condition(*columns: str) -> str:
    """Return a SQL predicate for source rows that sort after the target row by these columns."""
    return " > ".join(_build_new_old_structs(columns))


def _build_new_old_structs(columns: Sequence[str]) -> list[str]:
    return [
        struct(f"{alias}.{column}" for column in columns) for alias in ("new", "old")
    ]
