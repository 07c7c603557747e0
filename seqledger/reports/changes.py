"""Diff a mart before and after a load, to help staff explain added, removed and changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.files import checkpointed
from seqledger.functions.sql import literal
from seqledger.operators.affected import AffectedRows
from seqledger.operators.picking import aggregate

# Key columns of each mart. Keys are not unique for files with multiple live versions.
MART_KEYS = {
    "mart_lims": ("library_id", "sequencing_run_id"),
    "mart_fastq": ("bucket", "object_key", "library_id"),
    "mart_bam": ("bucket", "object_key", "library_id"),
    "mart_workflow": ("portal_run_id", "library_id"),
    "mart_workflow_output": ("portal_run_id", "bucket"),
}


def changed_keys(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str],
    ignore_cols: Sequence[str] = ("load_datetime",),
) -> DataFrame:
    """Return each differing key with its ``change``, ``changed_columns`` and before/after counts.

    ``change`` is 'added', 'removed' or 'changed'; columns are listed only for 'changed'. Duplicate
    keys are allowed and comparisons are null-safe. Rows are compared by sums of 64-bit hashes,
    which are partially aggregated before the shuffle, so skewed keys add no extra cost. Whole rows
    are compared first, and only changed keys are then compared column by column.
    """
    compare_cols = [
        name for name in after_df.columns if name not in (*key_cols, *ignore_cols)
    ]

    def build_diff_sql(*columns: str) -> str:
        hash_args = ", ".join(f"{name} IS NULL, {name}" for name in columns)
        return f"sum(side * CAST(xxhash64({hash_args}) AS decimal(19))) <> 0"

    column_diffs_sql = ", ".join(
        f"IF({build_diff_sql(name)}, {literal(name)}, NULL)" for name in compare_cols
    )
    combined_df = before_df.selectExpr("*", "-1 AS side").unionByName(
        after_df.selectExpr("*", "1 AS side")
    )
    count_exprs = (
        "count_if(side < 0) AS rows_before",
        "count_if(side > 0) AS rows_after",
    )
    exists_in_both = "least(rows_before, rows_after) > 0"
    key_summary_df = aggregate(
        combined_df,
        key_cols,
        *count_exprs,
        f"{build_diff_sql(*key_cols, *compare_cols)} AS differs",
    )
    diff_df = checkpointed(key_summary_df.where("differs").drop("differs"))
    affected_rows = AffectedRows.by(diff_df.where(exists_in_both).select(*key_cols))
    changed_columns_sql = (
        f"concat_ws(',', {column_diffs_sql or 'NULL'}) AS changed_columns"
    )
    changed_df = aggregate(
        affected_rows.among(combined_df), key_cols, *count_exprs, changed_columns_sql
    )
    added_or_removed_df = diff_df.where(f"NOT {exists_in_both}")
    return changed_df.unionByName(
        added_or_removed_df, allowMissingColumns=True
    ).selectExpr(
        *key_cols,
        "IF(rows_before = 0, 'added', IF(rows_after = 0, 'removed', 'changed')) AS change",
        "changed_columns",
        "rows_before",
        "rows_after",
    )
