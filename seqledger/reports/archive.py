"""Report whether workflow outputs in working storage have been archived."""

from pyspark.sql import DataFrame

from seqledger.functions import identifiers
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.sources.objects import VERSION_KEY, live_versions

ARCHIVE_ROOT = "v1/"


def compute_archive_coverage(changes_df: DataFrame) -> DataFrame:
    """Return each live output version with its archive copy count and ``outcome``.

    Copies are matched on workflow run and run-relative path. The outcome is ``archived`` if a copy
    has the same size, ``unconfirmed`` if sizes differ or are unknown, and ``missing`` if there is
    no copy. Copies are pre-aggregated to avoid join fan-out when both sides have many versions.
    """
    path_key = ["portal_run_id", "tail"]
    path_size_key = ["portal_run_id", "tail", "size_bytes"]
    is_archived = f"startswith(object_key, '{ARCHIVE_ROOT}')"
    is_output = f"NOT {is_archived} AND {identifiers.is_workflow_output('object_key')}"
    outputs_df, archived_df = (
        _extract_run_relative_paths(changes_df.where(predicate))
        for predicate in (is_output, is_archived)
    )
    copies_by_size_df = aggregate(
        archived_df, path_size_key, "count(*) AS equal_copies"
    )
    copies_by_path_df = aggregate(
        copies_by_size_df, path_key, "sum(equal_copies) AS copies"
    )
    return (
        outputs_df.join(prepare_for_skew_join(copies_by_path_df), path_key, "left")
        .join(prepare_for_skew_join(copies_by_size_df), path_size_key, "left")
        .selectExpr(
            *VERSION_KEY,
            "portal_run_id",
            "size_bytes",
            "coalesce(copies, 0) AS archive_copies",
            """CASE WHEN equal_copies > 0 THEN 'archived' WHEN copies > 0 THEN 'unconfirmed'
               ELSE 'missing' END AS outcome""",
        )
    )


def _extract_run_relative_paths(changes_df: DataFrame) -> DataFrame:
    paths_df = live_versions(changes_df, "size_bytes").selectExpr(
        "*",
        f"{identifiers.workflow_run_id('object_key')} AS portal_run_id",
        f"{identifiers.workflow_run_subpath('object_key')} AS tail",
    )
    return paths_df.where("tail IS NOT NULL")
