"""Workflow mart listing the workflow runs for each library."""

from pyspark.sql import DataFrame

from seqledger.business.workflow_state import WORKFLOW_RUN_WITH_ALIASES
from seqledger.functions.times import seconds_between
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.vault.links import LINK_LIBRARY_WORKFLOW_RUN


def _get_workflow_run_libraries(inputs: Inputs) -> DataFrame:
    """Return one row per non-deleted run and library, with a null library for unlinked runs."""
    runs_df = inputs.read(WORKFLOW_RUN_WITH_ALIASES).where("is_deleted = 0")
    libraries_df = inputs.read(LINK_LIBRARY_WORKFLOW_RUN).select(
        "portal_run_id", "library_id"
    )
    duration_expr = (
        f"try_cast({seconds_between('run_start', 'run_end')} AS decimal(12,4))"
    )
    return (
        prepare_for_skew_join(runs_df)
        .join(libraries_df, "portal_run_id", "left")
        .selectExpr(
            "portal_run_id",
            "library_id",
            "workflow_name",
            "workflow_version",
            "upper(run_status) AS workflow_status",
            "run_start AS workflow_start",
            "run_end AS workflow_end",
            f"{duration_expr} AS workflow_duration",
            "run_comment AS workflow_comment",
        )
    )


MART_WORKFLOW = ComputedModel(
    TableSpec(
        "mart_workflow",
        Schema(
            """portal_run_id, library_id, workflow_name, workflow_version, workflow_status,
            workflow_start timestamp_ntz, workflow_end timestamp_ntz,
            workflow_duration decimal(12,4), workflow_comment"""
        ),
        descending_by=("portal_run_id", "library_id"),
    ),
    _get_workflow_run_libraries,
    upstream=(WORKFLOW_RUN_WITH_ALIASES, LINK_LIBRARY_WORKFLOW_RUN),
)
