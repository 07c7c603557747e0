"""Jobs that load the raw vault's satellites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqledger.jobs.trial import (
    BACKFILL,
    CATCH_UP,
    GO_LIVE,
    union_with_label,
    replay_loads,
)
from seqledger.plans.load import Load
from seqledger.plans.warehouse import Upstream
from seqledger.storage.schema import Schema
from seqledger.vault import laboratory_satellites as laboratory
from seqledger.vault import object_satellites as objects
from seqledger.vault import sequencing_satellites as sequencing
from seqledger.vault import workflow_satellites as workflows
from seqledger.vault.satellite import Satellite


def sat_object_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the latest change per object version in each batch."""
    return _load_satellite(spark, source_dir, objects.SAT_OBJECT_HISTORY)


def sat_object_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the legacy file index, keyed by object hash key."""
    return _load_satellite(spark, source_dir, objects.SAT_OBJECT_LEGACY, [BACKFILL])


def sat_library_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the latest registry record per library in each batch."""
    return _load_satellite(spark, source_dir, laboratory.SAT_LIBRARY_CHANGES)


def sat_library_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each previously unseen version of a library's tracking sheet attributes."""
    return _load_satellite(
        spark, source_dir, laboratory.SAT_LIBRARY_TRACKING, upstream=Upstream.LOAD
    )


def sat_library_lims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each library's daily attributes from the legacy run sheet."""
    return _load_satellite(spark, source_dir, laboratory.SAT_LIBRARY_LIMS, [GO_LIVE])


def sat_register_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four project, owner and subject satellites and union their distinct changes."""
    warehouse = replay_loads(spark, source_dir, laboratory.REGISTER_SATELLITES)
    columns = Schema(
        """load_datetime, record_source, hash_diff, record_id, display_name, description, email,
        individual_source, op, cdc_timestamp"""
    ).names

    def read_with_common_schema(satellite: Satellite) -> DataFrame:
        sat_columns = satellite.columns.names
        exprs = (
            name if name in sat_columns else f"CAST(NULL AS string) AS {name}"
            for name in columns
        )
        key_expr = f"{satellite.parent.hash_key} AS entity_hk"
        return warehouse.read(satellite).selectExpr(key_expr, *exprs)

    entity_dfs = {
        sat.parent.entity: read_with_common_schema(sat)
        for sat in laboratory.REGISTER_SATELLITES
    }
    return union_with_label("entity", entity_dfs)


def sat_library_run_lims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the legacy run sheet's notes for each library and sequencing run."""
    return _load_satellite(
        spark, source_dir, sequencing.SAT_LIBRARY_RUN_LIMS, [GO_LIVE]
    )


def sat_library_run_association(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of associations between libraries and sequencing runs."""
    return _load_satellite(spark, source_dir, sequencing.SAT_LIBRARY_RUN_ASSOCIATION)


def sat_sequencing_run_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load an end-of-day snapshot of each sequencing run for every day it changed."""
    return _load_satellite(spark, source_dir, sequencing.SAT_SEQUENCING_RUN_DAILY)


def sat_sequencing_run_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of sequencing run states."""
    return _load_satellite(spark, source_dir, sequencing.SAT_SEQUENCING_RUN_STATE)


def sat_sequencing_run_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of sequencing run comments."""
    return _load_satellite(spark, source_dir, sequencing.SAT_SEQUENCING_RUN_COMMENT)


def sat_workflow_run_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of workflow runs, joined to their latest workflow definitions."""
    return _load_satellite(spark, source_dir, workflows.SAT_WORKFLOW_RUN_DETAIL)


def sat_workflow_run_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of workflow run states."""
    return _load_satellite(spark, source_dir, workflows.SAT_WORKFLOW_RUN_STATE)


def sat_workflow_run_comment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the change history of workflow run comments."""
    return _load_satellite(spark, source_dir, workflows.SAT_WORKFLOW_RUN_COMMENT)


def sat_workflow_run_legacy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the legacy portal's workflow runs, keyed by workflow run hash key."""
    return _load_satellite(
        spark, source_dir, workflows.SAT_WORKFLOW_RUN_LEGACY, [GO_LIVE]
    )


def _load_satellite(
    spark: SparkSession,
    source_dir: str,
    satellite: Satellite,
    loads: Sequence[Load] = (GO_LIVE, CATCH_UP),
    upstream: Upstream = Upstream.DERIVE,
) -> DataFrame:
    satellite_df = replay_loads(spark, source_dir, [satellite], loads, upstream).read(
        satellite
    )
    return satellite_df.selectExpr(*satellite.columns.names)
