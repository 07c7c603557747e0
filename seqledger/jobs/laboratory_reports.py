"""Jobs that report on libraries, subjects, runs and compute costs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seqledger.business import effectivity
from seqledger.business.workflow_state import WORKFLOW_RUN_CURRENT
from seqledger.files import checkpointed
from seqledger.functions.cells import clean_columns, filled
from seqledger.functions.sql import literal
from seqledger.jobs.trial import (
    CATCH_UP,
    FULL_LOAD,
    build_preview_inputs,
    replay_loads,
    build_vault_inputs,
)
from seqledger.marts.files import MART_BAM, MART_FASTQ
from seqledger.marts.lims import MART_LIMS
from seqledger.marts.workflows import MART_WORKFLOW
from seqledger.plans.load import Inputs
from seqledger.plans.warehouse import Upstream
from seqledger.reports import billing, durations, identities, libraries, timelines
from seqledger.sources import feeds
from seqledger.sources.objects import select_addresses
from seqledger.sources.tables import Sources
from seqledger.staging.usage import STAGE_USAGE_REPORT
from seqledger.vault.links import LINK_LIBRARY_WORKFLOW_RUN, LINK_SUBJECT_EXTERNAL
from seqledger.vault.workflow_satellites import SAT_WORKFLOW_RUN_STATE

# The duration model is trained on runs that started before this cutoff and evaluated on the rest.
TRAINING_END = datetime(2025, 2, 15)
# A run is overdue once its elapsed time exceeds this multiple of its predicted duration.
OVERDUE_FACTOR = 3.0


def library_completeness(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Report whether each sequenced library has FASTQ files, BAM files and a successful workflow run."""
    marts = (MART_LIMS, MART_FASTQ, MART_BAM, MART_WORKFLOW)
    warehouse = (
        warehouse
        or replay_loads(spark, source_dir, marts, [FULL_LOAD], Upstream.LOAD).folder
    )
    return libraries.compute_library_completeness(
        *map(build_vault_inputs(spark, source_dir, warehouse).read, marts)
    )


def library_workflow_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all linked workflow run and library pairs, plus unmatched runs and libraries."""
    read = Sources(spark, source_dir).read
    workflow_changes_df = read("workflow_changes")
    tracking_ids_df = (
        read("tracking_sheet")
        .selectExpr(*clean_columns("library_id"))
        .where(filled("library_id"))
    )
    registry_ids_df = feeds.LIBRARY.ids(read("metadata_changes")).select("library_id")
    return libraries.compute_workflow_coverage(
        runs=feeds.WORKFLOW_RUN.ids(workflow_changes_df)
        .select("portal_run_id")
        .distinct(),
        libraries=tracking_ids_df.unionByName(registry_ids_df).distinct(),
        pairs=_get_run_library_pairs(workflow_changes_df),
    )


def library_file_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the files attributed to each library by run lineage and by the IDs in their paths."""
    read = Sources(spark, source_dir).read
    run_library_df = _get_run_library_pairs(read("workflow_changes"))
    return libraries.compute_file_lineage(
        select_addresses(read("object_changes")), run_library_df
    )


def library_source_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find library attributes that differ between the latest tracking sheet and the metadata registry."""
    read = Sources(spark, source_dir).read
    return libraries.find_source_conflicts(
        read("tracking_sheet"), read("metadata_changes")
    )


def usage_cost_by_project(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Allocate monthly compute costs to projects based on the libraries each run analysed."""
    inputs = build_vault_inputs(spark, source_dir, warehouse)
    return billing.allocate_cost_by_project(
        inputs.read(STAGE_USAGE_REPORT),
        inputs.read(LINK_LIBRARY_WORKFLOW_RUN),
        effectivity.get_current_link_targets(
            inputs, [effectivity.EFFSAT_LIBRARY_PROJECT]
        ),
    )


def sequencing_run_status_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sequencing run's status history as effectivity periods."""
    return timelines.compute_status_periods(
        Sources(spark, source_dir).read("sequencing_changes")
    )


def workflow_state_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize workflow state transitions and the time spent in the preceding state."""
    return timelines.summarize_state_transitions(
        Sources(spark, source_dir).read("workflow_changes")
    )


def workflow_sample_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each library's sample as of its association with a run, and flag reassignments."""
    inputs = build_preview_inputs(spark, source_dir)
    return timelines.get_sample_as_of_association(
        _get_run_library_pairs(inputs.sources.read("workflow_changes")),
        inputs.read(effectivity.EFFSAT_LIBRARY_SAMPLE, repeats_ok=True),
    )


def subject_identity_clusters(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Cluster internal subjects that are connected through shared external IDs."""
    subject_links_df = build_vault_inputs(spark, source_dir, warehouse).read(
        LINK_SUBJECT_EXTERNAL
    )
    return identities.cluster_subjects(subject_links_df)


def run_alias_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each workflow run alias to its root run, and flag cycles."""
    return identities.resolve_run_aliases(
        Sources(spark, source_dir).read("run_aliases")
    )


def workflow_duration_model(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    at: datetime = TRAINING_END,
) -> DataFrame:
    """Train the duration model and return actual and predicted durations for the held-out runs."""
    successful_runs_df = durations.get_successful_runs(
        _get_runs_with_sizes(build_vault_inputs(spark, source_dir, warehouse, CATCH_UP))
    )
    is_training_run = f"run_start < {literal(at)}"
    model = durations.DurationModel.fit(successful_runs_df.where(is_training_run))
    return model.predict(successful_runs_df.where(f"NOT {is_training_run}")).select(
        "portal_run_id", "workflow_name", "actual_seconds", "predicted_seconds"
    )


def overdue_workflow_runs(
    spark: SparkSession,
    source_dir: str,
    warehouse: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Find unfinished runs that have exceeded ``OVERDUE_FACTOR`` times their predicted duration.

    Runs are evaluated as of ``at``, which defaults to the workflow feed's latest CDC timestamp.
    """
    inputs = build_vault_inputs(spark, source_dir, warehouse, CATCH_UP)
    if at is None:
        (latest_cdc_ts,) = (
            inputs.sources.read("workflow_changes")
            .selectExpr("max(cdc_timestamp)")
            .first()
        )
        at = latest_cdc_ts or inputs.load.run_time
    states_df = inputs.read(SAT_WORKFLOW_RUN_STATE, repeats_ok=True)
    return durations.find_overdue_runs(
        _get_runs_with_sizes(inputs), states_df, at, OVERDUE_FACTOR
    )


def _get_runs_with_sizes(inputs: Inputs) -> DataFrame:
    runs_df = inputs.read(WORKFLOW_RUN_CURRENT)
    run_library_df = inputs.read(LINK_LIBRARY_WORKFLOW_RUN)
    return checkpointed(durations.get_runs_with_library_count(runs_df, run_library_df))


def _get_run_library_pairs(workflow_changes_df: DataFrame) -> DataFrame:
    junction_df = feeds.filter_source_table(workflow_changes_df, "association")
    return feeds.resolve_junction_pairs(
        junction_df, workflow_changes_df, feeds.WORKFLOW_RUN, feeds.LIBRARY
    )
