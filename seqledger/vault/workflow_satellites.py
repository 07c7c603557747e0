"""Satellites for workflow runs."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import get_max_row_per_key
from seqledger.operators.upserts import (
    build_changed_condition,
    build_newer_condition,
    build_update_mapping,
)
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import unique
from seqledger.sources.feeds import CHANGE_ORDER, filter_source_table
from seqledger.sources.schemas import LEGACY_WORKFLOWS, WORKFLOW_CHANGES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault import references
from seqledger.vault.hubs import HUB_WORKFLOW_RUN
from seqledger.vault.origins import WORKFLOWS, Origin, build_legacy_origin
from seqledger.vault.references import WORKFLOW_INDEX
from seqledger.vault.satellite import CHANGE_SEQ, Satellite, last_change

DEFINITION_COLUMNS = (
    "workflow_name",
    "workflow_version",
    "execution_engine",
    "engine_definition_id",
    "validation_state",
    "code_version",
)
_RUN_ID = Schema("portal_run_id")


def _read_latest_definitions(inputs: Inputs) -> DataFrame:
    changes_df = filter_source_table(
        inputs.changes(WORKFLOWS.name), "definition"
    ).where("record_id IS NOT NULL")
    versions_df = changes_df.selectExpr(
        "record_id AS definition_ref", *DEFINITION_COLUMNS, *CHANGE_ORDER
    )
    latest_df = get_max_row_per_key(versions_df, ["definition_ref"], CHANGE_ORDER)
    return latest_df.selectExpr("*", inputs.load.stamp)


# The latest version of each workflow definition, and the load that last changed its attributes.
_DEFINITIONS_SPEC = TableSpec(
    "workflow_definitions",
    Schema("definition_ref, load_datetime timestamp_ntz", *DEFINITION_COLUMNS)
    + WORKFLOW_CHANGES.only("cdc_timestamp, change_seq"),
    key=("definition_ref",),
)
_DEFINITION_UPDATE_EXPRS = build_update_mapping(*DEFINITION_COLUMNS, *CHANGE_ORDER) | {
    "load_datetime": f"IF({build_changed_condition(*DEFINITION_COLUMNS)}, new.load_datetime, old.load_datetime)"
}
WORKFLOW_DEFINITIONS = ComputedModel(
    _DEFINITIONS_SPEC,
    _read_latest_definitions,
    write=partial(
        StoredTable.merge,
        update=_DEFINITION_UPDATE_EXPRS,
        when=build_newer_condition(*CHANGE_ORDER),
    ),
    tests=(unique(_DEFINITIONS_SPEC, "definition_ref"),),
    sources=(WORKFLOWS.name,),
    reads_ahead=True,
)
_RUN_ORIGIN = WORKFLOW_INDEX.origin(references.RUN_DEFINITION)


def _read_runs_with_definitions(inputs: Inputs) -> DataFrame:
    """Join run records to their latest definition. Unmatched runs are deferred until it arrives."""
    definitions_df = inputs.read(WORKFLOW_DEFINITIONS).select(
        "definition_ref", *DEFINITION_COLUMNS
    )
    return _RUN_ORIGIN.read(inputs).join(
        prepare_for_skew_join(definitions_df), "definition_ref"
    )


def _build_history_satellite(name: str, origin: Origin, attributes: str) -> Satellite:
    """Build a satellite of every distinct change to a table, enriched by the origin's feed lookups."""
    return Satellite(
        name,
        HUB_WORKFLOW_RUN,
        origin,
        WORKFLOW_CHANGES.only(f"record_id, {attributes}, op, cdc_timestamp"),
        fold=last_change,
        carried=_RUN_ID + CHANGE_SEQ,
    )


SAT_WORKFLOW_RUN_DETAIL = _build_history_satellite(
    "sat_workflow_run_detail",
    replace(
        _RUN_ORIGIN, read=_read_runs_with_definitions, lookups=(WORKFLOW_DEFINITIONS,)
    ),
    f"""execution_id, workflow_run_name, comment_text, analysis_run_id, definition_ref,
    {", ".join(DEFINITION_COLUMNS)}""",
)
SAT_WORKFLOW_RUN_STATE = _build_history_satellite(
    "sat_workflow_run_state",
    WORKFLOW_INDEX.origin(references.WORKFLOW_STATE),
    "status, state_timestamp, comment_text, payload_id, run_ref",
)
SAT_WORKFLOW_RUN_COMMENT = _build_history_satellite(
    "sat_workflow_run_comment",
    WORKFLOW_INDEX.origin(references.WORKFLOW_COMMENT),
    """comment_text, created_at, created_by, updated_at, is_deleted, run_ref, analysis_run_id,
    severity""",
)
# The legacy portal's runs, not deduplicated. The portal reused some run ids.
SAT_WORKFLOW_RUN_LEGACY = Satellite(
    "sat_workflow_run_legacy",
    HUB_WORKFLOW_RUN,
    build_legacy_origin("legacy_workflows"),
    LEGACY_WORKFLOWS.without("portal_run_id"),
    carried=_RUN_ID,
)

WORKFLOW_SATELLITES = (
    SAT_WORKFLOW_RUN_DETAIL,
    SAT_WORKFLOW_RUN_STATE,
    SAT_WORKFLOW_RUN_COMMENT,
    SAT_WORKFLOW_RUN_LEGACY,
)
