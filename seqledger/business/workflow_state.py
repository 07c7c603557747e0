"""Current state of workflow runs, including aliases and runs from the legacy portal."""

from pyspark.sql import DataFrame

from seqledger.business.same_as import SAME_AS_WORKFLOW_RUN
from seqledger.files import checkpointed
from seqledger.functions.hashing import hash_diff
from seqledger.functions.sql import (
    to_flag,
    descending_int_key,
    nulls_last_sort_keys,
    is_in,
    struct,
)
from seqledger.operators.affected import AffectedRows
from seqledger.operators.joins import prepare_for_skew_join, union_all
from seqledger.operators.picking import aggregate, get_min_row_per_key
from seqledger.operators.upserts import INSERT
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel, make_merge_writer
from seqledger.quality.checks import Check, not_null, relationship, unique
from seqledger.sources.feeds import CHANGE_ORDER, TERMINAL_STATUSES, STARTED_STATUSES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_WORKFLOW_RUN
from seqledger.vault.workflow_satellites import (
    SAT_WORKFLOW_RUN_COMMENT,
    SAT_WORKFLOW_RUN_DETAIL,
    SAT_WORKFLOW_RUN_LEGACY,
    SAT_WORKFLOW_RUN_STATE,
    WORKFLOW_DEFINITIONS,
)

# Aggregate expressions over a run's state records.
RUN_START = f"min(state_timestamp) FILTER (WHERE {is_in('status', STARTED_STATUSES)})"
RUN_END = f"max(state_timestamp) FILTER (WHERE {is_in('status', TERMINAL_STATUSES)})"
STATE_SORT_KEY = struct(
    ("cdc_timestamp", *nulls_last_sort_keys("state_timestamp"), "change_seq")
)

_DEFINITION_COLUMNS = (
    "workflow_name",
    "workflow_version",
    "code_version",
    "validation_state",
)
RUN_STATE_SCHEMA = Schema(
    *_DEFINITION_COLUMNS,
    "run_status, run_start timestamp_ntz, run_end timestamp_ntz, run_comment, is_deleted smallint",
)
_RUN_KEY_SCHEMA = Schema("workflow_run_hk, load_datetime timestamp_ntz, portal_run_id")
_RUN_HASH_KEY_EXPR = f"{HUB_WORKFLOW_RUN.hash_value} AS workflow_run_hk"
_BASE_RUN_ID_COLUMN = "base_portal_run_id"
_AS_BASE = f"portal_run_id AS {_BASE_RUN_ID_COLUMN}"
_ALIAS_AS_RUN = "alias_portal_run_id AS portal_run_id"
_HISTORY_SATELLITES = (
    SAT_WORKFLOW_RUN_DETAIL,
    SAT_WORKFLOW_RUN_STATE,
    SAT_WORKFLOW_RUN_COMMENT,
)


def build_current_state(
    definitions_df: DataFrame,
    details_df: DataFrame,
    states_df: DataFrame,
    comments_df: DataFrame,
) -> DataFrame:
    """Return one row per run with details, aggregating each history by run before joining."""
    run_key = ["portal_run_id"]
    sort_key = struct((*CHANGE_ORDER, "load_datetime"))
    latest_details_df = aggregate(
        details_df, run_key, f"max_by(struct(definition_ref, op), {sort_key}) AS detail"
    )
    runs_df = latest_details_df.select(*run_key, "detail.*").join(
        prepare_for_skew_join(definitions_df), "definition_ref"
    )
    state_summary_df = aggregate(
        states_df,
        run_key,
        f"{RUN_START} AS run_start",
        f"{RUN_END} AS run_end",
        f"max_by(struct(status, comment_text), {STATE_SORT_KEY}) AS state",
    )
    latest_comments_df = aggregate(
        comments_df, run_key, f"max_by(comment_text, {sort_key}) AS last_comment"
    )
    return (
        runs_df.join(state_summary_df, run_key, "left")
        .join(latest_comments_df, run_key, "left")
        .selectExpr(
            "portal_run_id",
            *_DEFINITION_COLUMNS,
            "state.status AS run_status",
            "run_start",
            "run_end",
            "coalesce(state.comment_text, last_comment) AS run_comment",
            to_flag("op = 'D'") + " AS is_deleted",
        )
    )


def _build_changed_run_states(inputs: Inputs) -> DataFrame:
    """Build the current state of runs with new history or a changed workflow definition."""
    affected = None
    if inputs.horizon is not None:
        change_dfs = [
            inputs.new_rows(satellite, repeats_ok=True)
            for satellite in _HISTORY_SATELLITES
        ]
        if inputs.has_changed(WORKFLOW_DEFINITIONS):
            changed_definitions = AffectedRows.by(
                inputs.changed_rows(WORKFLOW_DEFINITIONS), "definition_ref"
            )
            change_dfs.append(
                inputs.read(
                    SAT_WORKFLOW_RUN_DETAIL, among=changed_definitions, repeats_ok=True
                )
            )
        affected = AffectedRows.by(_union_run_ids(*change_dfs))
    history_dfs = (
        inputs.read(satellite, among=affected, repeats_ok=True)
        for satellite in _HISTORY_SATELLITES
    )
    definitions_df = inputs.read(WORKFLOW_DEFINITIONS).select(
        "definition_ref", *_DEFINITION_COLUMNS
    )
    return build_current_state(definitions_df, *history_dfs).selectExpr(
        _RUN_HASH_KEY_EXPR, inputs.load.stamp, "*"
    )


def _normalize_legacy_runs(runs_df: DataFrame) -> DataFrame:
    """Map legacy portal runs to the run state schema, splitting the ``status;;comment`` field."""
    return runs_df.selectExpr(
        "portal_run_id",
        "type_name AS workflow_name",
        "workflow_version",
        "CAST(NULL AS string) AS code_version",
        "CAST(NULL AS string) AS validation_state",
        "split_part(end_status, ';;', 1) AS run_status",
        "start_datetime AS run_start",
        "end_datetime AS run_end",
        "nullif(split_part(end_status, ';;', 2), '') AS run_comment",
        "0S AS is_deleted",
        "id",
    )


def _build_state_candidates(
    states_df: DataFrame,
    record_source: str,
    rank: int,
    base: str = "''",
    age: str = "0L",
) -> DataFrame:
    """Tag candidate states with a ``preference`` sort key; the lowest per run id takes precedence."""
    return states_df.selectExpr(
        "portal_run_id",
        f"'{record_source}' AS record_source",
        *RUN_STATE_SCHEMA.names,
        f"struct({rank} AS rank, {base} AS base, {age} AS age) AS preference",
    )


def _get_affected_run_ids(inputs: Inputs) -> AffectedRows:
    """Return the ids of changed runs, their direct aliases, new aliases and new legacy runs."""
    changed_runs = AffectedRows.by(
        inputs.changed_rows(WORKFLOW_RUN_CURRENT).selectExpr(_AS_BASE)
    )
    pair_dfs = changed_runs.among(inputs.read(SAME_AS_WORKFLOW_RUN)), inputs.new_rows(
        SAME_AS_WORKFLOW_RUN
    )
    alias_dfs = (df.selectExpr(_ALIAS_AS_RUN) for df in pair_dfs)
    legacy_df = inputs.new_rows(SAT_WORKFLOW_RUN_LEGACY)
    return AffectedRows.by(
        _union_run_ids(changed_runs.rows.toDF("portal_run_id"), *alias_dfs, legacy_df)
    )


def _resolve_run_states(inputs: Inputs) -> DataFrame:
    """Pick each run's state by precedence: its own, its lowest-id base run's, then latest legacy."""
    affected = inputs.horizon and _get_affected_run_ids(inputs)
    aliases_df = inputs.read(SAME_AS_WORKFLOW_RUN).selectExpr(
        _ALIAS_AS_RUN, _BASE_RUN_ID_COLUMN
    )
    current_df = inputs.read(WORKFLOW_RUN_CURRENT).select(
        "portal_run_id", *RUN_STATE_SCHEMA.names
    )
    if WORKFLOW_RUN_CURRENT not in inputs.stored:
        current_df = checkpointed(current_df)
    base_states_df = current_df.selectExpr(_AS_BASE, *RUN_STATE_SCHEMA.names)
    if affected:
        affected_aliases = AffectedRows.by(
            affected.among(aliases_df), _BASE_RUN_ID_COLUMN
        )
        current_df = affected.among(current_df)
        aliases_df = affected_aliases.rows
        base_states_df = affected_aliases.among(base_states_df)
    legacy_df = _normalize_legacy_runs(
        inputs.read(SAT_WORKFLOW_RUN_LEGACY, among=affected)
    )
    candidates_df = union_all(
        [
            _build_state_candidates(current_df, "workflow_changes", rank=1),
            _build_state_candidates(
                aliases_df.join(base_states_df, _BASE_RUN_ID_COLUMN),
                "run_aliases",
                rank=2,
                base=_BASE_RUN_ID_COLUMN,
            ),
            _build_state_candidates(
                legacy_df, "legacy_workflows", rank=3, age=descending_int_key("id")
            ),
        ]
    )
    resolved_df = get_min_row_per_key(
        candidates_df, ["portal_run_id"], ["preference"]
    ).drop("preference")
    state_hash = hash_diff(
        *_DEFINITION_COLUMNS, "is_deleted", "run_status", "run_start", "run_end"
    )
    return resolved_df.selectExpr(
        _RUN_HASH_KEY_EXPR, inputs.load.stamp, f"{state_hash} AS hash_diff", "*"
    )


class _ResolvedRunsModel(ComputedModel):
    def has_news(self, inputs: Inputs) -> bool:
        """Check for run changes or new aliases. Every load restamps all aliases, so ignore updates."""
        has_run_changes = any(
            map(inputs.has_changed, (WORKFLOW_RUN_CURRENT, SAT_WORKFLOW_RUN_LEGACY))
        )
        return has_run_changes or inputs.has_changed(SAME_AS_WORKFLOW_RUN, by=[INSERT])


def _union_run_ids(*dfs: DataFrame) -> DataFrame:
    return union_all(df.select("portal_run_id") for df in dfs)


def _build_run_checks(table: TableSpec) -> tuple[Check, ...]:
    return (
        *not_null(table, "workflow_run_hk", "load_datetime"),
        unique(table, "workflow_run_hk"),
        relationship(table, "workflow_run_hk", HUB_WORKFLOW_RUN.table),
    )


_CURRENT_SPEC = TableSpec(
    "workflow_run_current", _RUN_KEY_SCHEMA + RUN_STATE_SCHEMA, key=("workflow_run_hk",)
)
WORKFLOW_RUN_CURRENT = ComputedModel(
    _CURRENT_SPEC,
    _build_changed_run_states,
    (WORKFLOW_DEFINITIONS, *_HISTORY_SATELLITES),
    make_merge_writer(*RUN_STATE_SCHEMA.names),
    _build_run_checks(_CURRENT_SPEC),
)

_WITH_ALIASES_SPEC = TableSpec(
    "workflow_run_with_aliases",
    _RUN_KEY_SCHEMA + Schema("record_source, hash_diff") + RUN_STATE_SCHEMA,
    key=("workflow_run_hk",),
)
WORKFLOW_RUN_WITH_ALIASES = _ResolvedRunsModel(
    _WITH_ALIASES_SPEC,
    _resolve_run_states,
    (WORKFLOW_RUN_CURRENT, SAME_AS_WORKFLOW_RUN, SAT_WORKFLOW_RUN_LEGACY),
    make_merge_writer("record_source", "hash_diff", *RUN_STATE_SCHEMA.names),
    _build_run_checks(_WITH_ALIASES_SPEC),
)
