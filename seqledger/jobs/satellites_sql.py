"""DuckDB reference queries for the satellite jobs."""

from seqledger.jobs import trial_sql as sql
from seqledger.jobs.trial_sql import (
    FIRST_LOAD_TS,
    hash_values,
    hash_columns,
    qualify_first_row,
    assign_load_ts,
    records,
    clean_columns,
)

_OBJECT_HASH_KEY = "sha256('s3://' || bucket || '/' || object_key) AS s3object_hk"
_LIBRARY_HASH_KEY = "sha256(library_id) AS library_hk"
_RUN_HASH_KEY = "sha256(portal_run_id) AS workflow_run_hk"
_LOAD_TIME_BY_COMMIT = assign_load_ts("cdc_timestamp")


def _stamped(
    key_expr: str, load_ts: str, source: str, payload: str, from_clause: str
) -> str:
    return f"""SELECT {key_expr}, {load_ts} AS load_datetime, '{source}' AS record_source,
                      {hash_columns(payload)} AS hash_diff, {payload} FROM {from_clause}"""


def _build_change_history_sql(
    key_expr: str, feed: str, attributes: str, from_clause: str
) -> str:
    payload = f"record_id, {attributes}, op, cdc_timestamp"
    dedup_clause = qualify_first_row(
        f"{key_expr.split()[-1]}, hash_diff", "change_seq DESC"
    )
    return _stamped(
        key_expr,
        _LOAD_TIME_BY_COMMIT,
        f"{feed}_changes",
        payload,
        f"{from_clause} {dedup_clause}",
    )


def _build_parent_join_sql(feed: str, child: str, parent: str, parent_id: str) -> str:
    return f"""(
    SELECT c.* REPLACE (p.{parent_id} AS {parent_id}, {sql.clean_cell("c.library_id")} AS library_id)
    FROM {records(feed, child)} c JOIN {records(feed, parent)} p ON p.record_id = c.{parent}_ref
    WHERE p.{parent_id} <> '')"""


def _build_boolean_column(name: str) -> str:
    return f"""CASE WHEN lower({name}) IN {sql.YES} THEN true
                    WHEN lower({name}) IN {sql.NO} THEN false END AS {name}"""


def build_object_history_sql(load_ts: str, changes: str = "object_changes") -> str:
    """Build the object history query, using ``load_ts`` to assign each change to a load."""
    history_sql = _stamped(
        _OBJECT_HASH_KEY,
        load_ts,
        "object_changes",
        """s3_object_id, event_type, version_id, event_time, size_bytes, sha256, last_modified_date,
        e_tag, storage_class, sequencer, is_delete_marker, number_duplicate_events, attributes,
        deleted_date, deleted_sequencer, number_reordered, ingest_id, is_current_state, reason,
        archive_status, is_accessible, op, cdc_timestamp""",
        f"""{changes} WHERE {sql.HAS_BUCKET_AND_KEY} AND {sql.IS_NOT_TEST_FILE}
        {qualify_first_row("bucket, object_key, version_id, load_datetime", sql.LATEST_OBJECT_CHANGE_ORDER)}""",
    )
    flag_exprs = map(
        _build_boolean_column, ("is_delete_marker", "is_current_state", "is_accessible")
    )
    return f"SELECT * REPLACE ({', '.join(flag_exprs)}) FROM ({history_sql})"


OBJECT_HISTORY_SQL = build_object_history_sql(_LOAD_TIME_BY_COMMIT)

LEGACY_OBJECTS_SQL = _stamped(
    _OBJECT_HASH_KEY,
    sql.THIRD_LOAD_TS,
    "legacy_objects",
    "id, size_bytes, e_tag, last_modified_date",
    "legacy_objects WHERE bucket IS NOT NULL AND object_key IS NOT NULL",
)

_REGISTRY_COLUMNS = "workflow, phenotype, library_type, assay, quality"
LIBRARY_CHANGES_SQL = _stamped(
    _LIBRARY_HASH_KEY,
    _LOAD_TIME_BY_COMMIT,
    "metadata_changes",
    f"record_id, {_REGISTRY_COLUMNS}, op, cdc_timestamp",
    f"""(SELECT {clean_columns(f"library_id, record_id, {_REGISTRY_COLUMNS}")}, op, cdc_timestamp, change_seq
         FROM {records("metadata", "library")}) WHERE library_id <> ''
    {qualify_first_row("library_id, load_datetime", "cdc_timestamp DESC, phenotype, change_seq DESC")}""",
)

TRACKING_COLUMNS = f"{_REGISTRY_COLUMNS}, sample_source, truseq_index"
LATEST_TRACKING_ORDER = f"first_exported_at DESC, phenotype, {TRACKING_COLUMNS}"


def build_library_tracking_sql(load_ts: str) -> str:
    """Build the tracking satellite query, using ``load_ts`` to assign row versions to loads."""
    latest_sql = _stamped(
        _LIBRARY_HASH_KEY,
        load_ts,
        "tracking_sheet",
        TRACKING_COLUMNS,
        f"""{sql.DISTINCT_TRACKING_ROWS} WHERE library_id <> ''
        {qualify_first_row("library_id, load_datetime", LATEST_TRACKING_ORDER)}""",
    )
    return f"SELECT * FROM ({latest_sql}) {qualify_first_row('library_hk, hash_diff', 'load_datetime')}"


LIBRARY_TRACKING_SQL = build_library_tracking_sql(assign_load_ts("first_exported_at"))

_NOTE_COLUMNS = (
    "override_cycles, secondary_analysis, number_fastqs, fastq, results, notes, trello"
)
_LIMS_COLUMNS = f"illumina_id, {_REGISTRY_COLUMNS}, sample_source"
_RUN_SHEET_SUBQUERY = f"""(
    SELECT * REPLACE ({sql.as_date("lims_timestamp")} AS lims_timestamp,
                      CASE WHEN regexp_full_match(run_number, '[0-9]{{1,9}}')
                           THEN try_cast(run_number AS INTEGER) END AS run_number)
    FROM (SELECT {clean_columns(f"library_id, lims_timestamp, run_number, {_LIMS_COLUMNS}, {_NOTE_COLUMNS}")}
          FROM lims_sheet)
    WHERE library_id <> '')"""
_LIMS_DESC_ORDER = ", ".join(
    f"{name} DESC NULLS FIRST" for name in _LIMS_COLUMNS.split(", ")
)
LIBRARY_DAYS_SQL = _stamped(
    _LIBRARY_HASH_KEY,
    FIRST_LOAD_TS,
    "lims_sheet",
    f"lims_timestamp, {_REGISTRY_COLUMNS}, sample_source",
    f"{_RUN_SHEET_SUBQUERY} {qualify_first_row('library_id, lims_timestamp', _LIMS_DESC_ORDER)}",
)

_UNTRUNCATED_NOTES_SQL = _stamped(
    f"{hash_values('sha256(illumina_id)', 'sha256(library_id)')} AS library_sequencing_run_hk",
    FIRST_LOAD_TS,
    "lims_sheet",
    f"lims_timestamp, run_number, {_NOTE_COLUMNS}",
    f"{_RUN_SHEET_SUBQUERY} WHERE illumina_id <> ''",
)
RUN_NOTES_SQL = f"""
SELECT * EXCLUDE ({_NOTE_COLUMNS}), max(override_cycles)[:64] AS override_cycles,
       max(secondary_analysis)[:64] AS secondary_analysis, max(number_fastqs)[:8] AS number_fastqs,
       max(fastq)[:255] AS fastq, max(results)[:255] AS results, max(notes)[:512] AS notes,
       max(trello)[:255] AS trello
FROM ({_UNTRUNCATED_NOTES_SQL}) GROUP BY ALL
"""


def _build_registry_changes_sql(
    entity: str, source_table: str, *attributes: str
) -> str:
    attribute_exprs = ", ".join(
        (
            clean_columns(name)
            if name in attributes
            else f"CAST(NULL AS VARCHAR) AS {name}"
        )
        for name in ("display_name", "description", "email", "individual_source")
    )
    return f"""
    SELECT '{entity}' AS entity, sha256(id) AS entity_hk, {_LOAD_TIME_BY_COMMIT} AS load_datetime,
           'metadata_changes' AS record_source,
           {hash_values("record_id", *attributes, "op", "cdc_timestamp")} AS hash_diff,
           * EXCLUDE (id, change_seq)
    FROM (SELECT {sql.clean_cell(f"{source_table}_id")} AS id, change_seq, {clean_columns("record_id")}, {attribute_exprs},
                 op, cdc_timestamp
          FROM {records("metadata", source_table)})
    WHERE id <> '' {qualify_first_row("hash_diff", "entity_hk, change_seq DESC")}"""


REGISTRY_CHANGES_SQL = sql.union(
    _build_registry_changes_sql("project", "project", "display_name", "description"),
    _build_registry_changes_sql(
        "owner", "contact", "display_name", "description", "email"
    ),
    _build_registry_changes_sql("internal_subject", "individual", "individual_source"),
    _build_registry_changes_sql("external_subject", "subject"),
)

_SEQUENCING_RUN_HASH_KEY = "sha256(instrument_run_id) AS sequencing_run_hk"
SEQUENCING_RUN_DAYS_SQL = _stamped(
    _SEQUENCING_RUN_HASH_KEY,
    "CAST(CAST(cdc_timestamp AS DATE) + 1 AS TIMESTAMP)",
    "sequencing_changes",
    """record_id, run_volume_name, run_folder_path, run_data_uri, status, start_time, end_time,
    reagent_barcode, flowcell_barcode, sample_sheet_name, basespace_run_id, sequence_run_name,
    v1pre3_id, ica_project_id, api_url, experiment_name, op, cdc_timestamp""",
    f"""(SELECT *, sequence_run_id AS basespace_run_id FROM {records("sequencing", "sequence")})
    WHERE instrument_run_id <> ''
    {qualify_first_row("instrument_run_id, load_datetime", sql.LATEST_CHANGE_ORDER)}""",
)
SEQUENCING_RUN_STATES_SQL = _build_change_history_sql(
    _SEQUENCING_RUN_HASH_KEY,
    "sequencing",
    "status, state_timestamp, comment_text, sequence_ref",
    _build_parent_join_sql("sequencing", "state", "sequence", "instrument_run_id"),
)
SEQUENCING_RUN_COMMENTS_SQL = _build_change_history_sql(
    _SEQUENCING_RUN_HASH_KEY,
    "sequencing",
    "comment_text, sequence_ref, created_at, created_by, updated_at, is_deleted, target_type",
    _build_parent_join_sql("sequencing", "comment", "sequence", "instrument_run_id"),
)
RUN_ASSOCIATIONS_SQL = _build_change_history_sql(
    f"{hash_values('sha256(instrument_run_id)', 'sha256(library_id)')} AS library_sequencing_run_hk",
    "sequencing",
    "association_date, status, sequence_ref",
    _build_parent_join_sql("sequencing", "association", "sequence", "instrument_run_id")
    + " WHERE library_id <> ''",
)

_DEFINITION_COLUMNS = """workflow_name, workflow_version, execution_engine, engine_definition_id,
    validation_state, code_version"""
RUNS_WITH_DEFINITIONS_SUBQUERY = f"""(
    SELECT * FROM (SELECT * EXCLUDE ({_DEFINITION_COLUMNS}) FROM {records("workflow", "run")})
    JOIN (SELECT record_id AS definition_ref, {_DEFINITION_COLUMNS} FROM {records("workflow", "definition")}
          {qualify_first_row("record_id", sql.LATEST_CHANGE_ORDER)}) USING (definition_ref)
    WHERE portal_run_id <> '')"""
RUN_STATES_SUBQUERY = _build_parent_join_sql(
    "workflow", "state", "run", "portal_run_id"
)
RUN_COMMENTS_SUBQUERY = _build_parent_join_sql(
    "workflow", "comment", "run", "portal_run_id"
)

WORKFLOW_RUN_DETAILS_SQL = _build_change_history_sql(
    _RUN_HASH_KEY,
    "workflow",
    f"""execution_id, workflow_run_name, comment_text, analysis_run_id, definition_ref,
    {_DEFINITION_COLUMNS}""",
    RUNS_WITH_DEFINITIONS_SUBQUERY,
)
WORKFLOW_RUN_STATES_SQL = _build_change_history_sql(
    _RUN_HASH_KEY,
    "workflow",
    "status, state_timestamp, comment_text, payload_id, run_ref",
    RUN_STATES_SUBQUERY,
)
WORKFLOW_RUN_COMMENTS_SQL = _build_change_history_sql(
    _RUN_HASH_KEY,
    "workflow",
    """comment_text, created_at, created_by, updated_at, is_deleted, run_ref, analysis_run_id,
    severity""",
    RUN_COMMENTS_SUBQUERY,
)
LEGACY_WORKFLOW_RUNS_SQL = _stamped(
    _RUN_HASH_KEY,
    FIRST_LOAD_TS,
    "legacy_workflows",
    """id, wfr_name, type_name, wfr_id, wfl_id, wfv_id, workflow_version, start_datetime,
    end_datetime, end_status, notified, sequence_run_id, batch_run_id""",
    "legacy_workflows WHERE portal_run_id <> ''",
)
