"""Expected results of the nightly load jobs, in DuckDB SQL."""

from seqledger.jobs import (
    business_sql,
    hubs_sql,
    links_sql,
    satellites_sql,
    staging_sql,
)
from seqledger.jobs import trial_sql as sql
from seqledger.jobs.operations_sql import (
    build_landed_records_sql,
    build_rows_by_first_load_sql,
)
from seqledger.jobs.trial_sql import FIRST_LOAD_TS, SECOND_LOAD_TS, clean_cell, union

_NEXT_NIGHTLY_LOAD = "TIMESTAMP '2025-01-02'"


def _build_arrival_load_join(*parts: str) -> str:
    latest_landing_date = (
        f"greatest({', '.join(f'{alias}.landed_on' for alias in parts)})"
    )
    return f"""JOIN (VALUES ({FIRST_LOAD_TS}), ({_NEXT_NIGHTLY_LOAD}), ({SECOND_LOAD_TS})) loads(loaded)
               ON loaded = CASE WHEN {latest_landing_date} < {FIRST_LOAD_TS} THEN {FIRST_LOAD_TS}
                                WHEN {latest_landing_date} < {_NEXT_NIGHTLY_LOAD} THEN {_NEXT_NIGHTLY_LOAD}
                                ELSE {SECOND_LOAD_TS} END"""


ROWS_BY_ARRIVAL_SQL = build_rows_by_first_load_sql(_build_arrival_load_join)

# Maps each referenced ID to its source table and value expression.
_REFERENCE_TARGETS = {
    "library_id": ("library", clean_cell("library_id")),
    "sample_id": ("sample", clean_cell("sample_id")),
    "external_sample_id": ("sample", clean_cell("external_sample_id")),
    "internal_subject_id": ("individual", clean_cell("individual_id")),
    "external_subject_id": ("subject", clean_cell("subject_id")),
    "project_id": ("project", clean_cell("project_id")),
    "owner_id": ("contact", clean_cell("contact_id")),
    "sequencing_run_id": ("sequence", "instrument_run_id"),
    "portal_run_id": ("run", "portal_run_id"),
    "definition": ("definition", "source_table"),
}


def _build_pending_references_sql(feed: str, reference: str) -> str:
    source_table, *id_names = reference.split(":")
    targets = [_REFERENCE_TARGETS[name] for name in id_names]
    ref_columns = [*(f"{table}_ref" for table, _ in targets), "CAST(NULL AS VARCHAR)"]
    resolved_conditions = (
        f"""{table}_ref IN (SELECT record_id FROM {build_landed_records_sql(feed, table)}
                            WHERE landed_on < {FIRST_LOAD_TS} AND {value_expr} <> '')"""
        for table, value_expr in targets
    )
    return f"""SELECT '{feed}_changes' AS feed, '{reference}' AS reference, {ref_columns[0]} AS first_ref,
                      {ref_columns[1]} AS second_ref, min(cdc_timestamp) AS waiting_since
               FROM {build_landed_records_sql(feed, source_table)}
               WHERE landed_on < {FIRST_LOAD_TS} AND ({" || ".join(ref_columns[:-1])}) IS NOT NULL
                 AND NOT ({" AND ".join(resolved_conditions)}) GROUP BY ALL"""


PENDING_REFERENCES_SQL = union(
    *(
        _build_pending_references_sql(feed, reference)
        for feed, references in {
            "metadata": """library:sample_id library:external_sample_id library:external_subject_id
                library_project:library_id:project_id project_contact:project_id:owner_id
                subject_individual:internal_subject_id:external_subject_id""",
            "sequencing": """state:sequencing_run_id comment:sequencing_run_id
                association:sequencing_run_id""",
            "workflow": """run:definition state:portal_run_id comment:portal_run_id
                association:portal_run_id:library_id""",
        }.items()
        for reference in references.split()
    )
)


def _build_as_of_sql(query: str, load_ts: str) -> str:
    """Wrap a query to read the sources as of ``load_ts``. The final load reads all records."""
    timestamp_columns = {
        f"{feed}_changes": "cdc_timestamp"
        for feed in ("object", "metadata", "workflow")
    }
    ctes = (
        f"{table} AS (FROM main.{table} WHERE {column} <= {load_ts} OR {load_ts} = {SECOND_LOAD_TS})"
        for table, column in (
            timestamp_columns | {"tracking_sheet": "exported_at"}
        ).items()
    )
    return f"WITH {', '.join(ctes)} SELECT {load_ts} AS load_datetime, * FROM ({query})"


def _changes(
    model: str, query: str, hash_key: str, key_columns: str, compare_columns: str
) -> str:
    """Build SQL that snapshots the model at each load and diffs each row against the prior load."""
    snapshots_sql = union(
        *(
            _build_as_of_sql(query, load_ts)
            for load_ts in (FIRST_LOAD_TS, _NEXT_NIGHTLY_LOAD, SECOND_LOAD_TS)
        )
    )
    changed_column_exprs = (
        f"CASE WHEN {column} IS DISTINCT FROM lag({column}) OVER w THEN '{column}' END"
        for column in sorted(compare_columns.split())
    )
    return f"""SELECT '{model}' AS model, load_datetime, {hash_key} AS hash_key, hash_diff,
                      IF(row_number() OVER w = 1, 'insert', 'update') AS change_type,
                      IF(row_number() OVER w = 1, NULL, concat_ws(',', {", ".join(changed_column_exprs)}))
                          AS changed_columns
               FROM ({snapshots_sql}) WINDOW w AS (PARTITION BY {key_columns} ORDER BY load_datetime)
               QUALIFY changed_columns IS DISTINCT FROM ''"""


_PERIOD_COLUMNS = "effective_from effective_to is_current"
CHANGE_SETS_SQL = union(
    *(
        _changes(
            target,
            business_sql.build_effectivity_sql(target, "hk", "id"),
            "hk",
            "hk",
            _PERIOD_COLUMNS,
        )
        for target in business_sql.PERIODS_SQL_BY_TARGET
    ),
    _changes(
        "object",
        business_sql.build_object_periods_sql(
            satellites_sql.build_object_history_sql(
                sql.assign_load_ts_three_loads("cdc_timestamp", _NEXT_NIGHTLY_LOAD)
            )
        ),
        "s3object_hk",
        "s3object_hk, hash_diff",
        f"""{_PERIOD_COLUMNS} is_deleted s3_object_id size_bytes e_tag sha256 last_modified_date
        storage_class attributes ingest_id reason version_id version_active""",
    ),
    _changes(
        "workflow_run",
        business_sql.RESOLVED_RUNS_SQL,
        "workflow_run_hk",
        "workflow_run_hk",
        """record_source hash_diff workflow_name workflow_version code_version validation_state
        run_status run_start run_end run_comment is_deleted""",
    ),
)

_OPERATIONS = {"op": "I U D"}
_RUN_STATUSES = """DRAFT READY INITIALIZING QUEUED PREPARING_INPUTS RUNNING SUCCEEDED FAILED ABORTED
    RESOLVED"""


def _build_audit_sql(model: str, query: str, **accepted_values: str) -> str:
    """Build SQL that counts inserted rows, nulls and unexpected values per load and column.

    Rows are unpivoted, with an all-null row added so every column appears even for an empty model.
    """
    when_clauses = " ".join(
        f"WHEN '{column}' THEN {values.split()}"
        for column, values in accepted_values.items()
    )
    accepted_values_expr = (
        f"CASE column_name {when_clauses} END"
        if accepted_values
        else "CAST(NULL AS VARCHAR[])"
    )
    return f"""
    SELECT '{model}' AS model, run_time, column_name,
           count(*) FILTER (loaded = run_time) AS inserted_rows,
           count(*) FILTER (loaded = run_time AND cell IS NULL) AS null_rows,
           IF({accepted_values_expr} IS NULL, NULL, count(*) FILTER (
               loaded = run_time AND NOT list_contains({accepted_values_expr}, cell))) AS unlisted_rows
    FROM (SELECT {sql.assign_load_ts("t.load_datetime")} AS loaded, CAST(COLUMNS(*) AS VARCHAR)
          FROM ({query}) t UNION ALL BY NAME SELECT NULL AS loaded
         ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded)))),
         (VALUES ({FIRST_LOAD_TS}), ({SECOND_LOAD_TS})) runs(run_time)
    GROUP BY run_time, column_name"""


AUDIT_COUNTS_SQL = union(
    _build_audit_sql("hub_library", hubs_sql.LIBRARY_HUB_SQL),
    _build_audit_sql("hub_workflow_run", hubs_sql.WORKFLOW_RUN_HUB_SQL),
    _build_audit_sql("link_library_sample", links_sql.LIBRARY_SAMPLE_LINK_SQL),
    _build_audit_sql(
        "sat_library_changes", satellites_sql.LIBRARY_CHANGES_SQL, **_OPERATIONS
    ),
    _build_audit_sql("sat_library_tracking", satellites_sql.LIBRARY_TRACKING_SQL),
    _build_audit_sql(
        "sat_workflow_run_state",
        satellites_sql.WORKFLOW_RUN_STATES_SQL,
        status=_RUN_STATUSES,
        **_OPERATIONS,
    ),
    _build_audit_sql(
        "sat_object_history",
        satellites_sql.OBJECT_HISTORY_SQL,
        event_type="Created Deleted",
        **_OPERATIONS,
    ),
    _build_audit_sql(
        "stage_usage_report",
        staging_sql.USAGE_HISTORY_SQL,
        record_source="usage_report",
    ),
)
