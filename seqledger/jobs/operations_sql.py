"""Expected results of the warehouse lifecycle jobs, in DuckDB SQL."""

from collections.abc import Callable

from seqledger.jobs import business_sql, hubs_sql, links_sql, marts_sql, satellites_sql
from seqledger.jobs import trial_sql as sql
from seqledger.jobs.trial_sql import (
    HAS_BUCKET_AND_KEY,
    FIRST_LOAD_TS,
    SECOND_LOAD_TS,
    records,
    clean_cell,
    union,
)

MART_SIZES_SQL = union(
    *(
        f"""SELECT '{mart}' AS mart, count(*) AS row_count, count(DISTINCT {run_id_column}) AS run_count
            FROM ({query})"""
        for mart, run_id_column, query in (
            ("lims", "sequencing_run_id", marts_sql.LABORATORY_LISTING_SQL),
            ("fastq", "sequencing_run_id", marts_sql.FASTQ_FILES_SQL),
            ("bam", "portal_run_id", marts_sql.ALIGNMENT_FILES_SQL),
            ("workflow", "portal_run_id", marts_sql.WORKFLOW_LISTING_SQL),
            ("workflow_output", "portal_run_id", marts_sql.OUTPUT_FOLDERS_SQL),
        )
    )
)

DAILY_RUN_EFFECT_SQL = union(
    *(
        f"""SELECT '{model}' AS model,
                   count(*) FILTER (load_datetime = {FIRST_LOAD_TS}) AS rows_before,
                   count(*) FILTER (load_datetime = {SECOND_LOAD_TS}) AS rows_added,
                   count(*) FILTER (load_datetime < {updated_at_expr}) AS rows_updated
            FROM ({query})"""
        for model, updated_at_expr, query in (
            ("hub_library", "last_seen_datetime", hubs_sql.LIBRARY_HUB_SQL),
            ("hub_workflow_run", "last_seen_datetime", hubs_sql.WORKFLOW_RUN_HUB_SQL),
            ("link_library_sample", "NULL", links_sql.LIBRARY_SAMPLE_LINK_SQL),
            ("sat_library_changes", "NULL", satellites_sql.LIBRARY_CHANGES_SQL),
            ("sat_library_tracking", "NULL", satellites_sql.LIBRARY_TRACKING_SQL),
            ("sat_workflow_run_state", "NULL", satellites_sql.WORKFLOW_RUN_STATES_SQL),
            ("sat_object_history", "NULL", satellites_sql.OBJECT_HISTORY_SQL),
        )
    )
)

OBJECT_VAULT_SIZES_SQL = union(
    *(
        f"""SELECT '{model}' AS model, load_datetime, count(*) AS row_count FROM ({query})
            WHERE record_source = 'object_changes' GROUP BY load_datetime"""
        for model, query in (
            ("hub", hubs_sql.OBJECT_HUB_SQL),
            ("by_run", hubs_sql.OBJECT_HUB_SQL),
            ("history", satellites_sql.OBJECT_HISTORY_SQL),
        )
    )
)


def _build_candidates_sql(*sources: tuple[str, str, str]) -> str:
    """Union business keys from (name, relation, key expression) sources, highest priority first."""
    return union(
        *(
            f"SELECT {key_expr} AS id, {priority} AS trust, '{source}' AS source FROM {relation or source}"
            for priority, (source, relation, key_expr) in enumerate(sources)
        )
    )


def _build_lineage_sql(
    hub: str, active_source_count: int, *sources: tuple[str, str, str]
) -> str:
    return f"""
    SELECT '{hub}' AS hub, record_source, count(*) AS key_count,
           count(*) FILTER (in_legacy) AS legacy_key_count
    FROM (SELECT first(source ORDER BY trust) AS record_source,
                 max(trust) >= {active_source_count} AS in_legacy
          FROM ({_build_candidates_sql(*sources)}) WHERE id <> '' GROUP BY id)
    GROUP BY record_source"""


_SEQUENCING_FEED_SOURCE = (
    "sequencing_changes",
    records("sequencing", "sequence"),
    "instrument_run_id",
)
_LEGACY_LIBRARY_RUNS_SOURCE = ("legacy_library_runs", "", "instrument_run_id")
_LIMS_RUNS_SOURCE = ("lims_sheet", "", clean_cell("illumina_id"))
_OBJECT_BUSINESS_KEY = (
    f"CASE WHEN {HAS_BUCKET_AND_KEY} THEN sha256(bucket) || object_key END"
)

BACKFILL_LINEAGE_SQL = union(
    _build_lineage_sql(
        "library",
        2,
        ("tracking_sheet", "", clean_cell("library_id")),
        ("metadata_changes", records("metadata", "library"), clean_cell("library_id")),
        ("lims_sheet", "", clean_cell("library_id")),
    ),
    _build_lineage_sql(
        "sequencing_run",
        1,
        _SEQUENCING_FEED_SOURCE,
        _LEGACY_LIBRARY_RUNS_SOURCE,
        _LIMS_RUNS_SOURCE,
    ),
    _build_lineage_sql(
        "workflow_run",
        1,
        ("workflow_changes", records("workflow", "run"), "portal_run_id"),
        ("legacy_workflows", "", "portal_run_id"),
    ),
    _build_lineage_sql(
        "object",
        1,
        ("object_changes", "", _OBJECT_BUSINESS_KEY),
        ("legacy_objects", "", _OBJECT_BUSINESS_KEY),
    ),
)

REFRESHED_SEQUENCING_RUN_HUB_SQL = f"""
SELECT sha256(id) AS sequencing_run_hk, id AS sequencing_run_id, {SECOND_LOAD_TS} AS load_datetime,
       first(source ORDER BY trust) AS record_source, {SECOND_LOAD_TS} AS last_seen_datetime
FROM ({_build_candidates_sql(_LEGACY_LIBRARY_RUNS_SOURCE, _LIMS_RUNS_SOURCE, _SEQUENCING_FEED_SOURCE)}) WHERE id <> '' GROUP BY id
"""

_PERIODS_AFTER_THREE_LOADS = business_sql.build_object_periods_sql(
    satellites_sql.build_object_history_sql(
        sql.assign_load_ts_three_loads("cdc_timestamp")
    )
)
_LIVE_FILES_BY_EVENT_TIME = business_sql.build_live_files_sql(
    f"""({_PERIODS_AFTER_THREE_LOADS}) JOIN {sql.ALL_OBJECTS} USING (s3object_hk)
    WHERE is_current = 1 AND is_deleted = 0 AND version_active = 1"""
)
_TRACKING_AFTER_THREE_LOADS = satellites_sql.build_library_tracking_sql(
    sql.assign_load_ts_three_loads("first_exported_at")
)
MARTS_AFTER_THREE_LOADS_SQL = " UNION ALL BY NAME ".join(
    f"SELECT '{mart}' AS mart, * FROM ({query})"
    for mart, query in {
        "lims": marts_sql.build_laboratory_listing_sql(_TRACKING_AFTER_THREE_LOADS),
        "fastq": marts_sql.build_fastq_files_sql(_LIVE_FILES_BY_EVENT_TIME),
        "bam": marts_sql.build_alignment_files_sql(_LIVE_FILES_BY_EVENT_TIME),
        "workflow": marts_sql.WORKFLOW_LISTING_SQL,
        "workflow_output": marts_sql.build_output_folders_sql(
            _LIVE_FILES_BY_EVENT_TIME
        ),
    }.items()
)

OBJECT_VAULT_PROFILE_SQL = union(
    *(
        f"""SELECT '{model}' AS model, s3object_hk[:2] AS key_prefix, count(*) AS row_count,
                   count(DISTINCT s3object_hk) AS object_count, min(s3object_hk) AS first_key,
                   max(s3object_hk) AS last_key, count(*) FILTER ({update_condition}) AS revised_rows
            FROM ({query}) GROUP BY key_prefix"""
        for model, update_condition, query in (
            (
                "hub_object",
                "last_seen_datetime > load_datetime",
                hubs_sql.OBJECT_HUB_SQL,
            ),
            ("sat_object_history", "false", satellites_sql.OBJECT_HISTORY_SQL),
            ("sat_object_legacy", "false", satellites_sql.LEGACY_OBJECTS_SQL),
            ("sat_object_current", "is_current = 0", business_sql.OBJECT_PERIODS_SQL),
            ("object_by_run", "false", business_sql.OBJECT_RUNS_SQL),
            ("object_by_library", "false", business_sql.OBJECT_LIBRARIES_SQL),
        )
    )
)


def build_landed_records_sql(feed: str, source_table: str) -> str:
    return f"""(SELECT *, CAST(coalesce(landed_at, cdc_timestamp) AS DATE) AS landed_on
                FROM {records(feed, source_table)} LEFT JOIN {feed}_landings USING (change_seq))"""


def _build_lookback_load_join(*parts: str) -> str:
    """Build a join matching a change and its targets to each load (``loaded``) that reads them."""
    latest_landing_date, latest_cdc_ts = (
        f"greatest({', '.join(f'{alias}.{column}' for alias in parts)})"
        for column in ("landed_on", "cdc_timestamp")
    )
    return f"""JOIN (VALUES ({FIRST_LOAD_TS}), ({SECOND_LOAD_TS})) loads(loaded)
               ON IF(loaded = {FIRST_LOAD_TS}, {latest_landing_date} < loaded, {latest_cdc_ts} > TIMESTAMP '2024-12-02')"""


def _build_change_columns(attributes: str) -> str:
    columns = f"record_id {attributes} op cdc_timestamp".split()
    return f"{sql.hash_values(*(f'c.{column}' for column in columns))}, c.cdc_timestamp"


def _build_link_hash_key(target_id_expr: str, library_id_expr: str) -> str:
    hub_hash_keys = (
        f"sha256({target_id_expr})",
        f"sha256({clean_cell(library_id_expr)})",
    )
    return f"IF({target_id_expr} <> '' AND {clean_cell(library_id_expr)} <> '', {sql.hash_values(*hub_hash_keys)}, NULL)"


_PARTITION_DATE = sql.as_date("concat_ws('-', partition_0, partition_1, partition_2)")
_COMMENT_COLUMNS = "created_at created_by updated_at is_deleted"


def build_rows_by_first_load_sql(build_load_join: Callable[..., str]) -> str:
    """Build SQL for the rows of ten CDC-fed models, each with the first load that ingests it."""

    def build_reference_joins(feed: str, source_table: str, *targets: str) -> str:
        joins = (
            f"JOIN {build_landed_records_sql(feed, target)} {target} ON {target}.record_id = c.{target}_ref"
            for target in targets
        )
        return f"{build_landed_records_sql(feed, source_table)} c {' '.join(joins)} {build_load_join('c', *targets)}"

    history_sql = satellites_sql.build_object_history_sql(
        "loaded",
        f"""(SELECT *, coalesce({_PARTITION_DATE}, CAST(cdc_timestamp AS DATE)) AS landed_on
             FROM object_changes) c {build_load_join("c")}""",
    )
    workflow_run_hk = "sha256(nullif(run.portal_run_id, ''))"
    sequencing_run_hk = "sha256(nullif(sequence.instrument_run_id, ''))"
    library_sequencing_run_hk = _build_link_hash_key(
        "sequence.instrument_run_id", "c.library_id"
    )
    candidates_sql = union(
        f"""SELECT 'sat_object_history', s3object_hk, hash_diff, cdc_timestamp, load_datetime
            FROM ({history_sql})""",
        f"""SELECT 'sat_workflow_run_state', {workflow_run_hk},
                   {_build_change_columns("status state_timestamp comment_text payload_id run_ref")}, loaded
            FROM {build_reference_joins("workflow", "state", "run")}""",
        f"""SELECT 'sat_workflow_run_comment', {workflow_run_hk},
                   {_build_change_columns(f"comment_text {_COMMENT_COLUMNS} run_ref analysis_run_id severity")}, loaded
            FROM {build_reference_joins("workflow", "comment", "run")}""",
        f"""SELECT 'sat_sequencing_run_state', {sequencing_run_hk},
                   {_build_change_columns("status state_timestamp comment_text sequence_ref")}, loaded
            FROM {build_reference_joins("sequencing", "state", "sequence")}""",
        f"""SELECT 'sat_sequencing_run_comment', {sequencing_run_hk},
                   {_build_change_columns(f"comment_text sequence_ref {_COMMENT_COLUMNS} target_type")}, loaded
            FROM {build_reference_joins("sequencing", "comment", "sequence")}""",
        f"""SELECT 'sat_library_run_association', {library_sequencing_run_hk},
                   {_build_change_columns("association_date status sequence_ref")}, loaded
            FROM {build_reference_joins("sequencing", "association", "sequence")}""",
        f"""SELECT 'link_library_sample', {_build_link_hash_key(clean_cell("sample.sample_id"), "c.library_id")},
                   NULL, NULL, loaded
            FROM {build_reference_joins("metadata", "library", "sample")}""",
        f"""SELECT 'link_library_project',
                   {_build_link_hash_key(clean_cell("project.project_id"), "library.library_id")}, NULL, NULL, loaded
            FROM {build_reference_joins("metadata", "library_project", "library", "project")}""",
        f"""SELECT 'link_library_sequencing_run', {library_sequencing_run_hk}, NULL, NULL, loaded
            FROM {build_reference_joins("sequencing", "association", "sequence")}""",
        f"""SELECT 'link_library_workflow_run', {_build_link_hash_key("run.portal_run_id", "library.library_id")},
                   NULL, NULL, loaded
            FROM {build_reference_joins("workflow", "association", "run", "library")}""",
    )
    return f"""SELECT model, hash_key, hash_diff, cdc_timestamp, min(loaded) AS load_datetime
               FROM ({candidates_sql}) offers(model, hash_key, hash_diff, cdc_timestamp, loaded)
               WHERE hash_key IS NOT NULL GROUP BY ALL"""


ROWS_AFTER_LOOKBACK_SQL = f"""
FROM ({build_rows_by_first_load_sql(_build_lookback_load_join)})
WHERE model IN ('sat_object_history', 'sat_workflow_run_state', 'sat_library_run_association',
                'link_library_sample', 'link_library_workflow_run')
"""
