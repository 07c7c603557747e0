"""DuckDB SQL reference queries for the business vault jobs."""

from seqledger.jobs import trial_sql as sql
from seqledger.jobs.satellites_sql import (
    RUNS_WITH_DEFINITIONS_SUBQUERY,
    OBJECT_HISTORY_SQL,
    RUN_COMMENTS_SUBQUERY,
    RUN_STATES_SUBQUERY,
)
from seqledger.jobs.trial_sql import (
    hash_values,
    hash_columns,
    qualify_first_row,
    records,
    clean_cell,
    union,
)


def build_periods_sql(*observation_queries: str) -> str:
    """Build a subquery of effectivity periods for each library and its related entities.

    Each observation query must select a library ID, a related entity ID and a timestamp.
    """
    return f"""(
    SELECT *, coalesce(lead(effective_from) OVER w, {sql.END_OF_TIME_TS}) AS effective_to,
           CAST(lead(effective_from) OVER w IS NULL AS SMALLINT) AS is_current
    FROM (SELECT library_id, partner_id, min(seen) AS effective_from
          FROM ({union(*observation_queries)}) t(library_id, partner_id, seen)
          WHERE library_id <> '' AND partner_id <> '' AND seen IS NOT NULL GROUP BY ALL)
    WINDOW w AS (PARTITION BY library_id ORDER BY effective_from, partner_id))"""


def build_registry_observations_sql(target_table: str, column: str) -> str:
    return f"""SELECT {clean_cell("l.library_id")}, {clean_cell(f"t.{column}")}, l.cdc_timestamp
               FROM {records("metadata", "library")} l
               JOIN {records("metadata", target_table)} t ON t.record_id = l.{target_table}_ref"""


def _build_sheet_observation_queries(sheet_column: str) -> list[str]:
    id_exprs = f"{clean_cell('library_id')}, {clean_cell(sheet_column)}"
    return [
        f"SELECT {id_exprs}, exported_at FROM tracking_sheet",
        f"SELECT {id_exprs}, {sql.as_date(clean_cell('lims_timestamp'))} + INTERVAL 11 HOUR FROM lims_sheet",
    ]


def _build_observation_queries(
    sheet_column: str, registry_query: str | None = None
) -> dict[str, str]:
    """Return observation queries keyed by record source, highest priority first."""
    sheet_queries = dict(
        zip(
            ("tracking_sheet", "lims_sheet"),
            _build_sheet_observation_queries(sheet_column),
            strict=True,
        )
    )
    return (
        {"metadata_changes": registry_query, **sheet_queries}
        if registry_query
        else sheet_queries
    )


_OBSERVATION_QUERIES = {
    "internal_subject": _build_observation_queries("subject_id"),
    "external_subject": _build_observation_queries(
        "external_subject_id", build_registry_observations_sql("subject", "subject_id")
    ),
    "sample": _build_observation_queries(
        "sample_id", build_registry_observations_sql("sample", "sample_id")
    ),
    "external_sample": _build_observation_queries(
        "external_sample_id",
        build_registry_observations_sql("sample", "external_sample_id"),
    ),
    "experiment": {
        "tracking_sheet": _build_sheet_observation_queries("experiment_id")[0]
    },
    "project": _build_observation_queries(
        "project_name",
        f"""SELECT {clean_cell("l.library_id")}, {clean_cell("p.project_id")}, l.cdc_timestamp
            FROM {records("metadata", "library")} l
            JOIN {records("metadata", "library_project")} j ON j.library_ref = l.record_id
            JOIN {records("metadata", "project")} p ON p.record_id = j.project_ref""",
    ),
    "owner": _build_observation_queries("project_owner"),
}
PERIODS_SQL_BY_TARGET = {
    partner: build_periods_sql(*queries.values())
    for partner, queries in _OBSERVATION_QUERIES.items()
}


def build_current_target_sql(partner: str) -> str:
    return f"""(SELECT library_id, partner_id AS {partner}_id
                FROM {PERIODS_SQL_BY_TARGET[partner]} WHERE is_current = 1)"""


def build_effectivity_sql(partner: str, link_key: str, partner_id_column: str) -> str:
    return f"""SELECT {hash_values("sha256(partner_id)", "sha256(library_id)")} AS {link_key},
                      {hash_values("library_id", "partner_id")} AS hash_diff, library_id,
                      partner_id AS {partner_id_column}, effective_from, effective_to, is_current
               FROM {PERIODS_SQL_BY_TARGET[partner]}"""


def _build_effectivity_union_sql(*partners: str) -> str:
    return union(
        *(
            f"SELECT '{name}' AS link, * FROM ({build_effectivity_sql(name, 'link_hk', 'partner_id')})"
            for name in partners
        )
    )


SAMPLE_PERIODS_SQL = build_effectivity_sql("sample", "library_sample_hk", "sample_id")
PROJECT_PERIODS_SQL = build_effectivity_sql(
    "project", "library_project_hk", "project_id"
)
EXTERNAL_ID_PERIODS_SQL = _build_effectivity_union_sql(
    "external_sample", "external_subject"
)
SHEET_LINK_PERIODS_SQL = _build_effectivity_union_sql(
    "experiment", "internal_subject", "owner"
)


def _build_same_as_sql(hash_key: str, id_column: str, pairs_query: str) -> str:
    return f"""
    SELECT {hash_values("sha256(base_id)", "sha256(alias_id)")} AS sal_{hash_key},
           sha256(base_id) AS base_{hash_key}, sha256(alias_id) AS alias_{hash_key},
           {sql.SECOND_LOAD_TS} AS load_datetime, record_source,
           base_id AS base_{id_column}, alias_id AS alias_{id_column}
    FROM ({pairs_query}) t(base_id, alias_id, record_source)"""


LIBRARY_ALIASES_SQL = _build_same_as_sql(
    "library_hk",
    "library_id",
    f"""SELECT regexp_extract(id, '{sql.INTERNAL_LIBRARY_ID_PATTERN}'), id, first(source ORDER BY trust)
        FROM (SELECT {clean_cell("library_id")}, 1, 'tracking_sheet' FROM tracking_sheet
              UNION ALL SELECT {clean_cell("library_id")}, 2, 'lims_sheet' FROM lims_sheet
              UNION ALL SELECT {clean_cell("library_id")}, 3, 'metadata_changes'
                        FROM {records("metadata", "library")}) t(id, trust, source)
        WHERE id LIKE '%topup%' OR id LIKE '%rerun%' GROUP BY id""",
)
RUN_ALIASES_SQL = _build_same_as_sql(
    "workflow_run_hk",
    "portal_run_id",
    """SELECT DISTINCT base_portal_run_id, alias_portal_run_id, 'run_aliases' FROM run_aliases
       WHERE base_portal_run_id <> '' AND alias_portal_run_id <> ''""",
)

_LATEST_STATE_ORDER = (
    "cdc_timestamp DESC, state_timestamp DESC NULLS FIRST, change_seq DESC"
)
RUN_PROGRESS_SUBQUERY = f"""(
    SELECT portal_run_id, count(DISTINCT change_seq) AS state_changes,
           first(status ORDER BY {_LATEST_STATE_ORDER}) AS run_status,
           min(state_timestamp) FILTER (
               status IN ('READY', 'INITIALIZING', 'QUEUED', 'PREPARING_INPUTS', 'RUNNING')
           ) AS run_start,
           max(state_timestamp) FILTER (status IN ('SUCCEEDED', 'FAILED', 'ABORTED')) AS run_end,
           first(comment_text ORDER BY {_LATEST_STATE_ORDER}) AS state_comment
    FROM {RUN_STATES_SUBQUERY} GROUP BY portal_run_id)"""
CURRENT_RUNS_SQL = f"""
SELECT sha256(portal_run_id) AS workflow_run_hk, portal_run_id, workflow_name, workflow_version,
       code_version, validation_state, run_status, run_start, run_end,
       coalesce(state_comment, remark) AS run_comment, CAST(op = 'D' AS SMALLINT) AS is_deleted
FROM (SELECT * FROM {RUNS_WITH_DEFINITIONS_SUBQUERY} {qualify_first_row("portal_run_id", sql.LATEST_CHANGE_ORDER)})
LEFT JOIN {RUN_PROGRESS_SUBQUERY} USING (portal_run_id)
LEFT JOIN (SELECT portal_run_id, comment_text AS remark FROM {RUN_COMMENTS_SUBQUERY}
           {qualify_first_row("portal_run_id", sql.LATEST_CHANGE_ORDER)}) USING (portal_run_id)
"""

_RUN_HASH_DIFF = hash_columns(
    """workflow_name, workflow_version, code_version, validation_state, is_deleted, run_status,
    run_start, run_end"""
)
RESOLVED_RUNS_SQL = f"""
WITH own AS (SELECT * EXCLUDE (workflow_run_hk) FROM ({CURRENT_RUNS_SQL})), offers AS (
    SELECT 1 AS trust, 'workflow_changes' AS record_source, * FROM own
    UNION ALL (
    SELECT 2, 'run_aliases', own.* REPLACE (alias_portal_run_id AS portal_run_id)
    FROM run_aliases JOIN own ON own.portal_run_id = base_portal_run_id
    {qualify_first_row("alias_portal_run_id", "base_portal_run_id")})
    UNION ALL (
    SELECT 3, 'legacy_workflows', portal_run_id, type_name, workflow_version, NULL, NULL,
           string_split(end_status, ';;')[1], start_datetime, end_datetime,
           nullif(string_split(end_status, ';;')[2], ''), CAST(0 AS SMALLINT)
    FROM legacy_workflows {qualify_first_row("portal_run_id", "id DESC")})
)
SELECT sha256(portal_run_id) AS workflow_run_hk, portal_run_id, record_source,
       {_RUN_HASH_DIFF} AS hash_diff, * EXCLUDE (trust, record_source, portal_run_id)
FROM offers WHERE portal_run_id <> '' {qualify_first_row("portal_run_id", "trust")}
"""


def _build_parsed_paths_sql(id_columns: str, id_exprs: str) -> str:
    extensions = ", ".join(
        f"{sql.filename_part_from_end(position)} AS ext{position}"
        for position in (1, 2, 3, 4)
    )
    return f"""
    SELECT s3object_hk, record_source, {hash_columns(f"s3object_hk, {id_columns}")} AS hash_diff, {id_columns},
           filename, {extensions}
    FROM (SELECT *, {id_exprs}, {sql.FILENAME} AS filename FROM {sql.ALL_OBJECTS})"""


OBJECT_RUNS_SQL = _build_parsed_paths_sql(
    "portal_run_id, sequencing_run_id",
    f"{sql.PATH_PORTAL_RUN_ID} AS portal_run_id, {sql.PATH_SEQUENCING_RUN_ID} AS sequencing_run_id",
)
OBJECT_LIBRARIES_SQL = _build_parsed_paths_sql(
    "library_id", f"unnest({sql.PATH_LIBRARY_IDS}) AS library_id"
)

_VALIDITY_COLUMNS = f"""event_time AS effective_from,
    lead(event_time, 1, {sql.END_OF_TIME_TS}) OVER w AS effective_to,
    CAST(lead(0, 1, 1) OVER w AS SMALLINT) AS is_current,
    CAST(event_type IS NOT DISTINCT FROM 'Deleted' AS SMALLINT) AS is_deleted"""
_STATE_COLUMNS = """s3_object_id, size_bytes, e_tag, sha256, last_modified_date, storage_class, attributes,
    ingest_id, reason, version_id, version_active"""


def build_object_periods_sql(history_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (place) FROM (
        SELECT s3object_hk, {hash_columns(_STATE_COLUMNS)} AS hash_diff, {_STATE_COLUMNS}, {_VALIDITY_COLUMNS},
               row_number() OVER w AS place
        FROM (SELECT *, CAST(is_current_state AS SMALLINT) AS version_active
              FROM ({history_query}) WHERE version_id IS NOT NULL)
        WINDOW w AS (
            PARTITION BY s3object_hk, version_id ORDER BY event_time, sequencer, load_datetime)
    ) {qualify_first_row("s3object_hk, hash_diff", "place DESC")}"""


def _build_period_sources_sql(partner: str) -> str:
    when_clauses = " ".join(
        f"""WHEN EXISTS (FROM ({query}) s(own, partner, seen)
                         WHERE own = p.library_id AND partner = p.partner_id AND seen IS NOT NULL)
            THEN '{source}'"""
        for source, query in _OBSERVATION_QUERIES[partner].items()
    )
    return f"""SELECT '{partner}' AS model, hash_key, hash_diff,
                      CASE {when_clauses} END AS record_source, {_PERIOD_COLUMNS}
               FROM ({build_effectivity_sql(partner, "hash_key", "partner_id")}) p"""


_PERIOD_COLUMNS = "effective_from, effective_to, is_current"
OBJECT_PERIODS_SQL = build_object_periods_sql(OBJECT_HISTORY_SQL)
PERIOD_SOURCES_SQL = union(
    *map(_build_period_sources_sql, _OBSERVATION_QUERIES),
    f"""SELECT 'object', s3object_hk, hash_diff, 'object_changes', {_PERIOD_COLUMNS}
        FROM ({OBJECT_PERIODS_SQL})""",
)

DAILY_OBJECT_PERIODS_SQL = f"""
SELECT bucket, object_key, version_id, change_day, size_bytes, storage_class, {_VALIDITY_COLUMNS}
FROM (SELECT *, CAST(cdc_timestamp AS DATE) AS change_day FROM object_changes
      WHERE {sql.HAS_BUCKET_AND_KEY} AND version_id IS NOT NULL AND {sql.IS_NOT_TEST_FILE}
      {qualify_first_row("bucket, object_key, version_id, change_day", sql.LATEST_OBJECT_CHANGE_ORDER)})
WINDOW w AS (PARTITION BY bucket, object_key, version_id ORDER BY event_time, sequencer, change_day)
"""

BUCKET_COVERAGE_SQL = f"""
SELECT bucket, bool_or(record_source = 'object_changes') AS covered
FROM {sql.ALL_OBJECTS} GROUP BY bucket
"""


def build_live_files_sql(live_versions_sql: str) -> str:
    """Build a union of the given live versions and legacy objects in buckets absent from the CDC feed."""
    return f"""
    SELECT bucket, object_key, true AS from_feed, size_bytes, storage_class, e_tag,
           last_modified_date
    FROM {live_versions_sql}
    UNION ALL
    SELECT bucket, object_key, false, size_bytes, NULL, e_tag, last_modified_date
    FROM legacy_objects WHERE {sql.HAS_BUCKET_AND_KEY}
     AND bucket NOT IN (SELECT bucket FROM object_changes WHERE {sql.HAS_BUCKET_AND_KEY})"""


LIVE_FILES_SQL = build_live_files_sql(f"{sql.LATEST_VERSIONS} WHERE {sql.IS_LIVE}")
