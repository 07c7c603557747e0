"""DuckDB SQL reference queries for the hub jobs."""

from seqledger.jobs.trial_sql import (
    HAS_BUCKET_AND_KEY,
    FIRST_LOAD_TS,
    SECOND_LOAD_TS,
    THIRD_LOAD_TS,
    DISTINCT_TRACKING_ROWS,
    assign_load_ts,
    records,
    clean_cell,
    union,
)


def _build_hub_sql(hash_key: str, id_column: str, *candidate_queries: str) -> str:
    """Build a hub query with one row per business key.

    Each candidate query must select an ID, a timestamp, a source priority and a source name.
    """
    return f"""
    SELECT sha256(id) AS {hash_key}, id AS {id_column}, min(loaded) AS load_datetime,
           first(source ORDER BY loaded, trust) AS record_source, max(loaded) AS last_seen_datetime
    FROM (SELECT *, {assign_load_ts("seen")} AS loaded FROM ({union(*candidate_queries)}) t(id, seen, trust, source))
    WHERE id <> '' GROUP BY id"""


def _build_lab_candidate_queries(
    sheet_column: str, source_table: str = "", registry_column: str = ""
) -> list[str]:
    tracking_query = f"SELECT {sheet_column}, first_exported_at, 1, 'tracking_sheet' FROM {DISTINCT_TRACKING_ROWS}"
    lims_query = f"SELECT {clean_cell(sheet_column)}, {FIRST_LOAD_TS}, 2, 'lims_sheet' FROM lims_sheet"
    registry_query = f"""SELECT {clean_cell(registry_column)}, cdc_timestamp, 3, 'metadata_changes'
                     FROM {records("metadata", source_table)}"""
    return (
        [tracking_query, lims_query, registry_query]
        if source_table
        else [tracking_query]
    )


LIBRARY_HUB_SQL = _build_hub_sql(
    "library_hk",
    "library_id",
    *_build_lab_candidate_queries("library_id", "library", "library_id"),
)

ENTITY_HUBS_SQL = union(
    *(
        f"""SELECT '{entity}' AS entity, *
            FROM ({_build_hub_sql("entity_hk", "business_key", *_build_lab_candidate_queries(*source_spec))})"""
        for entity, source_spec in {
            "sample": ("sample_id", "sample", "sample_id"),
            "external_sample": ("external_sample_id", "sample", "external_sample_id"),
            "internal_subject": ("subject_id", "individual", "individual_id"),
            "external_subject": ("external_subject_id", "subject", "subject_id"),
            "project": ("project_name", "project", "project_id"),
            "owner": ("project_owner", "contact", "contact_id"),
            "experiment": ("experiment_id",),
        }.items()
    )
)

WORKFLOW_RUN_HUB_SQL = _build_hub_sql(
    "workflow_run_hk",
    "portal_run_id",
    f"SELECT portal_run_id, {FIRST_LOAD_TS}, 1, 'legacy_workflows' FROM legacy_workflows",
    f"SELECT portal_run_id, cdc_timestamp, 2, 'workflow_changes' FROM {records('workflow', 'run')}",
    *(
        f"SELECT {prefix}_portal_run_id, {load_ts}, 3, 'run_aliases' FROM run_aliases"
        for prefix in ("base", "alias")
        for load_ts in (FIRST_LOAD_TS, SECOND_LOAD_TS)
    ),
)

OBJECT_HUB_SQL = f"""
SELECT sha256('s3://' || bucket || '/' || object_key) AS s3object_hk, bucket, object_key,
       min(loaded) AS load_datetime, first(source ORDER BY loaded) AS record_source,
       max(loaded) AS last_seen_datetime
FROM (SELECT bucket, object_key, {assign_load_ts("cdc_timestamp")} AS loaded, 'object_changes' AS source
      FROM object_changes
      UNION ALL SELECT bucket, object_key, {THIRD_LOAD_TS}, 'legacy_objects' FROM legacy_objects)
WHERE {HAS_BUCKET_AND_KEY} GROUP BY bucket, object_key
"""
