"""Expected results of the mart jobs, in DuckDB SQL."""

from seqledger.jobs import business_sql, satellites_sql
from seqledger.jobs import trial_sql as sql
from seqledger.jobs.business_sql import (
    RESOLVED_RUNS_SQL,
    LIVE_FILES_SQL,
    PERIODS_SQL_BY_TARGET,
    build_current_target_sql,
)
from seqledger.jobs.hubs_sql import LIBRARY_HUB_SQL
from seqledger.jobs.links_sql import (
    LIBRARY_WORKFLOW_RUN_PAIRS,
    LIBRARY_SEQUENCING_RUN_PAIRS,
)
from seqledger.jobs.satellites_sql import (
    SEQUENCING_RUN_DAYS_SQL,
    TRACKING_COLUMNS,
    build_library_tracking_sql,
)

_FILE_METADATA_COLUMNS = "size_bytes, storage_class, e_tag, last_modified_date"
_COHORT_ID_TEMPLATE = (
    "nullif(regexp_extract({}, 'byob-icav2/([^/]+)/', 1), '') AS cohort_id"
)
_RUN_DATE = f"""CASE WHEN regexp_matches(sequencing_run_id, '^({sql.SEQUENCING_RUN_ID_PATTERN})') THEN
    CAST(try_strptime(lpad(regexp_extract(sequencing_run_id, '^[0-9]+'), 8, '20'), '%Y%m%d')
         AS DATE) END AS sequencing_run_date"""


def _build_parsed_paths_sql(live_files_sql: str) -> str:
    return f"""(
    SELECT *, {sql.FILENAME} AS filename, {sql.PATH_PORTAL_RUN_ID} AS portal_run_id,
           {sql.PATH_SEQUENCING_RUN_ID} AS sequencing_run_id, {_COHORT_ID_TEMPLATE.format("object_key")}
    FROM ({live_files_sql}))"""


def build_fastq_files_sql(live_files_sql: str) -> str:
    return f"""
    SELECT DISTINCT sequencing_run_id, {_RUN_DATE}, portal_run_id, cohort_id, bucket, object_key,
           nullif(regexp_extract(object_key, '{sql.INTERNAL_LIBRARY_ID_PATTERN}|Undetermined'), '') AS library_id,
           filename, {sql.filename_part_from_end(1)} AS format, {_FILE_METADATA_COLUMNS}
    FROM {_build_parsed_paths_sql(live_files_sql)} WHERE {sql.filename_part_from_end(2)} = 'fastq' AND {sql.filename_part_from_end(1)} IN ('gz', 'ora')"""


def build_alignment_files_sql(live_files_sql: str) -> str:
    return f"""
    SELECT DISTINCT portal_run_id, cohort_id, bucket, object_key,
           unnest({sql.PATH_LIBRARY_IDS}) AS library_id, filename, {sql.filename_part_from_end(1)} AS format, {_FILE_METADATA_COLUMNS}
    FROM {_build_parsed_paths_sql(live_files_sql)} WHERE {sql.filename_part_from_end(1)} IN ('bam', 'bai')"""


def build_output_folders_sql(live_files_sql: str) -> str:
    output_path_pattern = (
        f"(?s)(^v1|^byob-icav2/.*(analysis|primary))/.*{sql.PORTAL_RUN_ID_PATTERN}/"
    )
    return f"""
    SELECT portal_run_id, {_COHORT_ID_TEMPLATE.format("prefix")}, bucket, prefix, key_count FROM (
        SELECT portal_run_id, bucket, count(*) AS key_count,
               min(regexp_extract(object_key, '(?s).*{sql.PORTAL_RUN_ID_PATTERN}/')) AS prefix
        FROM {_build_parsed_paths_sql(live_files_sql)}
        WHERE NOT from_feed OR regexp_matches(object_key, '{output_path_pattern}')
        GROUP BY portal_run_id, bucket)"""


FASTQ_FILES_SQL = build_fastq_files_sql(LIVE_FILES_SQL)
ALIGNMENT_FILES_SQL = build_alignment_files_sql(LIVE_FILES_SQL)
OUTPUT_FOLDERS_SQL = build_output_folders_sql(LIVE_FILES_SQL)

WORKFLOW_LISTING_SQL = f"""
SELECT portal_run_id, own AS library_id, workflow_name, workflow_version,
       upper(run_status) AS workflow_status, run_start AS workflow_start, run_end AS workflow_end,
       try_cast(round(CAST(epoch_us(run_end) - epoch_us(run_start) AS DECIMAL(24, 0)) * 0.000001, 4)
                AS DECIMAL(12, 4)) AS workflow_duration,
       run_comment AS workflow_comment
FROM ({RESOLVED_RUNS_SQL}) LEFT JOIN {LIBRARY_WORKFLOW_RUN_PAIRS} ON partner = portal_run_id
WHERE is_deleted = 0
"""


def build_laboratory_listing_sql(tracking_satellite_sql: str) -> str:
    return f"""
    WITH days AS ({SEQUENCING_RUN_DAYS_SQL}), sequenced AS (
        SELECT own AS library_id, partner AS sequencing_run_id,
               regexp_extract(own, '{sql.INTERNAL_LIBRARY_ID_PATTERN}') AS base_id,
               CASE WHEN own LIKE '%topup%' OR own LIKE '%rerun%' THEN own END AS alias_library_id
        FROM {LIBRARY_SEQUENCING_RUN_PAIRS}
        WHERE own IN (SELECT library_id FROM ({LIBRARY_HUB_SQL}))
          AND (sha256(partner) NOT IN (SELECT sequencing_run_hk FROM days) OR sha256(partner) IN (
               SELECT sequencing_run_hk FROM days WHERE status = 'SUCCEEDED' OR status IS NULL))
        {sql.qualify_first_row("partner, base_id", "length(alias_library_id) DESC NULLS LAST, own")}
    )
    SELECT sequencing_run_id, {_RUN_DATE}, base_id AS library_id, alias_library_id,
           {", ".join(f"{target}_id" for target in PERIODS_SQL_BY_TARGET)}, {TRACKING_COLUMNS}, load_datetime
    FROM sequenced
    {" ".join(f"LEFT JOIN {build_current_target_sql(target)} USING (library_id)" for target in PERIODS_SQL_BY_TARGET)}
    LEFT JOIN (FROM ({tracking_satellite_sql}) {sql.qualify_first_row("library_hk", "load_datetime DESC")})
         ON library_hk = sha256(library_id)"""


LABORATORY_LISTING_SQL = build_laboratory_listing_sql(
    build_library_tracking_sql(sql.SECOND_LOAD_TS)
)

_LINK_TARGETS_AS_OF = ", ".join(
    f"""(SELECT partner_id FROM {periods_sql} p
         WHERE p.library_id = t.library_id AND effective_from <= valid_from
         ORDER BY effective_from DESC, partner_id DESC LIMIT 1) AS {target}_id"""
    for target, periods_sql in business_sql.PERIODS_SQL_BY_TARGET.items()
)
_PERIOD_STARTS = " UNION ".join(
    f"SELECT library_id, effective_from AS valid_from FROM {periods_sql}"
    for periods_sql in business_sql.PERIODS_SQL_BY_TARGET.values()
)
LINK_TARGET_TIMELINE_SQL = f"""
SELECT library_id, valid_from, lead(valid_from, 1, {sql.END_OF_TIME_TS}) OVER w AS valid_to,
       CAST(lead(0, 1, 1) OVER w AS SMALLINT) AS is_current, {_LINK_TARGETS_AS_OF}
FROM ({_PERIOD_STARTS}) t WINDOW w AS (PARTITION BY library_id ORDER BY valid_from)
"""

_IS_LIVE_VERSION = "is_current = 1 AND is_deleted = 0 AND version_active = 1"


def _build_object_aggregate_sql(
    agg_expr: str, table: str, condition: str = "true"
) -> str:
    return f"(SELECT {agg_expr} FROM {table} s WHERE s.s3object_hk = o.s3object_hk AND {condition})"


OBJECT_RECORDS_SQL = f"""
WITH history AS ({satellites_sql.OBJECT_HISTORY_SQL}),
     states AS ({business_sql.OBJECT_PERIODS_SQL}),
     indexed AS ({satellites_sql.LEGACY_OBJECTS_SQL})
SELECT s3object_hk, bucket, object_key, record_source, {sql.PATH_PORTAL_RUN_ID} AS portal_run_id,
       {sql.PATH_SEQUENCING_RUN_ID} AS sequencing_run_id, {sql.FILENAME} AS filename,
       nullif(array_to_string(list_sort({sql.PATH_LIBRARY_IDS}), ','), '') AS library_ids,
       {_build_object_aggregate_sql("count(*)", "history")} AS history_rows,
       {_build_object_aggregate_sql("max(cdc_timestamp)", "history")} AS last_changed,
       {_build_object_aggregate_sql("count(*)", "states", "is_current = 1")} AS version_count,
       {_build_object_aggregate_sql("count(*)", "states", _IS_LIVE_VERSION)} AS live_versions,
       CAST(coalesce({_build_object_aggregate_sql("sum(size_bytes)", "states", _IS_LIVE_VERSION)}, 0)
            AS DECIMAL(38,0)) AS live_bytes,
       {_build_object_aggregate_sql("count(*)", "indexed")} AS legacy_rows
FROM {sql.ALL_OBJECTS} o
"""
