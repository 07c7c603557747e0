"""DuckDB SQL reference queries for the library, subject and run reports."""

from seqledger.jobs import marts_sql
from seqledger.jobs import trial_sql as sql
from seqledger.jobs.business_sql import PERIODS_SQL_BY_TARGET, build_current_target_sql
from seqledger.jobs.links_sql import (
    LIBRARY_WORKFLOW_RUN_PAIRS,
    ASSOCIATIONS_SUBQUERY,
    SUBJECT_PAIRS,
)
from seqledger.jobs.staging_sql import USAGE_HISTORY_SQL
from seqledger.jobs.trial_sql import qualify_first_row, records, clean_cell

LIBRARY_COMPLETENESS_SQL = f"""
WITH fastq AS ({marts_sql.FASTQ_FILES_SQL}), bam AS ({marts_sql.ALIGNMENT_FILES_SQL}),
     runs AS ({marts_sql.WORKFLOW_LISTING_SQL})
SELECT *, fastq_files > 0 AND bam_files > 0 AND succeeded_runs > 0 AS is_complete FROM (
    SELECT library_id, count(*) AS sequencing_runs, min(sequencing_run_date) AS first_run_date,
           (SELECT count(DISTINCT (bucket, object_key)) FROM fastq
            WHERE fastq.library_id = l.library_id) AS fastq_files,
           (SELECT count(DISTINCT (bucket, object_key)) FROM bam
            WHERE bam.library_id = l.library_id AND format = 'bam') AS bam_files,
           (SELECT count(DISTINCT portal_run_id) FROM runs
            WHERE runs.library_id = l.library_id
              AND workflow_status = 'SUCCEEDED') AS succeeded_runs
    FROM ({marts_sql.LABORATORY_LISTING_SQL}) l WHERE library_id <> '' GROUP BY library_id)
"""

WORKFLOW_COVERAGE_SQL = f"""
WITH libraries AS (
    SELECT * FROM (SELECT {clean_cell("library_id")} AS library_id FROM tracking_sheet
                   UNION SELECT {clean_cell("library_id")} FROM {records("metadata", "library")})
    WHERE library_id <> ''
), runs AS (
    SELECT DISTINCT portal_run_id FROM {records("workflow", "run")} WHERE portal_run_id <> ''
), pairs AS (
    SELECT DISTINCT portal_run_id, library_id FROM {ASSOCIATIONS_SUBQUERY} JOIN libraries USING (library_id)
    WHERE portal_run_id <> ''
)
SELECT portal_run_id, library_id,
       CASE WHEN library_id IS NULL THEN 'run_only' WHEN portal_run_id IS NULL THEN 'library_only'
            ELSE 'linked' END AS coverage
FROM runs LEFT JOIN pairs USING (portal_run_id) FULL JOIN libraries USING (library_id)
"""

FILE_LINEAGE_SQL = f"""
WITH objects AS (
    SELECT DISTINCT bucket, object_key, {sql.PATH_PORTAL_RUN_ID} AS portal_run_id FROM object_changes
    WHERE {sql.HAS_BUCKET_AND_KEY}
), claims AS (
    SELECT bucket, object_key, library_id, bool_or(by_path) AS by_path,
           bool_or(NOT by_path) AS by_lineage
    FROM (SELECT bucket, object_key, true AS by_path,
                 unnest(regexp_extract_all(object_key, '{sql.INTERNAL_LIBRARY_ID_PATTERN}')) AS library_id
          FROM objects
          UNION ALL
          SELECT bucket, object_key, false, regexp_extract(library_id, '{sql.INTERNAL_LIBRARY_ID_PATTERN}')
          FROM objects JOIN {ASSOCIATIONS_SUBQUERY} USING (portal_run_id))
    WHERE library_id <> '' GROUP BY ALL
)
SELECT library_id, count(*) FILTER (by_path AND by_lineage) AS in_both,
       count(*) FILTER (NOT by_path) AS lineage_only, count(*) FILTER (NOT by_lineage) AS path_only
FROM claims GROUP BY library_id
"""

SOURCE_CONFLICTS_SQL = sql.union(
    *(
        f"""SELECT DISTINCT id AS library_id, '{attribute}' AS attribute, sheet_value, register_value
            FROM (SELECT {clean_cell("library_id")} AS id, nullif({clean_cell(attribute)}, '') AS sheet_value
                  FROM tracking_sheet
                  WHERE exported_at = (SELECT max(exported_at) FROM tracking_sheet))
            JOIN (SELECT {clean_cell("library_id")} AS id, nullif({clean_cell(attribute)}, '') AS register_value, op
                  FROM {records("metadata", "library")}
                  {qualify_first_row(clean_cell("library_id"), sql.LATEST_CHANGE_ORDER)})
            USING (id)
            WHERE id <> '' AND op <> 'D' AND sheet_value IS DISTINCT FROM register_value"""
        for attribute in ("workflow", "phenotype", "library_type", "assay", "quality")
    )
)

PROJECT_COSTS_SQL = f"""
SELECT CAST(date_trunc('month', billing_date) AS DATE) AS billing_month, project_id, cost_unit,
       sum(CAST(cost AS DOUBLE) / coalesce(libraries, 1)) AS cost,
       count(DISTINCT nullif(portal_run_id, '')) AS run_count
FROM ({USAGE_HISTORY_SQL})
LEFT JOIN (SELECT own AS library_id, partner AS portal_run_id,
                  count(*) OVER (PARTITION BY partner) AS libraries
           FROM {LIBRARY_WORKFLOW_RUN_PAIRS}) USING (portal_run_id)
LEFT JOIN {build_current_target_sql("project")} USING (library_id)
WHERE cost IS NOT NULL GROUP BY ALL
"""

STATUS_PERIODS_SQL = f"""
WITH changes AS (
    SELECT DISTINCT instrument_run_id, cdc_timestamp, change_seq,
           CASE WHEN op = 'D' THEN 'DELETED' ELSE status END AS status
    FROM {records("sequencing", "sequence")} WHERE instrument_run_id <> ''
), marked AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS opens
    FROM changes WINDOW w AS (PARTITION BY instrument_run_id ORDER BY cdc_timestamp, change_seq)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (opens) OVER w AS INTEGER) AS period_number
    FROM marked WINDOW w AS (PARTITION BY instrument_run_id ORDER BY cdc_timestamp, change_seq)
)
SELECT instrument_run_id, period_number, status, count(*) AS change_count,
       min(cdc_timestamp) AS effective_from,
       lead(min(cdc_timestamp), 1, {sql.END_OF_TIME_TS}) OVER w AS effective_to,
       CAST(lead(0, 1, 1) OVER w AS SMALLINT) AS is_current
FROM numbered GROUP BY instrument_run_id, period_number, status
WINDOW w AS (PARTITION BY instrument_run_id ORDER BY period_number)
"""

STATE_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT run_ref) AS run_count,
       avg(micros) / 1e6 AS mean_seconds, max(micros) / 1e6 AS max_seconds
FROM (SELECT run_ref, upper(status) AS from_status, lead(upper(status)) OVER w AS to_status,
             epoch_us(lead(state_timestamp) OVER w) - epoch_us(state_timestamp) AS micros
      FROM (SELECT * FROM {records("workflow", "state")} {qualify_first_row("record_id", sql.LATEST_CHANGE_ORDER)})
      WHERE op <> 'D' AND run_ref IS NOT NULL AND status IS NOT NULL AND state_timestamp IS NOT NULL
      WINDOW w AS (PARTITION BY run_ref ORDER BY state_timestamp, change_seq))
WHERE to_status IS NOT NULL GROUP BY from_status, to_status
"""

SAMPLE_AS_OF_SQL = f"""
SELECT portal_run_id, a.library_id, associated_at, p.partner_id AS sample_then,
       sample_id AS sample_now, coalesce(p.partner_id <> sample_id, false) AS reassigned
FROM (SELECT portal_run_id, library_id, min(cdc_timestamp) AS associated_at FROM {ASSOCIATIONS_SUBQUERY}
      WHERE portal_run_id <> '' AND library_id <> '' GROUP BY ALL) a
LEFT JOIN {build_current_target_sql("sample")} USING (library_id)
LEFT JOIN {PERIODS_SQL_BY_TARGET["sample"]} p
       ON p.library_id = a.library_id
      AND effective_from <= associated_at AND associated_at < effective_to
"""

SUBJECT_CLUSTERS_SQL = f"""
WITH RECURSIVE ties AS (
    SELECT own, partner, min(own) OVER (PARTITION BY partner) AS anchor FROM {SUBJECT_PAIRS}
), edges AS (SELECT own AS a, anchor AS b FROM ties UNION SELECT anchor, own FROM ties
), reached(origin, node) AS (
    SELECT a, a FROM edges GROUP BY a HAVING min(b) >= a
    UNION SELECT origin, b FROM reached JOIN edges ON a = node
), members AS (SELECT node AS own, min(origin) AS cluster_id FROM reached GROUP BY node)
SELECT own AS internal_subject_id, cluster_id, internal_count, external_count
FROM members JOIN (
    SELECT cluster_id, count(DISTINCT own) AS internal_count,
           count(DISTINCT partner) AS external_count
    FROM members JOIN ties USING (own) GROUP BY cluster_id) USING (cluster_id)
"""

ALIAS_CLOSURE_SQL = """
WITH RECURSIVE pointers AS (
    SELECT alias_portal_run_id AS node, min(base_portal_run_id) AS target FROM run_aliases
    WHERE alias_portal_run_id NOT IN ('', base_portal_run_id) AND base_portal_run_id <> ''
    GROUP BY node
), reached(node, target) AS (
    SELECT * FROM pointers
    UNION SELECT r.node, p.target FROM reached r JOIN pointers p ON p.node = r.target
), ends AS (
    SELECT node, count(*) AS steps,
           max(target) FILTER (target NOT IN (SELECT node FROM pointers)) AS root
    FROM reached GROUP BY node
)
SELECT node AS alias_portal_run_id, root AS root_portal_run_id,
       CAST(CASE WHEN root IS NOT NULL THEN steps END AS INTEGER) AS hops, root IS NULL AS cyclic
FROM ends
"""
