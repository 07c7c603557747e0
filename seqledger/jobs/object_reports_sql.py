"""Expected results of the object report jobs, in DuckDB SQL."""

from seqledger.jobs import trial_sql as sql
from seqledger.jobs.business_sql import build_current_target_sql
from seqledger.jobs.trial_sql import (
    HAS_BUCKET_AND_KEY,
    LATEST_VERSIONS,
    IS_LIVE,
    qualify_first_row,
)

_LANDED_CHANGES_SUBQUERY = f"""(
    SELECT *, {sql.as_date("(partition_0 || '-' || partition_1 || '-' || partition_2)")}
              AS landing_day
    FROM object_changes WHERE landing_day IS NOT NULL)"""

PROJECT_STORAGE_SQL = f"""
SELECT project_id, storage_class, count(*) AS version_count,
       count(DISTINCT library_id) AS library_count,
       CAST(sum(coalesce(size_bytes, 0)) AS DECIMAL(38, 0)) AS total_bytes
FROM (SELECT *, nullif(regexp_extract(object_key, '{sql.INTERNAL_LIBRARY_ID_PATTERN}'), '') AS library_id
      FROM {LATEST_VERSIONS} WHERE {IS_LIVE})
LEFT JOIN {build_current_target_sql("project")} USING (library_id)
GROUP BY project_id, storage_class
"""

DAILY_BALANCE_SQL = f"""
WITH changes AS (
    SELECT *, CAST(cdc_timestamp AS DATE) AS change_day FROM object_changes
    WHERE {HAS_BUCKET_AND_KEY} AND version_id IS NOT NULL
), states AS (
    SELECT bucket, change_day, size_bytes, {IS_LIVE} AS live, lag(change_day) OVER (
               PARTITION BY bucket, object_key, version_id ORDER BY {sql.LATEST_OBJECT_CHANGE_ORDER}
           ) AS replaced_on
    FROM changes
)
SELECT d.bucket, d.change_day AS balance_day, count(*) FILTER (live) AS live_versions,
       CAST(coalesce(sum(size_bytes) FILTER (live), 0) AS DECIMAL(38, 0)) AS live_bytes
FROM (SELECT DISTINCT bucket, change_day FROM changes) d
JOIN states s ON s.bucket = d.bucket AND s.change_day <= d.change_day
             AND (replaced_on IS NULL OR replaced_on > d.change_day)
GROUP BY ALL
"""

INVENTORY_SNAPSHOT_SQL = f"""
SELECT bucket, object_key, version_id, past.size_bytes, past.e_tag, past.storage_class,
       CASE WHEN NOT live THEN 'gone'
            WHEN past.size_bytes IS DISTINCT FROM present.size_bytes
              OR past.e_tag IS DISTINCT FROM present.e_tag
              OR past.storage_class IS DISTINCT FROM present.storage_class THEN 'changed'
            ELSE 'unchanged' END AS fate
FROM (SELECT * FROM (
          SELECT * FROM object_changes WHERE cdc_timestamp <= TIMESTAMP '2025-02-01'
          {qualify_first_row("bucket, object_key, version_id", sql.LATEST_OBJECT_CHANGE_ORDER)})
      WHERE {IS_LIVE}) past
JOIN (SELECT *, {IS_LIVE} AS live FROM {LATEST_VERSIONS}) present
USING (bucket, object_key, version_id)
"""

LATE_CHANGES_SQL = f"""
SELECT landing_day, count(*) AS landed, count(*) FILTER (cdc_timestamp <= landing_day) AS skipped,
       count(*) FILTER (cdc_timestamp <= landing_day AND cdc_timestamp > landing_day - 7)
           AS saved_by_lookback,
       CAST(max(landing_day - CAST(cdc_timestamp AS DATE)) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT ON (change_seq) * FROM {_LANDED_CHANGES_SUBQUERY}) GROUP BY landing_day
"""

CONFLICTING_VERSIONS_SQL = f"""
SELECT bucket, object_key, count(*) AS live_versions,
       last(version_id ORDER BY cdc_timestamp, version_id) AS newest_version_id,
       max(cdc_timestamp) AS newest_change
FROM {LATEST_VERSIONS} WHERE {IS_LIVE} GROUP BY bucket, object_key HAVING count(*) > 1
"""

INCREMENT_SUMMARY_SQL = f"""
SELECT landing_day, op, count(*) AS change_count, count(DISTINCT change_seq) AS distinct_changes,
       max(cdc_timestamp) AS newest_change
FROM {_LANDED_CHANGES_SUBQUERY} WHERE landing_day >= DATE '2024-12-31' AND cdc_timestamp > {sql.FIRST_LOAD_TS}
GROUP BY landing_day, op
"""

LEGACY_INDEX_RECONCILIATION_SQL = f"""
WITH fed AS (SELECT DISTINCT bucket, object_key, true AS known FROM object_changes
             WHERE {HAS_BUCKET_AND_KEY})
SELECT bucket, object_key, id AS legacy_id, count(v.change_seq) AS live_versions,
       CASE WHEN known IS NULL THEN 'unknown'
            WHEN count(v.change_seq) = 0 THEN 'gone'
            WHEN bool_or(v.size_bytes IS NOT DISTINCT FROM l.size_bytes
                         AND v.e_tag IS NOT DISTINCT FROM l.e_tag) THEN 'same'
            ELSE 'differs' END AS outcome
FROM (SELECT * FROM legacy_objects WHERE {HAS_BUCKET_AND_KEY} AND bucket IN (SELECT bucket FROM fed)
      {qualify_first_row("bucket, object_key", "id DESC")}) l
LEFT JOIN fed USING (bucket, object_key)
LEFT JOIN (SELECT * FROM {LATEST_VERSIONS} WHERE {IS_LIVE}) v USING (bucket, object_key)
GROUP BY bucket, object_key, id, known
"""

KEYWORD_SEARCH_HITS_SQL = f"""
WITH postings AS (
    SELECT DISTINCT bucket, object_key,
           lower(unnest(regexp_extract_all(object_key, '[A-Za-z0-9]+'))) AS term
    FROM {sql.ALL_OBJECTS}
), weights AS (
    SELECT term, ln((SELECT count(*) FROM {sql.ALL_OBJECTS}) / count(*)) AS weight
    FROM postings GROUP BY term
), asked AS (
    SELECT search_text, unnest(string_split(lower(search_text), ' ')) AS term
    FROM (VALUES ('tumor bam'), ('L0000001 fastq ora'), ('validation report html')) t(search_text)
)
SELECT search_text,
       CAST(row_number() OVER (
           PARTITION BY search_text
           ORDER BY round(sum(weight), 9) DESC, length(object_key), bucket, object_key
       ) AS INTEGER) AS hit_rank,
       bucket, object_key, CAST(count(*) AS INTEGER) AS matched_terms, sum(weight) AS score
FROM asked JOIN weights USING (term) JOIN postings USING (term)
GROUP BY search_text, bucket, object_key QUALIFY hit_rank <= 20
"""

ARCHIVE_OUTCOMES_SQL = f"""
WITH live AS (
    SELECT *, {sql.PATH_PORTAL_RUN_ID} AS portal_run_id,
           regexp_extract(object_key, '(?s)/{sql.PORTAL_RUN_ID_PATTERN}/(.*)', 1) AS tail
    FROM {LATEST_VERSIONS} WHERE {IS_LIVE})
SELECT o.bucket, o.object_key, o.version_id, o.portal_run_id, o.size_bytes,
       count(c.object_key) AS archive_copies,
       CASE WHEN archive_copies = 0 THEN 'missing'
            WHEN bool_or(c.size_bytes = o.size_bytes) THEN 'archived'
            ELSE 'unconfirmed' END AS outcome
FROM live o LEFT JOIN live c
  ON c.object_key LIKE 'v1/%' AND c.portal_run_id = o.portal_run_id AND c.tail = o.tail
WHERE o.tail <> ''
  AND regexp_matches(o.object_key, '(?s)^byob-icav2/.*(analysis|primary)/.*{sql.PORTAL_RUN_ID_PATTERN}/')
GROUP BY o.bucket, o.object_key, o.version_id, o.portal_run_id, o.size_bytes
"""
