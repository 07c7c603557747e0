"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries read the source tables as views and compute each expected result in a single statement.
They share no logic with the Spark code, so they serve as an independent check on it.
"""

FIRST_LOAD_TS = "TIMESTAMP '2025-01-01'"
SECOND_LOAD_TS = "TIMESTAMP '2025-05-01'"
THIRD_LOAD_TS = "TIMESTAMP '2025-05-02'"
END_OF_TIME_TS = "TIMESTAMP '9999-12-31'"

# Regex patterns for the sequencing centre's IDs.
INTERNAL_LIBRARY_ID_PATTERN = "L[0-9]{7}|L(PRJ|CCR|MDX|TGX)[0-9]{6}"
ANY_LIBRARY_ID_PATTERN = (
    INTERNAL_LIBRARY_ID_PATTERN
    + "|Undetermined|(CPCT|DRUP|CORE|ACTN|WIDE|GAYA)[0-9]{8}[A-Z0-9]*"
    "|(GARV|ICGC)_[0-9]{4}(_T|_N)?"
)
PORTAL_RUN_ID_PATTERN = "[0-9]{8}[a-zA-Z0-9]{8}"
SEQUENCING_RUN_ID_PATTERN = (
    "[0-9]{6}_A[0-9]{5}_[0-9]{4}_[A-Z0-9]{10}|[0-9]{8}_LH[0-9]{5}_[0-9]{4}_[A-Z0-9]{10}"
)

PATH_PORTAL_RUN_ID = (
    f"nullif(regexp_extract(object_key, '/({PORTAL_RUN_ID_PATTERN})/', 1), '')"
)
PATH_SEQUENCING_RUN_ID = (
    f"nullif(regexp_extract(object_key, '/({SEQUENCING_RUN_ID_PATTERN})/', 1), '')"
)
PATH_LIBRARY_IDS = (
    f"list_distinct(regexp_extract_all(object_key, '{ANY_LIBRARY_ID_PATTERN}')[1:10])"
)
FILENAME = r"nullif(regexp_replace(object_key, '(?s)^.+[/\\]', ''), '')"

HAS_BUCKET_AND_KEY = "bucket <> '' AND object_key <> ''"
IS_NOT_TEST_FILE = (
    "NOT regexp_matches(object_key, '(?s)[.]iap.(upload|xaccount).test[.]tmp$')"
)
YES = "('true', 't', 'yes', 'y', '1', 'on')"
NO = "('false', 'f', 'no', 'n', '0', 'off')"
IS_LIVE = f"""(coalesce(lower(is_current_state) IN {YES}, false)
    AND event_type IS DISTINCT FROM 'Deleted' AND {IS_NOT_TEST_FILE})"""
LATEST_CHANGE_ORDER = "cdc_timestamp DESC, change_seq DESC"
LATEST_OBJECT_CHANGE_ORDER = """cdc_timestamp DESC, event_time DESC NULLS FIRST,
    sequencer DESC NULLS FIRST, op = 'D' DESC, op = 'U' DESC, op = 'I' DESC, change_seq DESC"""


def clean_cell(column: str) -> str:
    return rf"trim(regexp_replace({column}, '[\r\n]', '', 'g'), ' ')"


def clean_columns(columns: str) -> str:
    return ", ".join(
        f"{clean_cell(name)} AS {name}" for name in columns.replace(",", " ").split()
    )


def as_date(column: str) -> str:
    is_date = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001'"
    return f"CASE WHEN {is_date} THEN try_cast({column} AS DATE) END"


def hash_values(*values: str) -> str:
    parts = " || ".join(
        f"sha256(coalesce(CAST({value} AS VARCHAR), ''))" for value in values
    )
    return f"sha256({parts})"


def hash_columns(columns: str) -> str:
    return hash_values(*columns.replace(",", " ").split())


def assign_load_ts(event_ts: str) -> str:
    return f"CASE WHEN {event_ts} <= {FIRST_LOAD_TS} THEN {FIRST_LOAD_TS} ELSE {SECOND_LOAD_TS} END"


def assign_load_ts_three_loads(
    event_ts: str, middle_load_ts: str = "TIMESTAMP '2025-02-01'"
) -> str:
    """Like ``assign_load_ts``, with an extra load that defaults to the end of the first month."""
    in_middle_load = f"{event_ts} > {FIRST_LOAD_TS} AND {event_ts} <= {middle_load_ts}"
    return f"CASE WHEN {in_middle_load} THEN {middle_load_ts} ELSE {assign_load_ts(event_ts)} END"


def qualify_first_row(partition_by: str, order_by: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def records(feed: str, source_table: str) -> str:
    return f"(SELECT * FROM {feed}_changes WHERE source_table = '{source_table}')"


def filename_part_from_end(position: int) -> str:
    return f"nullif(string_split(filename, '.')[-{position}], '')"


def union(*queries: str) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


TRACKING_COLUMNS = """assay, comments, coverage, experiment_id, external_sample_id,
    external_subject_id, library_id, override_cycles, phenotype, project_name, project_owner,
    qpcr_id, quality, run_number, sample_id, sample_name, samplesheet_sample_id, sample_source,
    subject_id, truseq_index, library_type, workflow, r_rna, study, sheet_name"""
DISTINCT_TRACKING_ROWS = f"""(
    SELECT * EXCLUDE (exported_at), min(exported_at) AS first_exported_at
    FROM (SELECT exported_at, {clean_columns(TRACKING_COLUMNS)} FROM tracking_sheet) GROUP BY ALL)"""
LATEST_VERSIONS = f"""(
    SELECT * FROM object_changes WHERE {HAS_BUCKET_AND_KEY} AND version_id IS NOT NULL
    {qualify_first_row("bucket, object_key, version_id", LATEST_OBJECT_CHANGE_ORDER)})"""
ALL_OBJECTS = f"""(
    SELECT bucket, object_key, max(source) AS record_source,
           sha256('s3://' || bucket || '/' || object_key) AS s3object_hk
    FROM (SELECT bucket, object_key, 'object_changes' AS source FROM object_changes
          UNION ALL SELECT bucket, object_key, 'legacy_objects' FROM legacy_objects)
    WHERE {HAS_BUCKET_AND_KEY} GROUP BY bucket, object_key)"""
