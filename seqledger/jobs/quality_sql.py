"""DuckDB reference queries for the data quality jobs."""

from seqledger.jobs import business_sql, hubs_sql, satellites_sql
from seqledger.jobs.staging_sql import NUMBER_PATTERN, build_decimal_cast
from seqledger.jobs.trial_sql import as_date, clean_cell, union
from seqledger.sources.schemas import REQUIRED_SOURCES


def _build_column_values_sql(column_path: str) -> str:
    """Build a subquery selecting ``table.column`` or ``table.source_table.column`` as ``cell``."""
    table, *source_table, column = column_path.split(".")
    where_clause = "".join(f" WHERE source_table = '{name}'" for name in source_table)
    return f"(SELECT {column} AS cell FROM {table}{where_clause})"


BLANK_KEYS_SQL = union(
    *(
        f"""SELECT '{column_path}' AS check_name, count(*) AS checked_rows,
                   count(*) - count(cell) AS null_rows, count(*) FILTER (cell = '') AS empty_rows,
                   count(*) = count(cell) AS passed
            FROM {_build_column_values_sql(column_path)}"""
        for column_path in (
            "object_changes.bucket",
            "object_changes.object_key",
            "object_changes.version_id",
            "legacy_objects.object_key",
            "tracking_sheet.library_id",
            "metadata_changes.library.library_id",
            "sequencing_changes.sequence.instrument_run_id",
            "workflow_changes.run.portal_run_id",
        )
    )
)

DUPLICATE_KEYS_SQL = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'object_change', CAST(change_seq AS VARCHAR), NULL FROM object_changes
    UNION ALL SELECT 'legacy_run', portal_run_id, NULL FROM legacy_workflows
              WHERE portal_run_id IS NOT NULL
    UNION ALL SELECT 'legacy_object', bucket, object_key FROM legacy_objects
    UNION ALL SELECT 'sheet_library', library_id, sheet_name FROM tracking_sheet
              WHERE exported_at = (SELECT max(exported_at) FROM tracking_sheet)
) t(check_name, value_1, value_2) GROUP BY ALL HAVING count(*) > 1
"""

DANGLING_REFERENCES_SQL = union(
    *(
        f"""SELECT '{name}' AS check_name, CAST(cell AS VARCHAR) AS missing_value,
                   count(*) AS child_rows
            FROM {_build_column_values_sql(child)} ANTI JOIN {_build_column_values_sql(parent)} USING (cell)
            WHERE cell IS NOT NULL GROUP BY cell"""
        for name, child, parent in map(
            str.split,
            (
                "library_sample metadata_changes.library.sample_ref"
                " metadata_changes.sample.record_id",
                "sequence_state sequencing_changes.state.sequence_ref"
                " sequencing_changes.sequence.record_id",
                "run_state workflow_changes.state.run_ref workflow_changes.run.record_id",
                "run_library workflow_changes.association.library_ref"
                " workflow_changes.library.record_id",
                "legacy_lane legacy_workflow_links.libraryrun_id legacy_library_runs.id",
                "alias_base run_aliases.base_portal_run_id workflow_changes.run.portal_run_id",
            ),
        )
    )
)

UNACCEPTED_VALUES_SQL = union(
    *(
        f"""SELECT '{name}' AS check_name, cell AS bad_value, count(*) AS row_count
            FROM {_build_column_values_sql(column_path)} WHERE cell NOT IN {tuple(accepted_values.split())} GROUP BY cell"""
        for name, column_path, accepted_values in (
            ("op", "object_changes.op", "I U D"),
            ("event_type", "object_changes.event_type", "Created Deleted"),
            ("current_flag", "object_changes.is_current_state", "true false"),
            (
                "run_status",
                "workflow_changes.state.status",
                "DRAFT READY INITIALIZING QUEUED PREPARING_INPUTS RUNNING"
                " SUCCEEDED FAILED ABORTED RESOLVED",
            ),
            ("reference_flag", "usage_report.id_matches_reference", "true false"),
        )
    )
)

EARLY_REFERENCES_SQL = union(
    *(
        f"""SELECT '{feed}' AS feed, source_table, '{ref.removesuffix("_ref")}' AS target_table,
                   count(*) AS change_count, count(*) - count(wait) AS dangling,
                   count(*) FILTER (wait > 0) AS before_target,
                   CAST(coalesce(max(wait) FILTER (wait > 0), 0) AS INTEGER) AS max_wait_days
            FROM (SELECT DISTINCT change_seq, source_table, (
                      SELECT date_diff('day', c.cdc_timestamp, min(t.cdc_timestamp)) FROM {feed} t
                      WHERE t.source_table || '_ref' = '{ref}' AND t.record_id = c.{ref}) AS wait
                  FROM {feed} c WHERE {ref} IS NOT NULL)
            GROUP BY source_table"""
        for feed, schema in REQUIRED_SOURCES.items()
        for ref in schema.names
        if ref.endswith("_ref")
    )
)

_NUMERIC_REJECT_REASON = f"CASE WHEN regexp_full_match(cell, '{NUMBER_PATTERN}') THEN 'overflow' ELSE 'malformed' END"
CAST_REJECTS_SQL = union(
    *(
        f"""SELECT '{column}' AS column_name, cell AS bad_value, {reason} AS reason,
                   count(*) AS cell_count, min(exported_at) AS first_exported_at
            FROM (SELECT {clean_cell(column)} AS cell, exported_at FROM usage_report)
            WHERE cell <> '' AND {reject_condition} GROUP BY cell"""
        for column, reject_condition, reason in (
            (
                "quantity",
                f"{build_decimal_cast('cell', 38)} IS NULL",
                _NUMERIC_REJECT_REASON,
            ),
            (
                "price_per_unit",
                f"{build_decimal_cast('cell', 25)} IS NULL",
                _NUMERIC_REJECT_REASON,
            ),
            (
                "cost",
                f"{build_decimal_cast('cell', 25)} IS NULL",
                _NUMERIC_REJECT_REASON,
            ),
            ("usage_timestamp", f"{as_date('cell')} IS NULL", "'malformed'"),
            ("billing_date", f"{as_date('cell')} IS NULL", "'malformed'"),
            ("id_matches_reference", "cell NOT IN ('true', 'false')", "'malformed'"),
        )
    )
)


def _build_object_test_queries(model: str, unique_key: str) -> list[str]:
    violations_by_check = {
        "not_null": f"{model} WHERE s3object_hk IS NULL",
        "unique": f"(SELECT 1 FROM {model} GROUP BY {unique_key} HAVING count(*) > 1)",
        "relationship": f"{model} WHERE s3object_hk NOT IN (SELECT s3object_hk FROM hub_object)",
    }
    return [
        f"""SELECT '{model}' AS model, '{name}' AS check_name,
                   (SELECT count(*) FROM {model}) AS checked_rows, count(*) AS failures,
                   count(*) = 0 AS passed FROM {violations_sql}"""
        for name, violations_sql in violations_by_check.items()
        if (model, name) != ("hub_object", "relationship")
    ]


OBJECT_VAULT_TESTS_SQL = f"""
WITH hub_object AS ({hubs_sql.OBJECT_HUB_SQL}),
     sat_object_history AS ({satellites_sql.OBJECT_HISTORY_SQL}),
     sat_object_legacy AS ({satellites_sql.LEGACY_OBJECTS_SQL}),
     object_by_run AS ({business_sql.OBJECT_RUNS_SQL}),
     object_by_library AS ({business_sql.OBJECT_LIBRARIES_SQL})
""" + union(
    *_build_object_test_queries("hub_object", "s3object_hk"),
    *_build_object_test_queries("sat_object_history", "s3object_hk, hash_diff"),
    *_build_object_test_queries("sat_object_legacy", "s3object_hk, load_datetime"),
    *_build_object_test_queries("object_by_run", "s3object_hk, hash_diff"),
    *_build_object_test_queries("object_by_library", "s3object_hk, hash_diff"),
)
