"""DuckDB SQL reference queries for the link jobs."""

from seqledger.jobs.trial_sql import (
    FIRST_LOAD_TS,
    LATEST_CHANGE_ORDER,
    hash_values,
    qualify_first_row,
    assign_load_ts,
    records,
    clean_cell,
    union,
)


def build_pairs_sql(*candidate_queries: str) -> str:
    """Build a subquery of distinct ID pairs with their first load timestamp and record source.

    Each candidate query must select two IDs, a timestamp, a source priority and a source name.
    """
    return f"""(
    SELECT own, partner, min(loaded) AS load_datetime,
           first(source ORDER BY loaded, trust) AS record_source
    FROM (SELECT *, {assign_load_ts("seen")} AS loaded
          FROM ({union(*candidate_queries)}) t(own, partner, seen, trust, source))
    WHERE own <> '' AND partner <> '' GROUP BY own, partner)"""


def _build_link_sql(key_columns: str, pairs_query: str) -> str:
    link_key, partner_key, owner_key = key_columns.split()
    return f"""
    SELECT {hash_values("sha256(partner)", "sha256(own)")} AS {link_key},
           sha256(partner) AS {partner_key}, sha256(own) AS {owner_key}, load_datetime, record_source
    FROM {pairs_query}"""


def _build_link_union_sql(key_columns: str, **queries_by_link: str) -> str:
    return union(
        *(
            f"SELECT '{name}' AS link, * FROM ({_build_link_sql(key_columns, pairs_query)})"
            for name, pairs_query in queries_by_link.items()
        )
    )


def _build_sheet_candidate_queries(left_column: str, right_column: str) -> list[str]:
    id_exprs = f"{clean_cell(left_column)}, {clean_cell(right_column)}"
    return [
        f"SELECT {id_exprs}, exported_at, 1, 'tracking_sheet' FROM tracking_sheet",
        f"SELECT {id_exprs}, {FIRST_LOAD_TS}, 2, 'lims_sheet' FROM lims_sheet",
    ]


def _build_reference_candidates_sql(target_table: str, column: str) -> str:
    return f"""
    SELECT {clean_cell("l.library_id")}, {clean_cell(f"t.{column}")}, l.cdc_timestamp, 3, 'metadata_changes'
    FROM {records("metadata", "library")} l
    JOIN {records("metadata", target_table)} t ON t.record_id = l.{target_table}_ref"""


def _build_junction_candidates_sql(
    junction_table: str, left_table: str, right_table: str
) -> str:
    return f"""
    SELECT {clean_cell(f"a.{left_table}_id")}, {clean_cell(f"b.{right_table}_id")}, j.cdc_timestamp, 3, 'metadata_changes'
    FROM {records("metadata", junction_table)} j
    JOIN {records("metadata", left_table)} a ON a.record_id = j.{left_table}_ref
    JOIN {records("metadata", right_table)} b ON b.record_id = j.{right_table}_ref"""


ASSOCIATIONS_SUBQUERY = f"""(
    SELECT {clean_cell("l.library_id")} AS library_id, r.portal_run_id, a.cdc_timestamp
    FROM {records("workflow", "association")} a
    JOIN {records("workflow", "run")} r ON r.record_id = a.run_ref
    JOIN {records("workflow", "library")} l ON l.record_id = a.library_ref)"""
LIBRARY_WORKFLOW_RUN_PAIRS = build_pairs_sql(
    f"""SELECT {clean_cell("l.library_id")}, w.portal_run_id, {FIRST_LOAD_TS}, 1, 'legacy_workflow_links'
        FROM legacy_workflow_links k JOIN legacy_workflows w ON w.id = k.workflow_id
        JOIN legacy_library_runs l ON l.id = k.libraryrun_id""",
    f"SELECT *, 2, 'workflow_changes' FROM {ASSOCIATIONS_SUBQUERY}",
)
LIBRARY_SEQUENCING_RUN_PAIRS = build_pairs_sql(
    _build_sheet_candidate_queries("library_id", "illumina_id")[1],
    f"""SELECT {clean_cell("library_id")}, instrument_run_id, {FIRST_LOAD_TS}, 3, 'legacy_library_runs'
        FROM legacy_library_runs""",
    f"""SELECT {clean_cell("a.library_id")}, s.instrument_run_id, a.cdc_timestamp, 4, 'sequencing_changes'
        FROM {records("sequencing", "association")} a
        JOIN {records("sequencing", "sequence")} s ON s.record_id = a.sequence_ref""",
)
SUBJECT_PAIRS = build_pairs_sql(
    *_build_sheet_candidate_queries("subject_id", "external_subject_id"),
    _build_junction_candidates_sql("subject_individual", "individual", "subject"),
)

LIBRARY_SAMPLE_LINK_SQL = _build_link_sql(
    "library_sample_hk sample_hk library_hk",
    build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "sample_id"),
        _build_reference_candidates_sql("sample", "sample_id"),
    ),
)
LIBRARY_PROJECT_LINK_SQL = _build_link_sql(
    "library_project_hk project_hk library_hk",
    build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "project_name"),
        _build_junction_candidates_sql("library_project", "library", "project"),
    ),
)
PROJECT_OWNER_LINK_SQL = _build_link_sql(
    "project_owner_hk owner_hk project_hk",
    build_pairs_sql(
        *_build_sheet_candidate_queries("project_name", "project_owner"),
        _build_junction_candidates_sql("project_contact", "project", "contact"),
    ),
)
LIBRARY_SEQUENCING_RUN_LINK_SQL = _build_link_sql(
    "library_sequencing_run_hk sequencing_run_hk library_hk",
    LIBRARY_SEQUENCING_RUN_PAIRS,
)
LIBRARY_WORKFLOW_RUN_LINK_SQL = _build_link_sql(
    "library_workflow_run_hk workflow_run_hk library_hk", LIBRARY_WORKFLOW_RUN_PAIRS
)
EXTERNAL_ID_LINKS_SQL = _build_link_union_sql(
    "link_hk partner_hk library_hk",
    external_sample=build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "external_sample_id"),
        _build_reference_candidates_sql("sample", "external_sample_id"),
    ),
    external_subject=build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "external_subject_id"),
        _build_reference_candidates_sql("subject", "subject_id"),
    ),
)
SHEET_LINKS_SQL = _build_link_union_sql(
    "link_hk partner_hk library_hk",
    experiment=build_pairs_sql(
        _build_sheet_candidate_queries("library_id", "experiment_id")[0]
    ),
    internal_subject=build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "subject_id")
    ),
    owner=build_pairs_sql(
        *_build_sheet_candidate_queries("library_id", "project_owner")
    ),
)
INTERNAL_TO_EXTERNAL_LINKS_SQL = _build_link_union_sql(
    "link_hk external_hk internal_hk",
    sample=build_pairs_sql(
        *_build_sheet_candidate_queries("sample_id", "external_sample_id"),
        f"""SELECT {clean_cell("sample_id")}, {clean_cell("external_sample_id")}, cdc_timestamp, 3,
                   'metadata_changes' FROM {records("metadata", "sample")}""",
    ),
    subject=SUBJECT_PAIRS,
)


def _build_deleted_pairs_sql(
    link_name: str,
    feed: str,
    junction_table: str,
    left_expr: str,
    right_expr: str,
    *target_tables: str,
) -> str:
    """Build a query for ID pairs whose junction records have all been deleted.

    ``left_expr`` and ``right_expr`` reference columns of the junction table (aliased as ``j``)
    or of a target table (aliased by its own name).
    """
    joins = " ".join(
        f"JOIN {records(feed, table)} {table} ON {table}.record_id = j.{table}_ref"
        for table in target_tables
    )
    return f"""
    SELECT '{link_name}' AS link, {clean_cell(left_expr)} AS left_id, {right_expr} AS right_id,
           min(j.cdc_timestamp) AS first_asserted, max(fate.cdc_timestamp) AS withdrawn_at
    FROM {records(feed, junction_table)} j {joins}
    JOIN (FROM {records(feed, junction_table)} {qualify_first_row("record_id", LATEST_CHANGE_ORDER)}) fate
      ON fate.record_id = j.record_id
    WHERE left_id <> '' AND right_id <> '' GROUP BY ALL HAVING bool_and(fate.op = 'D')"""


def _build_deleted_registry_pairs_sql(
    link_name: str, junction_table: str, left_table: str, right_table: str
) -> str:
    id_exprs = f"{left_table}.{left_table}_id", clean_cell(
        f"{right_table}.{right_table}_id"
    )
    return _build_deleted_pairs_sql(
        link_name, "metadata", junction_table, *id_exprs, left_table, right_table
    )


DELETED_PAIRS_SQL = union(
    _build_deleted_registry_pairs_sql(
        "library_project", "library_project", "library", "project"
    ),
    _build_deleted_registry_pairs_sql(
        "project_owner", "project_contact", "project", "contact"
    ),
    _build_deleted_registry_pairs_sql(
        "subject", "subject_individual", "individual", "subject"
    ),
    _build_deleted_pairs_sql(
        "library_sequencing_run",
        "sequencing",
        "association",
        "j.library_id",
        "sequence.instrument_run_id",
        "sequence",
    ),
    _build_deleted_pairs_sql(
        "library_workflow_run",
        "workflow",
        "association",
        "library.library_id",
        "run.portal_run_id",
        "library",
        "run",
    ),
)
