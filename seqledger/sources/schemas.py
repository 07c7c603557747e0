"""Schemas of all source tables. Timestamps have no time zone and are interpreted as UTC."""

from seqledger.storage.schema import Schema

# CDC feeds. Each record holds the full source row; records with equal change_seq are duplicates.
CDC_COLUMNS = Schema("change_seq bigint, op, cdc_timestamp timestamp_ntz")
LANDING_PARTITION_COLUMNS = Schema("partition_0, partition_1, partition_2")
OBJECT_EVENT = Schema(
    """event_type, version_id, event_time timestamp_ntz, size_bytes bigint, sha256,
    last_modified_date timestamp_ntz, e_tag, storage_class, sequencer, is_delete_marker,
    number_duplicate_events bigint, attributes, deleted_date timestamp_ntz, deleted_sequencer,
    number_reordered bigint, ingest_id, is_current_state, reason, archive_status, is_accessible"""
)
OBJECT_CHANGES = (
    CDC_COLUMNS
    + Schema("s3_object_id, bucket, object_key")
    + OBJECT_EVENT
    + LANDING_PARTITION_COLUMNS
)
METADATA_CHANGES = CDC_COLUMNS + Schema(
    """source_table, record_id, library_id, workflow, phenotype, library_type, assay, quality,
    sample_id, external_sample_id, subject_id, individual_id, individual_source, project_id,
    contact_id, display_name, description, email, library_ref, sample_ref, subject_ref,
    individual_ref, project_ref, contact_ref"""
)
SEQUENCING_CHANGES = CDC_COLUMNS + Schema(
    """source_table, record_id, instrument_run_id, run_volume_name, run_folder_path, run_data_uri,
    status, start_time timestamp_ntz, end_time timestamp_ntz, reagent_barcode, flowcell_barcode,
    sample_sheet_name, sequence_run_id, sequence_run_name, v1pre3_id, ica_project_id, api_url,
    experiment_name, sequence_ref, state_timestamp timestamp_ntz, comment_text,
    created_at timestamp_ntz, created_by, updated_at timestamp_ntz, is_deleted, target_type,
    library_id, association_date timestamp_ntz"""
)
WORKFLOW_CHANGES = CDC_COLUMNS + Schema(
    """source_table, record_id, workflow_name, workflow_version, execution_engine,
    engine_definition_id, validation_state, code_version, portal_run_id, execution_id,
    workflow_run_name, analysis_run_id, status, state_timestamp timestamp_ntz, payload_id,
    comment_text, created_at timestamp_ntz, created_by, updated_at timestamp_ntz, is_deleted,
    severity, library_id, definition_ref, run_ref, library_ref"""
)

# When each service feed's records first landed in the warehouse.
LANDINGS = Schema("change_seq bigint, landed_at timestamp_ntz")
LANDING_LOGS = {
    "metadata_changes": "metadata_landings",
    "sequencing_changes": "sequencing_landings",
    "workflow_changes": "workflow_landings",
}
FEEDS = ("object_changes", *LANDING_LOGS)

# Spreadsheets. All cells are strings.
EXPORT_COLUMNS = Schema("exported_at timestamp_ntz")
TRACKING_COLUMNS = Schema(
    """assay, comments, coverage, experiment_id, external_sample_id, external_subject_id,
    library_id, override_cycles, phenotype, project_name, project_owner, qpcr_id, quality,
    run_number, sample_id, sample_name, samplesheet_sample_id, sample_source, subject_id,
    truseq_index, library_type, workflow, r_rna, study, sheet_name"""
)
LIMS_COLUMNS = Schema(
    """illumina_id, run_number, lims_timestamp, subject_id, sample_id, library_id,
    external_subject_id, external_sample_id, external_library_id, sample_name, project_owner,
    project_name, project_custodian, library_type, assay, override_cycles, phenotype,
    sample_source, quality, topup, secondary_analysis, workflow, tags, fastq, number_fastqs,
    results, trello, notes, todo, sheet_name"""
)
USAGE_COLUMNS = Schema(
    """usage_id, uc_name, billable_account_id, account_name, account_type, usage_context,
    usage_context_type, user_name, product, usage_type_description, quantity, usage_unit,
    price_per_unit, cost, cost_unit, category, usage_timestamp, cloud_region, metadata,
    billing_date, ica_execution_id, license, definition_uuid, status, usage_domain, usage_type,
    workflow_name, workflow_version, portal_run_id, ref_format, reference_raw, ref_uuid,
    id_matches_reference"""
)
RUN_ALIASES = Schema("base_portal_run_id, alias_portal_run_id, comment_text")

# Static snapshots of the legacy portal's tables.
LEGACY_OBJECTS = Schema(
    "id bigint, bucket, object_key, size_bytes bigint, e_tag, last_modified_date timestamp_ntz"
)
LEGACY_WORKFLOWS = Schema(
    """id bigint, portal_run_id, wfr_name, type_name, wfr_id, wfl_id, wfv_id, workflow_version,
    start_datetime timestamp_ntz, end_datetime timestamp_ntz, end_status, notified smallint,
    sequence_run_id bigint, batch_run_id bigint"""
)
LEGACY_LIBRARY_RUNS = Schema("id bigint, library_id, instrument_run_id")
LEGACY_WORKFLOW_LINKS = Schema("id bigint, workflow_id bigint, libraryrun_id bigint")

# The portal's copies of the two sheets, and its sequencing tables. Not every site retained them.
LEGACY_LAB_METADATA = Schema(
    """library_id, sample_id, external_sample_id, subject_id, external_subject_id, experiment_id,
    project_name, project_owner, workflow, phenotype, library_type, assay, quality, sample_source,
    truseq_index"""
)
LEGACY_LIMS_ROWS = Schema(
    """illumina_id, run_number int, lims_timestamp date, library_id, sample_id, external_sample_id,
    subject_id, external_subject_id, project_name, project_owner, workflow, phenotype,
    library_type, assay, quality, sample_source, override_cycles, secondary_analysis,
    number_fastqs, fastq, results, notes, trello"""
)
LEGACY_SEQUENCES = Schema(
    """id bigint, instrument_run_id, run_id, sample_sheet_name, gds_folder_path, gds_volume_name,
    reagent_barcode, flowcell_barcode, status, start_time timestamp_ntz, end_time timestamp_ntz"""
)
LEGACY_SEQUENCE_EVENTS = Schema(
    """id bigint, instrument_run_id, run_id, date_modified timestamp_ntz, status, gds_folder_path,
    gds_volume_name, reagent_barcode, v1pre3_id, acl, flowcell_barcode, sample_sheet_name, api_url,
    name, msg_attr_action, msg_attr_action_type, msg_attr_action_date, msg_attr_produced_by"""
)

REQUIRED_SOURCES = {
    "object_changes": OBJECT_CHANGES,
    "metadata_changes": METADATA_CHANGES,
    "sequencing_changes": SEQUENCING_CHANGES,
    "workflow_changes": WORKFLOW_CHANGES,
    "tracking_sheet": EXPORT_COLUMNS + TRACKING_COLUMNS,
    "lims_sheet": LIMS_COLUMNS,
    "usage_report": EXPORT_COLUMNS + USAGE_COLUMNS,
    "run_aliases": RUN_ALIASES,
    "legacy_objects": LEGACY_OBJECTS,
    "legacy_workflows": LEGACY_WORKFLOWS,
    "legacy_library_runs": LEGACY_LIBRARY_RUNS,
    "legacy_workflow_links": LEGACY_WORKFLOW_LINKS,
}
OPTIONAL_SOURCES = {
    "legacy_lab_metadata": LEGACY_LAB_METADATA,
    "legacy_lims_rows": LEGACY_LIMS_ROWS,
    "legacy_sequences": LEGACY_SEQUENCES,
    "legacy_sequence_events": LEGACY_SEQUENCE_EVENTS,
    **dict.fromkeys(LANDING_LOGS.values(), LANDINGS),
}
SOURCE_SCHEMAS = REQUIRED_SOURCES | OPTIONAL_SOURCES
