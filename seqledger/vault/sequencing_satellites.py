"""Satellites for sequencing runs and the library-to-sequencing-run link."""

from datetime import datetime, time

from pyspark.sql import DataFrame

from seqledger.functions.sql import literal
from seqledger.operators.picking import get_max_row_per_key
from seqledger.plans.load import Inputs
from seqledger.sources import schemas
from seqledger.sources.feeds import (
    CHANGE_ORDER,
    SEQUENCED_LIBRARY,
    SEQUENCING_RUN,
    filter_source_table,
)
from seqledger.storage.schema import Schema
from seqledger.vault import origins, references
from seqledger.vault.hubs import HUB_SEQUENCING_RUN, Hub
from seqledger.vault.join_index import Reference
from seqledger.vault.links import LINK_LIBRARY_SEQUENCING_RUN, Link
from seqledger.vault.origins import SEQUENCING, Origin
from seqledger.vault.satellite import (
    CHANGE_SEQ,
    Satellite,
    last_change,
    prefer_empty_text,
)

# Maximum stored length, in characters, of each run sheet note about a library in a run.
RUN_NOTE_WIDTHS = {
    "override_cycles": 64,
    "secondary_analysis": 64,
    "number_fastqs": 8,
    "fastq": 255,
    "results": 255,
    "notes": 512,
    "trello": 255,
}

_SNAPSHOT_SCHEMA = Schema(
    """record_id, run_volume_name, run_folder_path, run_data_uri, status, start_time timestamp_ntz,
    end_time timestamp_ntz, reagent_barcode, flowcell_barcode, sample_sheet_name, basespace_run_id,
    sequence_run_name, v1pre3_id, ica_project_id, api_url, experiment_name, op,
    cdc_timestamp timestamp_ntz"""
)


class DailySatellite(Satellite):
    """A satellite that treats each day as one load, even when a run backfills several days."""

    def has_news(self, inputs: Inputs) -> bool:
        """Always return True, since a day can become complete without any new records arriving."""
        return True

    def stamp(self, inputs: Inputs) -> str:
        return "CAST(CAST(cdc_timestamp AS date) + 1 AS timestamp_ntz) AS load_datetime"


def _get_last_change_per_complete_day(inputs: Inputs) -> DataFrame:
    """Return the latest change per sequencing run and complete day.

    Stored days are never updated, so an incomplete day is deferred to a later load.
    """
    sequences_df = filter_source_table(inputs.whole(SEQUENCING.name), "sequence")
    if inputs.start is not None:
        sequences_df = sequences_df.where(
            f"cdc_timestamp >= {_start_of_day_sql(inputs.start)}"
        )
    if not inputs.load.open_ended:
        sequences_df = sequences_df.where(
            f"cdc_timestamp < {_start_of_day_sql(inputs.load.run_time)}"
        )
    snapshots_df = sequences_df.withColumnRenamed(
        "sequence_run_id", "basespace_run_id"
    ).selectExpr(
        SEQUENCING_RUN.column,
        "CAST(cdc_timestamp AS date) AS day",
        "change_seq",
        *_SNAPSHOT_SCHEMA.names,
    )
    return get_max_row_per_key(snapshots_df, ["sequencing_run_id", "day"], CHANGE_ORDER)


def _start_of_day_sql(timestamp: datetime) -> str:
    return literal(datetime.combine(timestamp, time.min))


def _build_history_satellite(
    name: str, parent: Hub | Link, reference: Reference, payload: str
) -> Satellite:
    """Build a satellite of every distinct change to a table that references a sequencing run."""
    origin = references.SEQUENCING_INDEX.origin(reference)
    return Satellite(
        name,
        parent,
        origin.with_values(library_id=SEQUENCED_LIBRARY.value),
        schemas.SEQUENCING_CHANGES.only(f"record_id, {payload}, op, cdc_timestamp"),
        fold=last_change,
        carried=CHANGE_SEQ,
    )


def _build_run_notes_satellite(name: str, sheet_origin: Origin) -> Satellite:
    """Build a satellite of distinct run sheet notes per library and run, hashed before truncation."""
    return Satellite(
        name,
        LINK_LIBRARY_SEQUENCING_RUN,
        sheet_origin,
        Schema("lims_timestamp date, run_number int", *RUN_NOTE_WIDTHS),
        fold=prefer_empty_text,
        stored_as={
            column: f"left({column}, {width})"
            for column, width in RUN_NOTE_WIDTHS.items()
        },
    )


def _build_portal_snapshot_satellite(name: str, origin: Origin) -> Satellite:
    """Build a satellite of the distinct rows in a legacy portal sequencing table."""
    payload = schemas.SOURCE_SCHEMAS[origin.source].without("instrument_run_id")
    return Satellite(name, HUB_SEQUENCING_RUN, origin, payload, fold=prefer_empty_text)


SAT_SEQUENCING_RUN_DAILY = DailySatellite(
    "sat_sequencing_run_daily",
    HUB_SEQUENCING_RUN,
    Origin(SEQUENCING.name, _get_last_change_per_complete_day),
    _SNAPSHOT_SCHEMA,
    carried=Schema("sequencing_run_id"),
    key=("sequencing_run_hk", "load_datetime"),
)
SAT_SEQUENCING_RUN_STATE = _build_history_satellite(
    "sat_sequencing_run_state",
    HUB_SEQUENCING_RUN,
    references.SEQUENCING_STATE,
    "status, state_timestamp, comment_text, sequence_ref",
)
SAT_SEQUENCING_RUN_COMMENT = _build_history_satellite(
    "sat_sequencing_run_comment",
    HUB_SEQUENCING_RUN,
    references.SEQUENCING_COMMENT,
    "comment_text, sequence_ref, created_at, created_by, updated_at, is_deleted, target_type",
)
SAT_LIBRARY_RUN_ASSOCIATION = _build_history_satellite(
    "sat_library_run_association",
    LINK_LIBRARY_SEQUENCING_RUN,
    references.SEQUENCED_LIBRARY,
    "association_date, status, sequence_ref",
)
SAT_LIBRARY_RUN_LIMS = _build_run_notes_satellite(
    "sat_library_run_lims", origins.RUN_SHEET
)
SAT_LIBRARY_RUN_PORTAL_LIMS = _build_run_notes_satellite(
    "sat_library_run_portal_lims", origins.PORTAL_RUN_SHEET
)
SAT_SEQUENCING_RUN_PORTAL = _build_portal_snapshot_satellite(
    "sat_sequencing_run_portal", origins.PORTAL_SEQUENCES
)
SAT_SEQUENCING_RUN_PORTAL_EVENTS = _build_portal_snapshot_satellite(
    "sat_sequencing_run_portal_events", origins.PORTAL_SEQUENCE_EVENTS
)

SEQUENCING_SATELLITES = (
    SAT_SEQUENCING_RUN_DAILY,
    SAT_SEQUENCING_RUN_STATE,
    SAT_SEQUENCING_RUN_COMMENT,
    SAT_LIBRARY_RUN_ASSOCIATION,
    SAT_LIBRARY_RUN_LIMS,
    SAT_LIBRARY_RUN_PORTAL_LIMS,
    SAT_SEQUENCING_RUN_PORTAL,
    SAT_SEQUENCING_RUN_PORTAL_EVENTS,
)
