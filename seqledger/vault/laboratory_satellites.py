"""Satellites for libraries, projects, owners and subjects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.functions.cells import clean, clean_columns
from seqledger.functions.sql import descending_int_key, nulls_last_sort_keys
from seqledger.functions.times import descending_timestamp_key
from seqledger.operators.picking import get_max_row_per_key, get_min_row_per_key
from seqledger.sources import feeds
from seqledger.storage.schema import Schema
from seqledger.vault import hubs, origins
from seqledger.vault.hubs import HUB_LIBRARY, Hub
from seqledger.vault.origins import REGISTER, Origin
from seqledger.vault.satellite import CHANGE_SEQ, Satellite, prefer_empty_text

# Library attributes provided by the register, the run sheet and the tracking sheet.
REGISTER_ATTRIBUTES = ("workflow", "phenotype", "library_type", "assay", "quality")
RUN_SHEET_ATTRIBUTES = (*REGISTER_ATTRIBUTES, "sample_source")
TRACKING_ATTRIBUTES = (*RUN_SHEET_ATTRIBUTES, "truseq_index")

_CDC_COLUMNS = "op, cdc_timestamp timestamp_ntz"
_CHANGE_SEQ_DESC = descending_int_key("change_seq")


def _get_latest_register_rows(libraries: DataFrame) -> DataFrame:
    """Return the latest change per library, breaking ties by phenotype, then highest ``change_seq``."""
    cleaned_exprs = clean_columns("library_id", "record_id", *REGISTER_ATTRIBUTES)
    return get_min_row_per_key(
        libraries.selectExpr(*cleaned_exprs, "op", *feeds.CHANGE_ORDER),
        ["library_id"],
        [
            descending_timestamp_key("cdc_timestamp"),
            *nulls_last_sort_keys("phenotype"),
            _CHANGE_SEQ_DESC,
        ],
    )


def _get_latest_tracking_rows(rows: DataFrame) -> DataFrame:
    """Return the latest row per library, breaking ties by phenotype, then the other attributes."""
    tiebreak_columns = dict.fromkeys(("phenotype", *TRACKING_ATTRIBUTES))
    return get_min_row_per_key(
        rows.selectExpr("library_id", "load_datetime", *TRACKING_ATTRIBUTES),
        ["library_id"],
        [
            descending_timestamp_key("load_datetime"),
            *nulls_last_sort_keys(*tiebreak_columns),
        ],
    )


def _build_run_sheet_satellite(name: str, sheet: Origin) -> Satellite:
    """Build a satellite of daily library attributes, using the row with the day's highest run ID."""

    def deduplicate_by_day(rows: DataFrame) -> DataFrame:
        key = ("library_id", "lims_timestamp")
        order_by = ("illumina_id", *RUN_SHEET_ATTRIBUTES)
        return get_max_row_per_key(
            rows.selectExpr(*key, *order_by), key, nulls_last_sort_keys(*order_by)
        )

    payload = Schema("lims_timestamp date", *RUN_SHEET_ATTRIBUTES)
    return Satellite(name, HUB_LIBRARY, sheet.then(deduplicate_by_day), payload)


def _build_register_satellite(
    hub: Hub, business_id: feeds.FeedId, *attributes: str
) -> Satellite:
    """Build a satellite of distinct register changes, assigning each to exactly one hub key."""

    def deduplicate_changes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return get_min_row_per_key(rows, key, [hub.hash_key, _CHANGE_SEQ_DESC])

    string_columns = ("record_id", *attributes)
    return Satellite(
        f"sat_{hub.entity}_changes",
        hub,
        REGISTER.ids(business_id).with_values(
            **{name: clean(name) for name in string_columns}
        ),
        Schema(*string_columns, _CDC_COLUMNS),
        fold=deduplicate_changes,
        carried=CHANGE_SEQ,
        key=("hash_diff",),
    )


# Each source has its own library satellite, so conflicts between sources stay visible.
SAT_LIBRARY_CHANGES = Satellite(
    "sat_library_changes",
    HUB_LIBRARY,
    REGISTER.rows("library").then(_get_latest_register_rows),
    Schema("record_id", *REGISTER_ATTRIBUTES, _CDC_COLUMNS),
)
SAT_LIBRARY_TRACKING = Satellite(
    "sat_library_tracking",
    HUB_LIBRARY,
    origins.TRACKING_CHANGES.then(_get_latest_tracking_rows),
    Schema(*TRACKING_ATTRIBUTES),
    carried=Schema("library_id"),
)
SAT_LIBRARY_LIMS = _build_run_sheet_satellite("sat_library_lims", origins.RUN_SHEET)
SAT_LIBRARY_PORTAL_LIMS = _build_run_sheet_satellite(
    "sat_library_portal_lims", origins.PORTAL_RUN_SHEET
)
SAT_LIBRARY_PORTAL_LAB = Satellite(
    "sat_library_portal_lab",
    HUB_LIBRARY,
    origins.PORTAL_LAB_SHEET,
    Schema(*TRACKING_ATTRIBUTES),
    fold=prefer_empty_text,
)

REGISTER_SATELLITES = (
    _build_register_satellite(
        hubs.HUB_PROJECT, feeds.PROJECT, "display_name", "description"
    ),
    _build_register_satellite(
        hubs.HUB_OWNER, feeds.OWNER, "display_name", "description", "email"
    ),
    _build_register_satellite(
        hubs.HUB_INTERNAL_SUBJECT, feeds.INTERNAL_SUBJECT, "individual_source"
    ),
    _build_register_satellite(hubs.HUB_EXTERNAL_SUBJECT, feeds.EXTERNAL_SUBJECT),
)
LABORATORY_SATELLITES = (
    SAT_LIBRARY_CHANGES,
    SAT_LIBRARY_TRACKING,
    SAT_LIBRARY_LIMS,
    SAT_LIBRARY_PORTAL_LIMS,
    SAT_LIBRARY_PORTAL_LAB,
    *REGISTER_SATELLITES,
)
