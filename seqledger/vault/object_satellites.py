"""Satellites for stored objects. They include the address, so readers can skip the hub join."""

from pyspark.sql import DataFrame

from seqledger.functions.cells import lenient_boolean
from seqledger.sources import schemas
from seqledger.sources.objects import (
    ADDRESS_COLUMNS,
    HAS_ADDRESS,
    IS_UPLOAD_TEST,
    VERSION_KEY,
    get_latest_changes,
)
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.origins import FILE_FEED, build_legacy_origin
from seqledger.vault.satellite import Satellite

_FLAG_COLUMNS = Schema(
    "is_delete_marker boolean, is_current_state boolean, is_accessible boolean"
)
_CHANGE_PAYLOAD = (
    Schema("s3_object_id")
    + schemas.OBJECT_EVENT
    + _FLAG_COLUMNS
    + schemas.CDC_COLUMNS.only("op, cdc_timestamp")
)


def _get_latest_per_version(changes: DataFrame) -> DataFrame:
    tracked_df = changes.where(f"{HAS_ADDRESS} AND NOT {IS_UPLOAD_TEST}")
    value_columns = (name for name in _CHANGE_PAYLOAD.names if name not in VERSION_KEY)
    return get_latest_changes(tracked_df, VERSION_KEY, *value_columns)


# The latest change per object version in each load.
SAT_OBJECT_HISTORY = Satellite(
    "sat_object_history",
    HUB_OBJECT,
    FILE_FEED.then(_get_latest_per_version),
    _CHANGE_PAYLOAD,
    carried=Schema(*ADDRESS_COLUMNS),
    stored_as={name: lenient_boolean(name) for name in _FLAG_COLUMNS.names},
    new_records_only=True,
)

# The legacy file index, not deduplicated. Its checks flag duplicate objects and empty addresses.
SAT_OBJECT_LEGACY = Satellite(
    "sat_object_legacy",
    HUB_OBJECT,
    build_legacy_origin("legacy_objects"),
    schemas.LEGACY_OBJECTS.only("id, size_bytes, e_tag, last_modified_date"),
    carried=Schema(*ADDRESS_COLUMNS),
    admits="bucket IS NOT NULL AND object_key IS NOT NULL",
    once_per_load=True,
)

OBJECT_SATELLITES = (SAT_OBJECT_HISTORY, SAT_OBJECT_LEGACY)
