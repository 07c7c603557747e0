"""Object storage state: validity periods per object version, and the currently live files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from seqledger.business.object_paths import build_object_satellite_checks
from seqledger.business.periods import PERIOD_SCHEMA
from seqledger.errors import WarehouseError
from seqledger.functions.hashing import hash_diff
from seqledger.functions.sql import to_flag, nulls_last_sort_keys
from seqledger.functions.times import period_end_columns
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.upserts import build_update_mapping
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import not_null, unique
from seqledger.sources import objects
from seqledger.sources.objects import ADDRESS_COLUMNS, IS_DELETION, VERSION_KEY
from seqledger.sources.schemas import OBJECT_CHANGES
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.object_satellites import SAT_OBJECT_HISTORY, SAT_OBJECT_LEGACY

_STATE_SCHEMA = (
    OBJECT_CHANGES.only(
        """s3_object_id, size_bytes, e_tag, sha256, last_modified_date, storage_class, attributes,
    ingest_id, reason, version_id"""
    )
    + Schema("version_active smallint")
)
_VALIDITY_SCHEMA = PERIOD_SCHEMA + Schema("is_deleted smallint")
IS_LIVE_PERIOD = "is_current = 1 AND version_active = 1 AND is_deleted = 0"
FILE_METADATA_SCHEMA = OBJECT_CHANGES.only(
    "size_bytes, storage_class, e_tag, last_modified_date"
)


def _add_validity_columns(
    states_df: DataFrame, version_key: tuple[str, ...], *tiebreakers: str
) -> DataFrame:
    """Add validity columns, ordering by event time and sequencer, then by ``tiebreakers``.

    This ordering keeps a late-arriving older event from becoming current. Each version has at most
    one state per load or day, which bounds the size of each window partition.
    """
    order_by = ", ".join(
        (*nulls_last_sort_keys("event_time", "sequencer"), *tiebreakers)
    )
    window = f"(PARTITION BY {', '.join(version_key)} ORDER BY {order_by})"
    return states_df.selectExpr(
        "*",
        f"row_number() OVER {window} AS position",
        "event_time AS effective_from",
        *period_end_columns(
            f"lead(1) OVER {window} IS NULL", f"lead(event_time) OVER {window}"
        ),
        f"{to_flag(IS_DELETION)} AS is_deleted",
    )


def _build_current_periods(inputs: Inputs) -> DataFrame:
    """Build periods for versions with new history, keeping the latest period of a repeated state."""
    if inputs.target is not None and SAT_OBJECT_HISTORY not in inputs.stored:
        raise WarehouseError(
            "stored object periods can only be revised from a stored history"
        )
    version_key = ("s3object_hk", "version_id")
    has_version = "version_id IS NOT NULL"
    affected = None
    if inputs.horizon:
        new_history_df = inputs.new_rows(SAT_OBJECT_HISTORY).where(has_version)
        affected = inputs.affected(
            SAT_OBJECT_HISTORY, new_history_df.select(*version_key)
        )
    history_df = inputs.read(SAT_OBJECT_HISTORY, among=affected).where(has_version)
    is_active = to_flag("is_current_state")
    states_df = history_df.selectExpr(
        "* EXCEPT (hash_diff)", f"{is_active} AS version_active"
    )
    periods_df = _add_validity_columns(
        states_df, version_key, "load_datetime", "cdc_timestamp"
    )
    hashed_df = periods_df.selectExpr(
        "*", f"{hash_diff(*_STATE_SCHEMA.names)} AS hash_diff"
    )
    last_position_expr = (
        f"max(position) OVER (PARTITION BY {', '.join(version_key)}, hash_diff)"
    )
    deduplicated_df = hashed_df.selectExpr(
        "*", f"position = {last_position_expr} AS is_kept"
    ).where("is_kept")
    return deduplicated_df.selectExpr(*_CURRENT_SPEC.schema.names)


def build_daily_periods(changes_df: DataFrame) -> DataFrame:
    """Backfill the periods that daily loads would have produced, using the full CDC feed."""
    versioned_df = changes_df.where(
        f"{objects.HAS_VERSION} AND NOT {objects.IS_UPLOAD_TEST}"
    )
    dated_df = versioned_df.selectExpr("*", "CAST(cdc_timestamp AS date) AS change_day")
    state_columns = (
        "size_bytes",
        "storage_class",
        "event_time",
        "sequencer",
        "event_type",
    )
    daily_df = objects.get_latest_changes(
        dated_df, (*VERSION_KEY, "change_day"), *state_columns
    )
    return _add_validity_columns(daily_df, VERSION_KEY, "change_day").selectExpr(
        *_DAILY_PERIODS_SPEC.schema.names
    )


def _get_covered_buckets(inputs: Inputs) -> DataFrame:
    """Return all buckets ever seen in the object CDC feed. The legacy index is stale for these."""
    buckets_df = objects.select_addresses(inputs.changes("object_changes")).select(
        "bucket"
    )
    if inputs.target is not None:
        buckets_df = buckets_df.unionByName(inputs.target.read())
    return buckets_df.distinct()


def get_live_files(
    inputs: Inputs, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return the CDC feed's live versions, plus legacy index rows for buckets not in the feed.

    The CDC side is just a filter on the stored periods, so it is not materialized. ``transform`` is
    applied to each side before the union, while joins on the hash key still avoid a shuffle.
    """
    key_columns = ("s3object_hk", *ADDRESS_COLUMNS)
    legacy_columns = FILE_METADATA_SCHEMA.without("storage_class").names
    live_df = inputs.read(SAT_OBJECT_CURRENT).where(IS_LIVE_PERIOD)
    live_df = transform(
        live_df.selectExpr(
            *key_columns, "true AS from_feed", *FILE_METADATA_SCHEMA.names
        )
    )
    legacy_df = inputs.read(SAT_OBJECT_LEGACY).where(objects.HAS_ADDRESS)
    legacy_df = transform(
        legacy_df.selectExpr(*key_columns, "false AS from_feed", *legacy_columns)
    )
    # Use a left join and null filter: Spark would push an anti-join below the transform's joins.
    covered_df = prepare_for_skew_join(inputs.read(COVERED_BUCKETS)).selectExpr(
        "bucket", "true AS is_covered"
    )
    fallback_df = legacy_df.join(covered_df, "bucket", "left").where(
        "is_covered IS NULL"
    )
    return live_df.unionByName(fallback_df.drop("is_covered"), allowMissingColumns=True)


_CURRENT_SPEC = TableSpec(
    "sat_object_current",
    Schema("s3object_hk")
    + LINEAGE_COLUMNS
    + Schema("hash_diff")
    + _STATE_SCHEMA
    + _VALIDITY_SCHEMA
    + Schema(*ADDRESS_COLUMNS),
    key=("s3object_hk", "hash_diff"),
    bucket_by=HUB_OBJECT.table.bucket_by,
    arrives_bucketed=True,
)
_UPDATE_ASSIGNMENTS = build_update_mapping(
    "load_datetime", *_STATE_SCHEMA.names, *_VALIDITY_SCHEMA.names
)
SAT_OBJECT_CURRENT = ComputedModel(
    _CURRENT_SPEC,
    _build_current_periods,
    upstream=(SAT_OBJECT_HISTORY,),
    write=partial(StoredTable.merge, update=_UPDATE_ASSIGNMENTS),
    tests=build_object_satellite_checks(_CURRENT_SPEC),
)

_DAILY_PERIODS_SPEC = TableSpec(
    "object_daily_periods",
    Schema(*VERSION_KEY, "change_day date, size_bytes bigint, storage_class")
    + _VALIDITY_SCHEMA,
)
OBJECT_DAILY_PERIODS = ComputedModel(
    _DAILY_PERIODS_SPEC,
    lambda inputs: build_daily_periods(inputs.unbounded.changes("object_changes")),
)

_COVERED_BUCKETS_SPEC = TableSpec("covered_buckets", Schema("bucket"))
COVERED_BUCKETS = ComputedModel(
    _COVERED_BUCKETS_SPEC,
    _get_covered_buckets,
    tests=(
        *not_null(_COVERED_BUCKETS_SPEC, "bucket"),
        unique(_COVERED_BUCKETS_SPEC, "bucket"),
    ),
    sources=("object_changes",),
)

# Upstream dependencies of ``get_live_files``.
LIVE_FILE_MODELS = (SAT_OBJECT_CURRENT, SAT_OBJECT_LEGACY, COVERED_BUCKETS)
