"""File feed semantics: record validity, change ordering and live object versions."""

from pyspark.sql import DataFrame

from seqledger.functions.cells import filled, lenient_boolean
from seqledger.functions.sql import nulls_last_sort_keys, struct
from seqledger.operators.picking import aggregate

ADDRESS_COLUMNS = ("bucket", "object_key")
VERSION_KEY = (*ADDRESS_COLUMNS, "version_id")

HAS_ADDRESS = filled(*ADDRESS_COLUMNS)
HAS_VERSION = f"{HAS_ADDRESS} AND version_id IS NOT NULL"

# Suffixes of files the platform writes to test its access. In LIKE, _ matches any character.
UPLOAD_TEST_SUFFIXES = (".iap_upload_test.tmp", ".iap_xaccount_test.tmp")
IS_UPLOAD_TEST = "(endswith(object_key, '.tmp') AND ({}))".format(
    " OR ".join(f"object_key LIKE '%{suffix}'" for suffix in UPLOAD_TEST_SUFFIXES)
)

EVENT_TYPES = ("Created", "Deleted")
IS_DELETION = "event_type <=> 'Deleted'"
IS_LIVE = (
    f"({lenient_boolean('is_current_state')} <=> true"
    f" AND NOT {IS_DELETION} AND NOT {IS_UPLOAD_TEST})"
)


def change_order_sql(prefix: str = "") -> str:
    """Build a SQL sort key that orders changes chronologically; ``prefix`` qualifies the columns.

    For simultaneous changes, deletes take precedence over updates, and updates over inserts.
    """
    op_priority = (
        f"CASE {prefix}op WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END"
    )
    event_order = nulls_last_sort_keys(f"{prefix}event_time", f"{prefix}sequencer")
    return struct(
        (f"{prefix}cdc_timestamp", *event_order, op_priority, f"{prefix}change_seq")
    )


def latest_state_sql(*exprs: str, among: str = "true") -> str:
    """Build a SQL aggregate for a struct of ``exprs`` from the latest change matching ``among``."""
    return f"(max(struct({change_order_sql()}, {struct(exprs)} AS state)) FILTER (WHERE {among})).state"


def aggregate_by_object(
    changes: DataFrame, key: tuple[str, ...], *agg_exprs: str
) -> DataFrame:
    """Aggregate by ``key``, prepending a hash to speed up sorting keys with common prefixes."""
    grouping = (f"xxhash64({', '.join(key)}) AS key_hash", *key)
    return aggregate(changes, grouping, *agg_exprs).drop("key_hash")


def get_latest_changes(
    changes: DataFrame, key: tuple[str, ...], *exprs: str
) -> DataFrame:
    """Select ``exprs`` from the latest change per key, partially aggregating before the shuffle."""
    latest = aggregate_by_object(changes, key, f"{latest_state_sql(*exprs)} AS latest")
    return latest.selectExpr(*key, "latest.*")


def live_versions(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of object versions that are live as of their latest change."""
    latest = get_latest_changes(
        changes.where(HAS_VERSION), VERSION_KEY, *columns, f"{IS_LIVE} AS is_live"
    )
    return latest.where("is_live").drop("is_live")


def select_addresses(objects: DataFrame) -> DataFrame:
    """Select non-empty addresses from feed records or index rows, without deduplicating."""
    return objects.where(HAS_ADDRESS).selectExpr(*ADDRESS_COLUMNS)
