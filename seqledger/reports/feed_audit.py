"""Audit the CDC feeds for late-arriving, missing and duplicate data."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from seqledger.functions.sql import is_in
from seqledger.operators.joins import prepare_for_skew_join, union_all, filter_by_keys
from seqledger.operators.picking import aggregate
from seqledger.sources import objects
from seqledger.sources.landing import LANDING_DATE
from seqledger.sources.objects import ADDRESS_COLUMNS, HAS_ADDRESS, IS_LIVE, VERSION_KEY

_CONTENT_STRUCT = "struct(size_bytes, e_tag)"

# The source tables in each feed that other records reference.
REFERENCED_TABLES = {
    "metadata_changes": (
        "library",
        "sample",
        "subject",
        "individual",
        "project",
        "contact",
    ),
    "sequencing_changes": ("sequence",),
    "workflow_changes": ("definition", "run", "library"),
}


def count_late_changes(changes_df: DataFrame, lookback_days: int) -> DataFrame:
    """Count, per landing day, the late changes a nightly load skips and those a lookback recovers.

    Each day's load uses midnight at the start of that day as its horizon (high watermark).
    """
    landed_df = changes_df.selectExpr(
        "change_seq", "cdc_timestamp", f"{LANDING_DATE} AS landing_day"
    )
    is_skipped = "cdc_timestamp <= CAST(landing_day AS timestamp_ntz)"
    is_within_lookback = (
        f"cdc_timestamp > CAST(landing_day - {lookback_days} AS timestamp_ntz)"
    )
    return aggregate(
        landed_df.where("landing_day IS NOT NULL").distinct(),
        ["landing_day"],
        "count(*) AS landed",
        f"count_if({is_skipped}) AS skipped",
        f"count_if({is_skipped} AND {is_within_lookback}) AS saved_by_lookback",
        "max(datediff(landing_day, CAST(cdc_timestamp AS date))) AS max_delay_days",
    )


def count_early_references(read_feed: Callable[[str], DataFrame]) -> DataFrame:
    """Count, per relationship, the changes committed on an earlier day than the referenced record.

    A nightly load sees these as dangling references and defers each change until its target
    arrives. ``max_wait_days`` is the longest such delay before a change reached the vault.
    """
    reference_dfs, target_dfs = [], []
    for feed, tables in REFERENCED_TABLES.items():
        changes_df = read_feed(feed).selectExpr(
            f"'{feed}' AS feed", "date(cdc_timestamp) AS day", "*"
        )
        stack_args = ", ".join(f"'{table}', {table}_ref" for table in tables)
        unpivot_sql = f"stack({len(tables)}, {stack_args}) AS (target_table, ref)"
        reference_dfs.append(
            changes_df.selectExpr(
                "feed", "source_table", "change_seq", "day", unpivot_sql
            )
        )
        target_dfs.append(
            changes_df.where(is_in("source_table", tables)).selectExpr(
                "feed", "source_table AS target_table", "record_id AS ref", "day"
            )
        )
    join_key = ["feed", "target_table", "ref"]
    first_seen_df = aggregate(union_all(target_dfs), join_key, "min(day) AS target_day")
    references_df = union_all(reference_dfs).where("ref IS NOT NULL").distinct()
    return aggregate(
        references_df.join(prepare_for_skew_join(first_seen_df), join_key, "left"),
        ["feed", "source_table", "target_table"],
        "count(*) AS change_count",
        "count_if(target_day IS NULL) AS dangling",
        "count_if(day < target_day) AS before_target",
        "greatest(max(datediff(target_day, day)), 0) AS max_wait_days",
    )


def find_multiple_live_versions(changes_df: DataFrame) -> DataFrame:
    """Return objects with multiple live versions in the feed. Marts list each of these versions."""
    version_counts_df = aggregate(
        objects.live_versions(changes_df, "cdc_timestamp"),
        ADDRESS_COLUMNS,
        "count(*) AS live_versions",
        "max(struct(cdc_timestamp, version_id)).version_id AS newest_version_id",
        "max(cdc_timestamp) AS newest_change",
    )
    return version_counts_df.where("live_versions > 1")


def summarize_increment(increment_df: DataFrame) -> DataFrame:
    """Count the changes in an incremental batch by landing day and operation."""
    return aggregate(
        increment_df.where(f"{LANDING_DATE} IS NOT NULL"),
        [f"{LANDING_DATE} AS landing_day", "op"],
        "count(*) AS change_count",
        "count(DISTINCT change_seq) AS distinct_changes",
        "max(cdc_timestamp) AS newest_change",
    )


def reconcile_legacy_index(
    changes_df: DataFrame, legacy_index_df: DataFrame
) -> DataFrame:
    """Reconcile legacy index objects against the feed, for the buckets that the feed covers.

    The ``outcome`` is ``unknown`` (never in the feed), ``gone`` (no live version), ``same`` (a live
    version matches the indexed size and ETag) or ``differs``.
    """
    changes_df = changes_df.where(HAS_ADDRESS)
    legacy_objects_df = aggregate(
        filter_by_keys(legacy_index_df.where(HAS_ADDRESS), changes_df.select("bucket")),
        ADDRESS_COLUMNS,
        "max(id) AS legacy_id",
        f"max_by({_CONTENT_STRUCT}, id) AS indexed",
    )
    versions_df = objects.get_latest_changes(
        changes_df,
        VERSION_KEY,
        f"{_CONTENT_STRUCT} AS content",
        f"version_id IS NOT NULL AND {IS_LIVE} AS live",
    )
    # A placeholder row per legacy object allows an inner join, which can split skewed keys.
    candidates_df = versions_df.unionByName(
        legacy_objects_df.select(*ADDRESS_COLUMNS), allowMissingColumns=True
    )
    return aggregate(
        candidates_df.join(
            prepare_for_skew_join(legacy_objects_df), list(ADDRESS_COLUMNS)
        ),
        [*ADDRESS_COLUMNS, "legacy_id"],
        "count_if(live) AS live_versions",
        """CASE WHEN count(live) = 0 THEN 'unknown'
                WHEN NOT bool_or(live) THEN 'gone'
                WHEN bool_or(live AND content = indexed) THEN 'same'
                ELSE 'differs' END AS outcome""",
    )
