"""Reports on current and historical bucket usage, and estimates for capacity planning."""

from datetime import datetime

from pyspark.sql import DataFrame

from seqledger.functions.identifiers import internal_library_id
from seqledger.functions.sql import literal, struct
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.sources import objects
from seqledger.sources.objects import HAS_ADDRESS, HAS_VERSION, IS_LIVE, VERSION_KEY

# Sum sizes as decimals to avoid overflow. Null sizes count as zero.
_SIZE_BYTES_SQL = "CAST(coalesce(size_bytes, 0) AS decimal(28, 0))"

# 2^14 HLL registers give a standard error of 0.8%; the quantile rank error is at most 1/2000.
CARDINALITY_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000


def compute_storage_by_project(changes: DataFrame, projects: DataFrame) -> DataFrame:
    """Compute live version counts and bytes per project and storage class.

    Each file is attributed to the first library in its path, which ``projects`` maps to a single
    project. Files are pre-aggregated by library before the join.
    """
    library_totals = aggregate(
        objects.live_versions(changes, "size_bytes", "storage_class"),
        [f"{internal_library_id('object_key')} AS library_id", "storage_class"],
        "count(*) AS versions",
        f"sum({_SIZE_BYTES_SQL}) AS bytes",
    )
    return aggregate(
        library_totals.join(prepare_for_skew_join(projects), "library_id", "left"),
        ["project_id", "storage_class"],
        "sum(versions) AS version_count",
        "count(library_id) AS library_count",
        "sum(bytes) AS total_bytes",
    )


def compute_daily_storage_balance(changes: DataFrame) -> DataFrame:
    """Compute each bucket's end-of-day live versions and bytes for every day it changed.

    Each version contributes its delta from the previous day it changed, and the balance is the
    running sum of those deltas. Both windows therefore have at most one row per partition and day.
    """
    daily_states = objects.get_latest_changes(
        changes.where(HAS_VERSION).selectExpr(
            "*", "CAST(cdc_timestamp AS date) AS balance_day"
        ),
        (*VERSION_KEY, "balance_day"),
        f"CAST({IS_LIVE} AS int) AS live",
        "size_bytes",
    ).selectExpr("*", f"IF(live = 1, {_SIZE_BYTES_SQL}, 0) AS bytes")
    version_window = f"(PARTITION BY {', '.join(VERSION_KEY)} ORDER BY balance_day)"
    deltas = daily_states.selectExpr(
        "bucket",
        "balance_day",
        f"live - lag(live, 1, 0) OVER {version_window} AS live",
        f"bytes - lag(bytes, 1, 0) OVER {version_window} AS bytes",
    )
    net_deltas = aggregate(
        deltas, ["bucket", "balance_day"], "sum(live) AS live", "sum(bytes) AS bytes"
    )
    cumulative_window = (
        "(PARTITION BY bucket ORDER BY balance_day ROWS UNBOUNDED PRECEDING)"
    )
    return net_deltas.selectExpr(
        "bucket",
        "balance_day",
        f"sum(live) OVER {cumulative_window} AS live_versions",
        f"sum(bytes) OVER {cumulative_window} AS live_bytes",
    )


def get_versions_live_at(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions live at ``as_of`` with their current status (``fate``), in one pass."""
    attributes = struct(("size_bytes", "e_tag", "storage_class"))
    state_exprs = (f"{attributes} AS facts", f"{IS_LIVE} AS is_live")
    as_of_filter = f"cdc_timestamp <= {literal(as_of)}"
    states = objects.aggregate_by_object(
        changes.where(HAS_VERSION),
        VERSION_KEY,
        f"{objects.latest_state_sql(*state_exprs, among=as_of_filter)} AS past",
        f"{objects.latest_state_sql(*state_exprs)} AS present",
    )
    return states.where("past.is_live").selectExpr(
        *VERSION_KEY,
        "past.facts.*",
        """CASE WHEN NOT present.is_live THEN 'gone'
                WHEN present.facts = past.facts THEN 'unchanged'
                ELSE 'changed' END AS fate""",
    )


def estimate_object_cardinality(changes: DataFrame) -> DataFrame:
    """Count changes and estimate distinct objects per bucket, both monthly and overall."""
    monthly_sketches = aggregate(
        changes.where(HAS_ADDRESS),
        ["bucket", "trunc(CAST(cdc_timestamp AS date), 'month') AS month"],
        "count(*) AS changes",
        f"hll_sketch_agg(object_key, {CARDINALITY_SKETCH_BITS}) AS sketch",
    )
    return aggregate(
        monthly_sketches.selectExpr("*", "explode(array(month, NULL)) AS change_month"),
        ["bucket", "change_month"],
        "sum(changes) AS change_count",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_objects",
    )


def estimate_file_size_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 sizes of new files per bucket and storage class."""
    new_files = changes.where(
        "op = 'I' AND event_type = 'Created' AND size_bytes IS NOT NULL"
    )
    quantiles = aggregate(
        new_files.select(
            "change_seq", "bucket", "storage_class", "size_bytes"
        ).distinct(),
        ["bucket", "storage_class"],
        "count(*) AS file_count",
        f"approx_percentile(size_bytes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS sizes",
    )
    return quantiles.selectExpr(
        "* EXCEPT (sizes)",
        "sizes[0] AS p50_bytes",
        "sizes[1] AS p90_bytes",
        "sizes[2] AS p99_bytes",
    )
