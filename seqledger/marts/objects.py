"""Catalog of all known objects, including those that are no longer live.

The hub, its five satellites and the catalog share the same bucketing. Each satellite is reduced to
one row per object and joined bucket by bucket, so the catalog is built without a shuffle.
"""

from pyspark.sql import DataFrame

from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.business.object_state import IS_LIVE_PERIOD, SAT_OBJECT_CURRENT
from seqledger.operators.picking import aggregate
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import unique
from seqledger.sources.objects import ADDRESS_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.object_satellites import SAT_OBJECT_HISTORY, SAT_OBJECT_LEGACY

_OBJECT_KEY_COLUMNS = list(HUB_OBJECT.table.key)
_SATELLITE_AGGREGATES = {
    SAT_OBJECT_HISTORY: (
        "count(*) AS history_rows",
        "max(cdc_timestamp) AS last_changed",
    ),
    SAT_OBJECT_CURRENT: (
        "count_if(is_current = 1) AS version_count",
        f"count_if({IS_LIVE_PERIOD}) AS live_versions",
        f"sum(CAST(size_bytes AS decimal(38,0))) FILTER (WHERE {IS_LIVE_PERIOD}) AS live_bytes",
    ),
    SAT_OBJECT_LEGACY: ("count(*) AS legacy_rows",),
}
_TOTAL_COLUMNS = (
    "history_rows",
    "version_count",
    "live_versions",
    "live_bytes",
    "legacy_rows",
)


def _records(inputs: Inputs) -> DataFrame:
    path_columns = ("portal_run_id", "sequencing_run_id", "filename")
    # At most ten library IDs are extracted from a path, so collect_list is bounded.
    library_ids_expr = (
        "array_join(sort_array(collect_list(library_id)), ',') AS library_ids"
    )
    catalog_df = (
        inputs.read(HUB_OBJECT)
        .join(
            inputs.read(OBJECT_BY_RUN).select(*_OBJECT_KEY_COLUMNS, *path_columns),
            _OBJECT_KEY_COLUMNS,
            "left",
        )
        .join(
            aggregate(
                inputs.read(OBJECT_BY_LIBRARY), _OBJECT_KEY_COLUMNS, library_ids_expr
            ),
            _OBJECT_KEY_COLUMNS,
            "left",
        )
    )
    for satellite, agg_exprs in _SATELLITE_AGGREGATES.items():
        summary_df = aggregate(inputs.read(satellite), ["s3object_hk"], *agg_exprs)
        catalog_df = catalog_df.join(summary_df, "s3object_hk", "left")
    columns = _CATALOG_TABLE.schema.names
    return catalog_df.selectExpr(
        *(f"coalesce({c}, 0) AS {c}" if c in _TOTAL_COLUMNS else c for c in columns)
    )


_CATALOG_TABLE = TableSpec(
    "object_catalog",
    Schema(
        """s3object_hk, bucket, object_key, record_source, portal_run_id, sequencing_run_id,
        filename, library_ids, history_rows bigint, last_changed timestamp_ntz,
        version_count bigint, live_versions bigint, live_bytes decimal(38,0), legacy_rows bigint"""
    ),
    key=HUB_OBJECT.table.key,
    bucket_by=HUB_OBJECT.table.bucket_by,
    arrives_bucketed=True,
)
OBJECT_CATALOG = ComputedModel(
    _CATALOG_TABLE,
    _records,
    upstream=(HUB_OBJECT, OBJECT_BY_RUN, OBJECT_BY_LIBRARY, *_SATELLITE_AGGREGATES),
    tests=(unique(_CATALOG_TABLE, *ADDRESS_COLUMNS),),
)
