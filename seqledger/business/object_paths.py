"""Extract run ids, library ids, file names and extensions from object paths.

Parsing is a row-level transformation of the hub's new objects, so it needs no shuffle.
"""

from functools import partial

from pyspark.sql import DataFrame

from seqledger.functions import identifiers
from seqledger.functions.hashing import hash_diff
from seqledger.operators.upserts import build_update_mapping
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import Check, not_null, relationship, unique
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault.hubs import HUB_OBJECT

EXTENSION_COLUMNS = ("ext1", "ext2", "ext3", "ext4")


def build_object_satellite_checks(table: TableSpec) -> tuple[Check, ...]:
    """Return the data quality checks for a table with one row per object and hash diff."""
    return (
        *not_null(table, "s3object_hk", "load_datetime", "hash_diff"),
        unique(table, "s3object_hk", "hash_diff"),
        relationship(table, "s3object_hk", HUB_OBJECT.table),
    )


def _build_path_table_spec(name: str, ids: str) -> TableSpec:
    schema = (
        Schema("s3object_hk")
        + LINEAGE_COLUMNS
        + Schema("hash_diff", ids, "filename", *EXTENSION_COLUMNS)
    )
    key = (*HUB_OBJECT.table.key, "hash_diff")
    bucket_by = HUB_OBJECT.table.bucket_by
    return TableSpec(
        name, schema + Schema("bucket"), key, bucket_by, arrives_bucketed=True
    )


def _parse_object_paths(inputs: Inputs, **ids: str) -> DataFrame:
    """Return the hub's new objects with file name, extensions and the ``ids`` SQL expressions."""
    parsed_df = inputs.new_rows(HUB_OBJECT).selectExpr(
        *HUB_OBJECT.table.key,
        inputs.load.stamp,
        "record_source",
        *(f"{expr} AS {name}" for name, expr in ids.items()),
        f"{identifiers.file_name('object_key')} AS filename",
    )
    return parsed_df.selectExpr(
        "*",
        f"{hash_diff('s3object_hk', *ids)} AS hash_diff",
        *(
            f"{identifiers.extension('filename', position)} AS {name}"
            for position, name in enumerate(EXTENSION_COLUMNS, start=1)
        ),
    )


# One row per object, for looking up files by run or format.
_BY_RUN_SPEC = _build_path_table_spec(
    "object_by_run", "portal_run_id, sequencing_run_id"
)
OBJECT_BY_RUN = ComputedModel(
    _BY_RUN_SPEC,
    partial(
        _parse_object_paths,
        portal_run_id=identifiers.workflow_run_id("object_key"),
        sequencing_run_id=identifiers.sequencing_run_id("object_key"),
    ),
    upstream=(HUB_OBJECT,),
    write=partial(
        StoredTable.merge, update=build_update_mapping("filename", *EXTENSION_COLUMNS)
    ),
    tests=build_object_satellite_checks(_BY_RUN_SPEC),
)

# One row per object and library id in its path, for looking up files by library.
_BY_LIBRARY_SPEC = _build_path_table_spec("object_by_library", "library_id")
OBJECT_BY_LIBRARY = ComputedModel(
    _BY_LIBRARY_SPEC,
    partial(
        _parse_object_paths,
        library_id=f"explode({identifiers.indexed_library_ids('object_key')})",
    ),
    upstream=(HUB_OBJECT,),
    write=StoredTable.append_unseen,
    tests=(
        *build_object_satellite_checks(_BY_LIBRARY_SPEC),
        *not_null(_BY_LIBRARY_SPEC, "library_id"),
    ),
)
