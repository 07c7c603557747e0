"""Marts of live files: FASTQ reads, BAM alignments and workflow run output folders.

The object tables share the same bucketing, so joining them on the hash key needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.business.object_state import (
    FILE_METADATA_SCHEMA,
    LIVE_FILE_MODELS,
    get_live_files,
)
from seqledger.functions import identifiers
from seqledger.functions.sql import is_in
from seqledger.operators.picking import aggregate
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_OBJECT

# Final extensions of compressed read files, and of alignment files and their indexes.
FASTQ_FORMATS = ("gz", "ora")
ALIGNMENT_FORMATS = ("bam", "bai")

_LISTING_SCHEMA = Schema(
    "portal_run_id, cohort_id, bucket, object_key, library_id, filename, format"
)
_OBJECT_KEY_COLUMNS = list(HUB_OBJECT.table.key)


def _build_fastq_mart(inputs: Inputs) -> DataFrame:
    """Return live FASTQ files with their run ids, run date, cohort and library."""
    objects_df = (
        _read_objects_by_format(inputs, FASTQ_FORMATS)
        .where("ext2 = 'fastq'")
        .drop("ext2")
    )
    return _list_live_files(
        inputs, objects_df, [f"fastq.{ext}" for ext in FASTQ_FORMATS]
    ).selectExpr(
        "*",
        f"{identifiers.sequencing_run_date('sequencing_run_id')} AS sequencing_run_date",
        f"{identifiers.read_library_id('object_key')} AS library_id",
    )


def _build_bam_mart(inputs: Inputs) -> DataFrame:
    """Return live BAM and BAI files, with one row per library referenced in the file's path."""
    libraries_df = inputs.read(OBJECT_BY_LIBRARY).where(
        is_in("ext1", ALIGNMENT_FORMATS)
    )
    objects_df = _read_objects_by_format(inputs, ALIGNMENT_FORMATS).join(
        libraries_df.select(*_OBJECT_KEY_COLUMNS, "library_id"), _OBJECT_KEY_COLUMNS
    )
    return _list_live_files(
        inputs, objects_df.drop("ext2", "sequencing_run_id"), ALIGNMENT_FORMATS
    )


def _build_workflow_output_mart(inputs: Inputs) -> DataFrame:
    """Return the lexicographically first run folder and the file count per workflow run and bucket.

    The legacy index predates the output roots, so all of its files count as outputs.
    """
    is_output = f"NOT from_feed OR {identifiers.is_workflow_output('object_key')}"
    runs_df = inputs.read(OBJECT_BY_RUN).select(*_OBJECT_KEY_COLUMNS, "portal_run_id")
    folders_df = aggregate(
        get_live_files(
            inputs, lambda df: df.where(is_output).join(runs_df, _OBJECT_KEY_COLUMNS)
        ),
        ["portal_run_id", "bucket"],
        f"min({identifiers.workflow_run_folder('object_key')}) AS prefix",
        "count(*) AS key_count",
    )
    return folders_df.selectExpr("*", f"{identifiers.cohort_id('prefix')} AS cohort_id")


def _read_objects_by_format(inputs: Inputs, formats: Sequence[str]) -> DataFrame:
    columns = (
        "portal_run_id",
        "sequencing_run_id",
        "filename",
        "ext1 AS format",
        "ext2",
    )
    return (
        inputs.read(OBJECT_BY_RUN)
        .where(is_in("ext1", formats))
        .selectExpr(*_OBJECT_KEY_COLUMNS, *columns)
    )


def _list_live_files(
    inputs: Inputs, objects_df: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Return the distinct live files in ``objects_df``. Each path must end in one of ``suffixes``."""
    # The suffix filter is pushed down to the scans, so only these formats are sorted for the join.
    suffix_filter = " OR ".join(
        f"endswith(object_key, '{suffix}')" for suffix in suffixes
    )
    live_files_df = get_live_files(
        inputs,
        lambda df: df.where(suffix_filter)
        .distinct()
        .join(objects_df, _OBJECT_KEY_COLUMNS),
    )
    cohort_expr = f"{identifiers.cohort_id('object_key')} AS cohort_id"
    return live_files_df.selectExpr("* EXCEPT (s3object_hk, from_feed)", cohort_expr)


MART_FASTQ = ComputedModel(
    TableSpec(
        "mart_fastq",
        Schema("sequencing_run_id, sequencing_run_date date")
        + _LISTING_SCHEMA
        + FILE_METADATA_SCHEMA,
        cluster_by=("sequencing_run_id",),
        sort_by=("portal_run_id", "library_id"),
    ),
    _build_fastq_mart,
    upstream=(*LIVE_FILE_MODELS, OBJECT_BY_RUN),
)
MART_BAM = ComputedModel(
    TableSpec(
        "mart_bam",
        _LISTING_SCHEMA + FILE_METADATA_SCHEMA,
        cluster_by=("portal_run_id",),
        sort_by=("library_id",),
    ),
    _build_bam_mart,
    upstream=(*LIVE_FILE_MODELS, OBJECT_BY_RUN, OBJECT_BY_LIBRARY),
)
MART_WORKFLOW_OUTPUT = ComputedModel(
    TableSpec(
        "mart_workflow_output",
        Schema("portal_run_id, cohort_id, bucket, prefix, key_count bigint"),
        cluster_by=("portal_run_id",),
        sort_by=("bucket",),
    ),
    _build_workflow_output_mart,
    upstream=(*LIVE_FILE_MODELS, OBJECT_BY_RUN),
)
