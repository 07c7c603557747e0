"""Jobs that each build one data mart, computing the required Data Vault models on the fly."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.business.effectivity import EFFECTIVITY_SATELLITES, LIBRARY_PERIODS
from seqledger.jobs.trial import (
    BACKFILL,
    CATCH_UP,
    FULL_LOAD,
    GO_LIVE_WITHOUT_LEGACY,
    replay_loads,
)
from seqledger.marts.files import MART_BAM, MART_FASTQ, MART_WORKFLOW_OUTPUT
from seqledger.marts.lims import MART_LIMS
from seqledger.marts.objects import OBJECT_CATALOG
from seqledger.marts.timeline import LIBRARY_TIMELINE
from seqledger.marts.workflows import MART_WORKFLOW
from seqledger.plans.model import Model
from seqledger.plans.warehouse import Upstream


def mart_lims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the LIMS mart: one row per library and sequencing run, with current related entities and attributes."""
    return _build_mart(
        spark, source_dir, MART_LIMS, LIBRARY_PERIODS, *EFFECTIVITY_SATELLITES
    )


def mart_fastq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the FASTQ mart: all non-deleted FASTQ files with their run, date, cohort and library."""
    return _build_mart(spark, source_dir, MART_FASTQ)


def mart_bam(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the BAM mart: all non-deleted alignment files and their indexes, per library."""
    return _build_mart(spark, source_dir, MART_BAM)


def mart_workflow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the workflow mart: workflow runs per library with status, start time, end time and duration."""
    return _build_mart(spark, source_dir, MART_WORKFLOW)


def mart_workflow_output(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the workflow output mart: each workflow run's output folder and file count per bucket."""
    return _build_mart(spark, source_dir, MART_WORKFLOW_OUTPUT)


def library_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the point-in-time history of each library's sample, subjects, experiment, project and owner."""
    return _build_mart(
        spark, source_dir, LIBRARY_TIMELINE, LIBRARY_PERIODS, *EFFECTIVITY_SATELLITES
    )


def object_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the object catalog from the persisted hub and its five satellites: one row per object ever recorded."""
    loads = [GO_LIVE_WITHOUT_LEGACY, CATCH_UP, BACKFILL]
    warehouse = replay_loads(
        spark, source_dir, OBJECT_CATALOG.upstream, loads, Upstream.LOAD
    )
    warehouse.run([OBJECT_CATALOG], BACKFILL, Upstream.STORED)
    return warehouse.read(OBJECT_CATALOG)


def _build_mart(
    spark: SparkSession, source_dir: str, mart: Model, *stored: Model
) -> DataFrame:
    return replay_loads(spark, source_dir, [*stored, mart], [FULL_LOAD]).read(mart)
