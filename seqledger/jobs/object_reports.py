"""Jobs that report on stored objects and on the object change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seqledger.business.effectivity import (
    EFFSAT_LIBRARY_PROJECT,
    get_current_link_targets,
)
from seqledger.files import create_scratch_dir
from seqledger.jobs.trial import GO_LIVE_TIME, build_vault_inputs
from seqledger.reports import archive, feed_audit, storage
from seqledger.search.index import PathIndex
from seqledger.search.similarity import PathVectors
from seqledger.sources import landing
from seqledger.sources.objects import select_addresses
from seqledger.sources.tables import Sources

SNAPSHOT_TIME = datetime(2025, 2, 1)
LOOKBACK_DAYS = 7
KEYWORD_QUERIES = ("tumor bam", "L0000001 fastq ora", "validation report html")
FUZZY_QUERIES = (
    "tumour normal bam",
    "anotated structural vcf",
    "undetermind fastqs",
    "valdation reports",
    "birch cohort run sumary",
)


def archive_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each live workflow output has a live archive copy of the same size."""
    return archive.compute_archive_coverage(
        Sources(spark, source_dir).read("object_changes")
    )


def storage_by_project(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Count live files and bytes per project and storage class."""
    projects_df = get_current_link_targets(
        build_vault_inputs(spark, source_dir, warehouse), [EFFSAT_LIBRARY_PROJECT]
    )
    return storage.compute_storage_by_project(
        _read_object_changes(spark, source_dir), projects_df
    )


def storage_daily_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute end-of-day totals of live versions and bytes per bucket."""
    return storage.compute_daily_storage_balance(
        _read_object_changes(spark, source_dir)
    )


def object_point_in_time(
    spark: SparkSession, source_dir: str, at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the object versions that were live at the snapshot time, with their current status."""
    return storage.get_versions_live_at(_read_object_changes(spark, source_dir), at)


def approx_object_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct objects in the change feed per bucket and month."""
    return storage.estimate_object_cardinality(_read_object_changes(spark, source_dir))


def approx_file_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate size quantiles of new files per bucket and storage class."""
    return storage.estimate_file_size_quantiles(_read_object_changes(spark, source_dir))


def late_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count late changes that nightly loads skip, and those a one-week lookback would recover."""
    return feed_audit.count_late_changes(
        _read_object_changes(spark, source_dir), LOOKBACK_DAYS
    )


def legacy_object_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the legacy index against the change feed, for the buckets the feed covers."""
    read = Sources(spark, source_dir).read
    return feed_audit.reconcile_legacy_index(
        read("object_changes"), read("legacy_objects")
    )


def rival_live_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find objects with more than one live version in the change feed."""
    return feed_audit.find_multiple_live_versions(
        _read_object_changes(spark, source_dir)
    )


def object_partition_scan(
    spark: SparkSession, source_dir: str, at: datetime = GO_LIVE_TIME
) -> DataFrame:
    """Land the feed in daily partitions and scan them to summarize the increment after ``at``."""
    landing_dir = f"{create_scratch_dir(spark, 'landing')}/object_changes"
    landing.land_changes(_read_object_changes(spark, source_dir), landing_dir)
    increment_df = landing.filter_changes_after(
        landing.read_landed(spark, landing_dir), at
    )
    return feed_audit.summarize_increment(increment_df)


def object_path_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all object paths and return the top 20 hits for each keyword query."""
    return _build_path_index(spark, source_dir).search(KEYWORD_QUERIES)


def object_path_similarity_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectorize all object paths and return the 20 nearest matches for each misspelled query."""
    return PathVectors.learn(_build_path_index(spark, source_dir)).search(FUZZY_QUERIES)


def _read_object_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Sources(spark, source_dir).read("object_changes")


def _build_path_index(spark: SparkSession, source_dir: str) -> PathIndex:
    read = Sources(spark, source_dir).read
    objects_df = select_addresses(read("object_changes")).unionByName(
        select_addresses(read("legacy_objects"))
    )
    return PathIndex.build(objects_df, create_scratch_dir(spark, "index"))
