"""Jobs that load links and return the hash keys and lineage columns of each pair."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seqledger.jobs.trial import union_with_label, replay_loads
from seqledger.reports.withdrawals import JUNCTION_TABLES, find_withdrawn_pairs
from seqledger.sources.tables import Sources
from seqledger.vault import links
from seqledger.vault.links import Link


def link_library_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the link between libraries and samples."""
    return _load_link(spark, source_dir, links.LINK_LIBRARY_SAMPLE)


def link_library_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the link between libraries and projects."""
    return _load_link(spark, source_dir, links.LINK_LIBRARY_PROJECT)


def link_library_sequencing_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the link between libraries and sequencing runs."""
    return _load_link(spark, source_dir, links.LINK_LIBRARY_SEQUENCING_RUN)


def link_library_workflow_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the link between libraries and the workflow runs that analysed them."""
    return _load_link(spark, source_dir, links.LINK_LIBRARY_WORKFLOW_RUN)


def link_project_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the link between projects and owners."""
    return _load_link(spark, source_dir, links.LINK_PROJECT_OWNERSHIP)


def link_library_external_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and union the links from libraries to external sample and subject IDs."""
    chosen = {
        "external_sample": links.LINK_LIBRARY_EXTERNAL_SAMPLE,
        "external_subject": links.LINK_LIBRARY_EXTERNAL_SUBJECT,
    }
    return _load_and_union_links(spark, source_dir, chosen, "partner_hk", "library_hk")


def link_library_sheet_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and union the links from libraries to experiments, internal subjects and owners."""
    chosen = {
        "experiment": links.LINK_LIBRARY_EXPERIMENT,
        "internal_subject": links.LINK_LIBRARY_INTERNAL_SUBJECT,
        "owner": links.LINK_LIBRARY_OWNER,
    }
    return _load_and_union_links(spark, source_dir, chosen, "partner_hk", "library_hk")


def link_internal_to_external(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and union the links from internal sample and subject IDs to their external IDs."""
    chosen = {
        "sample": links.LINK_SAMPLE_EXTERNAL,
        "subject": links.LINK_SUBJECT_EXTERNAL,
    }
    return _load_and_union_links(
        spark, source_dir, chosen, "external_hk", "internal_hk"
    )


def withdrawn_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs deleted in their source system, which the link tables retain permanently."""
    read = Sources(spark, source_dir).read
    deleted_pairs_by_link = {
        name: find_withdrawn_pairs(read(junction.feed), junction)
        for name, junction in JUNCTION_TABLES.items()
    }
    return union_with_label("link", deleted_pairs_by_link)


def _load_link(spark: SparkSession, source_dir: str, link: Link) -> DataFrame:
    return replay_loads(spark, source_dir, [link]).read(link).drop(*link.ids)


def _load_and_union_links(
    spark: SparkSession,
    source_dir: str,
    chosen: Mapping[str, Link],
    partner_key: str,
    owner_key: str,
) -> DataFrame:
    warehouse = replay_loads(spark, source_dir, list(chosen.values()))
    output_columns = (
        "link_hk",
        partner_key,
        owner_key,
        "load_datetime",
        "record_source",
    )
    return union_with_label(
        "link",
        {
            name: warehouse.read(link).drop(*link.ids).toDF(*output_columns)
            for name, link in chosen.items()
        },
    )
