"""Jobs that load hubs."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.jobs.trial import (
    BACKFILL,
    CATCH_UP,
    GO_LIVE_WITHOUT_LEGACY,
    union_with_label,
    replay_loads,
)
from seqledger.plans.warehouse import Upstream
from seqledger.vault.hubs import (
    HUB_LIBRARY,
    HUB_OBJECT,
    HUB_WORKFLOW_RUN,
    LIBRARY_PARTNER_HUBS,
)


def hub_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load library IDs from the sheets and the metadata registry.

    Each ID has its highest-priority record source and its load and last-seen timestamps.
    """
    return replay_loads(spark, source_dir, [HUB_LIBRARY], upstream=Upstream.LOAD).read(
        HUB_LIBRARY
    )


def hub_metadata_entities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and union the seven sample, subject, project, owner and experiment hubs."""
    warehouse = replay_loads(
        spark, source_dir, LIBRARY_PARTNER_HUBS, upstream=Upstream.LOAD
    )
    return union_with_label(
        "entity",
        {
            hub.entity: warehouse.read(hub).withColumnsRenamed(
                {hub.hash_key: "entity_hk", hub.ids[0]: "business_key"}
            )
            for hub in LIBRARY_PARTNER_HUBS
        },
    )


def hub_object(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the object hub from the CDC feed, then backfill it from the legacy index."""
    loads = (GO_LIVE_WITHOUT_LEGACY, CATCH_UP, BACKFILL)
    return replay_loads(spark, source_dir, [HUB_OBJECT], loads).read(HUB_OBJECT)


def hub_workflow_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load workflow run IDs from the legacy portal, the workflow CDC feed and the alias table."""
    return replay_loads(spark, source_dir, [HUB_WORKFLOW_RUN]).read(HUB_WORKFLOW_RUN)
