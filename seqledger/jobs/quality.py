"""Data quality jobs for the source tables and the largest vault tables."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.jobs.trial import (
    BACKFILL,
    CATCH_UP,
    GO_LIVE_WITHOUT_LEGACY,
    replay_loads,
)
from seqledger.quality.source_checks import (
    KEY_CHECKS,
    RELATIONSHIP_CHECKS,
    UNIQUE_CHECKS,
    VALUE_CHECKS,
    audit,
    count_blank_values,
)
from seqledger.reports.feed_audit import count_early_references
from seqledger.sources.tables import Sources
from seqledger.staging.usage import find_cast_failures
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.object_satellites import SAT_OBJECT_HISTORY, SAT_OBJECT_LEGACY


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls and empty strings in the source columns used as vault keys."""
    return count_blank_values(Sources(spark, source_dir), KEY_CHECKS)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return key values that violate a source table's uniqueness constraint."""
    return audit(Sources(spark, source_dir), UNIQUE_CHECKS).violations.selectExpr(
        "check_name",
        "get(value, 0) AS value_1",
        "get(value, 1) AS value_2",
        "row_count",
    )


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source foreign keys that have no matching parent row."""
    return audit(Sources(spark, source_dir), RELATIONSHIP_CHECKS).violations.selectExpr(
        "check_name", "value[0] AS missing_value", "row_count AS child_rows"
    )


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return source codes and flags that are not among their accepted values."""
    return audit(Sources(spark, source_dir), VALUE_CHECKS).violations.selectExpr(
        "check_name", "value[0] AS bad_value", "row_count"
    )


def early_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count references to late-arriving rows and report the lookback needed to resolve them."""
    return count_early_references(Sources(spark, source_dir).read)


def usage_cast_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return usage report values that cannot be cast to their declared type."""
    return find_cast_failures(Sources(spark, source_dir).read("usage_report"))


def check_object_vault(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the five object models and run their declared checks on the object hash key."""
    cdc_models = (HUB_OBJECT, SAT_OBJECT_HISTORY)
    warehouse = replay_loads(
        spark, source_dir, cdc_models, [GO_LIVE_WITHOUT_LEGACY, CATCH_UP]
    )
    backfill_models = (SAT_OBJECT_LEGACY, OBJECT_BY_RUN, OBJECT_BY_LIBRARY)
    warehouse.run(backfill_models, BACKFILL)
    checks = (
        check for model in (*cdc_models, *backfill_models) for check in model.checks()
    )
    key_checks = [
        check.called(check.kind) for check in checks if "s3object_hk" in check.columns
    ]
    return warehouse.check(key_checks).drop("kind")
