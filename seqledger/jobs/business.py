"""Jobs that load the business vault."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.business import effectivity, object_state
from seqledger.business.effectivity import EffectivitySatellite
from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.business.object_state import (
    COVERED_BUCKETS,
    OBJECT_DAILY_PERIODS,
    SAT_OBJECT_CURRENT,
)
from seqledger.business.periods import PERIOD_SCHEMA
from seqledger.business.same_as import SAME_AS_LIBRARY, SAME_AS_WORKFLOW_RUN
from seqledger.business.workflow_state import (
    WORKFLOW_RUN_CURRENT,
    WORKFLOW_RUN_WITH_ALIASES,
)
from seqledger.jobs.trial import (
    BACKFILL,
    CATCH_UP,
    FULL_LOAD,
    union_with_label,
    build_preview_inputs,
    replay_loads,
    create_temp_warehouse,
)
from seqledger.operators.picking import aggregate
from seqledger.operators.upserts import INSERT
from seqledger.plans.warehouse import Upstream
from seqledger.quality.checks import ChecksFailedError, raise_on_failures, unique
from seqledger.sources.objects import ADDRESS_COLUMNS, select_addresses
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.vault.hubs import HUB_OBJECT


def effsat_library_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of library-to-sample links."""
    return _load_periods(spark, source_dir, effectivity.EFFSAT_LIBRARY_SAMPLE)


def effsat_library_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of library-to-project links."""
    return _load_periods(spark, source_dir, effectivity.EFFSAT_LIBRARY_PROJECT)


def effsat_library_external_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of each library's external sample and subject ids."""
    return _load_periods_by_link(
        spark,
        source_dir,
        effectivity.EFFSAT_LIBRARY_EXTERNAL_SAMPLE,
        effectivity.EFFSAT_LIBRARY_EXTERNAL_SUBJECT,
    )


def effsat_library_sheet_partners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of each library's experiment, internal subject and owner links."""
    return _load_periods_by_link(
        spark,
        source_dir,
        effectivity.EFFSAT_LIBRARY_EXPERIMENT,
        effectivity.EFFSAT_LIBRARY_INTERNAL_SUBJECT,
        effectivity.EFFSAT_LIBRARY_OWNER,
    )


def period_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all stored library and object validity periods with their record source."""
    satellites = effectivity.EFFECTIVITY_SATELLITES
    warehouse = replay_loads(
        spark, source_dir, [SAT_OBJECT_CURRENT], upstream=Upstream.LOAD
    )
    warehouse.run(satellites, FULL_LOAD)
    models = {
        satellite.link.partner.entity: (satellite, satellite.link.hash_key)
        for satellite in satellites
    }
    models["object"] = (SAT_OBJECT_CURRENT, HUB_OBJECT.hash_key)
    output_columns = ("hash_diff", "record_source", *PERIOD_SCHEMA.names)
    periods = {
        name: warehouse.read(model).selectExpr(
            f"{hash_key} AS hash_key", *output_columns
        )
        for name, (model, hash_key) in models.items()
    }
    return union_with_label("model", periods)


def same_as_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map top-up and rerun library ids to their base library."""
    return replay_loads(spark, source_dir, [SAME_AS_LIBRARY], [FULL_LOAD]).read(
        SAME_AS_LIBRARY
    )


def same_as_workflow_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map manually maintained workflow run aliases to their base run."""
    return replay_loads(spark, source_dir, [SAME_AS_WORKFLOW_RUN]).read(
        SAME_AS_WORKFLOW_RUN
    )


def workflow_run_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each workflow run's latest details, first start, last end, status and comment."""
    warehouse = replay_loads(spark, source_dir, [WORKFLOW_RUN_CURRENT])
    return warehouse.read(WORKFLOW_RUN_CURRENT).drop("load_datetime")


def workflow_run_with_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current workflow state, including alias ids and legacy portal runs."""
    model = WORKFLOW_RUN_WITH_ALIASES
    warehouse = replay_loads(spark, source_dir, [model], [FULL_LOAD])
    raise_on_failures(warehouse.check([unique(model.table, "workflow_run_hk")]))
    return warehouse.read(model).drop("load_datetime")


def object_by_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every object with the run ids, file name and extensions parsed from its path."""
    warehouse = create_temp_warehouse(spark, source_dir)
    for load in (CATCH_UP, BACKFILL):
        write_counts = warehouse.run([OBJECT_BY_RUN], load)
        row_count, object_count = (
            write_counts[model][INSERT] for model in (OBJECT_BY_RUN, HUB_OBJECT)
        )
        if row_count != object_count:
            raise ChecksFailedError(
                f"{row_count} rows were mined from {object_count} new objects"
            )
    return warehouse.read(OBJECT_BY_RUN).drop("load_datetime", "bucket")


def object_by_library(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per object and library id found in its path."""
    warehouse = replay_loads(
        spark, source_dir, [OBJECT_BY_LIBRARY], [CATCH_UP, BACKFILL], Upstream.LOAD
    )
    return warehouse.read(OBJECT_BY_LIBRARY).drop("load_datetime", "bucket")


def sat_object_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validity periods of every object version, with current and deleted flags."""
    warehouse = replay_loads(
        spark, source_dir, [SAT_OBJECT_CURRENT], upstream=Upstream.LOAD
    )
    return warehouse.read(SAT_OBJECT_CURRENT).drop(
        *LINEAGE_COLUMNS.names, *ADDRESS_COLUMNS
    )


def object_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the validity periods that daily loads would have recorded, using the full feed."""
    return replay_loads(spark, source_dir, [OBJECT_DAILY_PERIODS], [CATCH_UP]).read(
        OBJECT_DAILY_PERIODS
    )


def live_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all live files from the feed, falling back to the legacy index for uncovered buckets."""
    return object_state.get_live_files(build_preview_inputs(spark, source_dir)).drop(
        "s3object_hk"
    )


def covered_buckets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every bucket and whether it is covered by the file feed or only by the legacy index."""
    warehouse = replay_loads(spark, source_dir, [COVERED_BUCKETS], [CATCH_UP])
    raise_on_failures(warehouse.check(COVERED_BUCKETS.checks()))
    feed_buckets = warehouse.read(COVERED_BUCKETS).selectExpr(
        "bucket", "true AS covered"
    )
    legacy_objects = select_addresses(warehouse.sources.read("legacy_objects"))
    buckets = feed_buckets.unionByName(
        legacy_objects.selectExpr("bucket", "false AS covered")
    )
    return aggregate(buckets, ["bucket"], "bool_or(covered) AS covered")


def _load_periods(
    spark: SparkSession, source_dir: str, satellite: EffectivitySatellite
) -> DataFrame:
    return (
        replay_loads(spark, source_dir, [satellite])
        .read(satellite)
        .drop(*LINEAGE_COLUMNS.names)
    )


def _load_periods_by_link(
    spark: SparkSession, source_dir: str, *satellites: EffectivitySatellite
) -> DataFrame:
    warehouse = replay_loads(
        spark, source_dir, [effectivity.LIBRARY_PERIODS, *satellites]
    )
    periods_by_link = {
        satellite.link.partner.entity: warehouse.read(satellite).withColumnsRenamed(
            {satellite.link.hash_key: "link_hk", satellite.partner_id: "partner_id"}
        )
        for satellite in satellites
    }
    return union_with_label("link", periods_by_link).drop(*LINEAGE_COLUMNS.names)
