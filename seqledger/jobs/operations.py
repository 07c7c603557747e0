"""Warehouse lifecycle jobs: builds, daily runs, recovery and maintenance."""

from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from seqledger import catalog
from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.business.object_state import SAT_OBJECT_CURRENT
from seqledger.files import create_scratch_dir
from seqledger.functions.sql import literal
from seqledger.jobs import trial
from seqledger.jobs.trial import (
    CATCH_UP,
    CATCH_UP_TIME,
    union_with_label,
    replay_loads,
    create_temp_warehouse,
)
from seqledger.operators.picking import aggregate
from seqledger.plans.load import Load
from seqledger.plans.model import Model
from seqledger.plans.warehouse import Upstream, Warehouse
from seqledger.quality.checks import report_failures
from seqledger.reports.changes import MART_KEYS, changed_keys
from seqledger.sources.landing import land_records
from seqledger.sources.replay import committed_by, landed_before
from seqledger.sources.schemas import FEEDS
from seqledger.sources.tables import Sources
from seqledger.staging.sheets import STAGE_LIMS_SHEET
from seqledger.vault import hubs, links
from seqledger.vault.object_satellites import SAT_OBJECT_HISTORY, SAT_OBJECT_LEGACY
from seqledger.vault.sequencing_satellites import SAT_LIBRARY_RUN_ASSOCIATION
from seqledger.vault.workflow_satellites import SAT_WORKFLOW_RUN_STATE

DAILY_SELECTION = (
    "hub_library",
    "hub_workflow_run",
    "link_library_sample",
    "sat_library_changes",
    "sat_library_tracking",
    "sat_workflow_run_state",
    "sat_object_history",
)
LOOKBACK = timedelta(days=30)


class _SimulatedOutage(Exception):
    """Raised to interrupt a load when testing restart recovery."""


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and test the whole warehouse with legacy sources; count rows and runs per mart."""
    warehouse = create_temp_warehouse(spark, source_dir)
    catalog.build(warehouse, CATCH_UP_TIME, legacy=True)

    def count_rows_and_runs(mart: Model) -> DataFrame:
        has_sequencing_run_id = "sequencing_run_id" in mart.table.schema.names
        run_id_column = (
            "sequencing_run_id" if has_sequencing_run_id else "portal_run_id"
        )
        count_exprs = (
            "count(*) AS row_count",
            f"count(DISTINCT {run_id_column}) AS run_count",
        )
        return warehouse.read(mart).selectExpr(*count_exprs)

    marts = catalog.LAYERS["marts"]
    return union_with_label(
        "mart",
        {
            mart.table.name.removeprefix("mart_"): count_rows_and_runs(mart)
            for mart in marts
        },
    )


def warehouse_test_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the whole warehouse and return the result of every declared test.

    ``suite_passed`` is false if any test finds rows; the ``test`` command then exits with an error.
    """
    warehouse = replay_loads(
        spark, source_dir, catalog.MODELS, [trial.FULL_LOAD], Upstream.LOAD
    )
    results_df = warehouse.test(catalog.MODELS)
    return results_df.selectExpr(
        "*", f"{literal(not report_failures(results_df))} AS suite_passed"
    )


def warehouse_daily_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a selection of models twice and count the rows the second run inserted and updated."""
    models = catalog.select(DAILY_SELECTION)
    warehouse = replay_loads(spark, source_dir, models, upstream=Upstream.LOAD)
    second_load_ts = literal(CATCH_UP_TIME)

    def compute_load_metrics(model: Model) -> DataFrame:
        updated_at_column = (
            "last_seen_datetime" if isinstance(model, hubs.Hub) else "load_datetime"
        )
        return warehouse.read(model).selectExpr(
            f"count_if(load_datetime < {second_load_ts}) AS rows_before",
            f"count_if(load_datetime = {second_load_ts}) AS rows_added",
            f"count_if(load_datetime < {updated_at_column}) AS rows_updated",
        )

    return union_with_label(
        "model", {model.table.name: compute_load_metrics(model) for model in models}
    )


def warehouse_marts_after_daily_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run three incremental loads of the marts and their upstream models; return all mart rows."""
    marts = catalog.LAYERS["marts"]
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    full_sources = Sources(spark, source_dir)
    for load in (trial.GO_LIVE, Load(trial.MONTH_END_TIME), CATCH_UP):
        sources = (
            full_sources
            if load.open_ended
            else committed_by(full_sources, load.run_time)
        )
        warehouse = Warehouse(warehouse_dir, sources)
        warehouse.run(marts, load)
    mart_dfs = (
        union_with_label(
            "mart", {mart.table.name.removeprefix("mart_"): warehouse.read(mart)}
        )
        for mart in marts
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), mart_dfs)


def mart_changes_between_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run two incremental mart loads; return the keys the second inserted, updated or deleted."""
    marts = catalog.LAYERS["marts"]
    warehouse_dir = create_scratch_dir(spark, "warehouse")
    warehouse = Warehouse(warehouse_dir, Sources(spark, source_dir))
    Warehouse(warehouse_dir, committed_by(warehouse.sources, trial.GO_LIVE_TIME)).run(
        marts, trial.GO_LIVE
    )
    # Loads never modify existing files, so these DataFrames remain snapshots of the first load.
    snapshot_dfs = {mart: warehouse.read(mart) for mart in marts}
    warehouse.run(marts, CATCH_UP)

    def diff_mart(mart: Model) -> DataFrame:
        changes_df = changed_keys(
            snapshot_dfs[mart], warehouse.read(mart), MART_KEYS[mart.table.name]
        )
        return union_with_label(
            "mart", {mart.table.name.removeprefix("mart_"): changes_df}
        )

    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), map(diff_mart, marts)
    )


def lookback_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load twice as the feeds land, the second with a lookback; return row hashes and load times.

    References are resolved against the feeds, so records older than the lookback are also found.
    """
    satellites = (
        SAT_OBJECT_HISTORY,
        SAT_WORKFLOW_RUN_STATE,
        SAT_LIBRARY_RUN_ASSOCIATION,
    )
    link_models = (
        links.LINK_LIBRARY_SAMPLE.fed_by(*FEEDS),
        links.LINK_LIBRARY_WORKFLOW_RUN,
    )
    full_sources = Sources(spark, source_dir)
    landing_dir = create_scratch_dir(spark, "landing")
    warehouse = create_temp_warehouse(spark, landing_dir)
    models = [*satellites, *link_models]

    for feed in FEEDS:
        land_records(
            landed_before(full_sources, feed, trial.GO_LIVE_TIME),
            f"{landing_dir}/{feed}.parquet",
        )
    warehouse.run(models, Load(trial.GO_LIVE_TIME, open_ended=True), Upstream.DERIVE)
    for feed in FEEDS:
        land_records(full_sources.read(feed), f"{landing_dir}/{feed}.parquet")
    warehouse.run(models, replace(CATCH_UP, lookback=LOOKBACK), Upstream.DERIVE)
    return trial.read_stored_hashes(warehouse, satellites, link_models)


def object_vault_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and compact the six object tables, then profile them by hash key prefix."""
    update_conditions = {
        hubs.HUB_OBJECT: "last_seen_datetime > load_datetime",
        SAT_OBJECT_HISTORY: "false",
        SAT_OBJECT_LEGACY: "false",
        SAT_OBJECT_CURRENT: "is_current = 0",
        OBJECT_BY_RUN: "false",
        OBJECT_BY_LIBRARY: "false",
    }
    loads = [trial.GO_LIVE_WITHOUT_LEGACY, CATCH_UP, trial.BACKFILL]
    warehouse = replay_loads(
        spark, source_dir, list(update_conditions), loads, Upstream.LOAD
    )
    warehouse.compact([model.table for model in update_conditions])

    def count_rows_by_object(model: Model) -> DataFrame:
        """Count total and updated rows per object. Bucketing by object avoids a shuffle."""
        count_exprs = (
            "count(*) AS row_count",
            f"count_if({update_conditions[model]}) AS revised_rows",
        )
        return aggregate(warehouse.read(model), ["s3object_hk"], *count_exprs)

    return aggregate(
        union_with_label(
            "model",
            {
                model.table.name: count_rows_by_object(model)
                for model in update_conditions
            },
        ),
        ["model", "left(s3object_hk, 2) AS key_prefix"],
        "sum(row_count) AS row_count",
        "count(s3object_hk) AS object_count",
        "min(s3object_hk) AS first_key",
        "max(s3object_hk) AS last_key",
        "sum(revised_rows) AS revised_rows",
    )


def object_vault_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Interrupt an object vault load after the hub, rerun it, and count rows per model and load."""
    models = {
        "hub": hubs.HUB_OBJECT,
        "by_run": OBJECT_BY_RUN,
        "history": SAT_OBJECT_HISTORY,
    }
    selection = list(models.values())
    warehouse = replay_loads(
        spark, source_dir, selection, [trial.GO_LIVE_WITHOUT_LEGACY]
    )

    def fail_after_hub(model: Model) -> None:
        if model is hubs.HUB_OBJECT:
            raise _SimulatedOutage

    with suppress(_SimulatedOutage):
        warehouse.run(selection, CATCH_UP, on_stored=fail_after_hub)
    restarted_warehouse = Warehouse(warehouse.folder, warehouse.sources)
    restarted_warehouse.run(selection, CATCH_UP)
    load_time_dfs = {
        name: restarted_warehouse.read(model).select("load_datetime")
        for name, model in models.items()
    }
    return aggregate(
        union_with_label("model", load_time_dfs),
        ["model", "load_datetime"],
        "count(*) AS row_count",
    )


def legacy_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill four populated hubs from the legacy sources and count their keys by record source.

    ``run_aliases`` is excluded because it only references runs and holds no run records.
    """
    run_origins = [
        origin
        for origin in hubs.HUB_WORKFLOW_RUN.origins
        if origin.source != "run_aliases"
    ]
    workflow_run_hub = replace(hubs.HUB_WORKFLOW_RUN, origins=run_origins)
    selected_hubs = (
        hubs.HUB_LIBRARY,
        hubs.HUB_SEQUENCING_RUN,
        workflow_run_hub,
        hubs.HUB_OBJECT,
    )
    warehouse = replay_loads(
        spark, source_dir, selected_hubs, [CATCH_UP, trial.BACKFILL]
    )
    hub_dfs = {
        hub.entity: warehouse.read(hub).select("record_source", "last_seen_datetime")
        for hub in selected_hubs
    }
    return aggregate(
        union_with_label("hub", hub_dfs),
        ["hub", "record_source"],
        "count(*) AS key_count",
        f"count_if(last_seen_datetime = {literal(trial.BACKFILL_TIME)}) AS legacy_key_count",
    )


def hub_sequencing_run_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh of only the sequencing run hub in a populated warehouse."""
    selection = catalog.select(["hub_sequencing_run"])
    initial_models = [*selection, STAGE_LIMS_SHEET]
    warehouse = replay_loads(
        spark, source_dir, initial_models, [trial.GO_LIVE_WITHOUT_LEGACY]
    )
    warehouse.run(selection, trial.FULL_LOAD, Upstream.STORED, full_refresh=True)
    return warehouse.read(hubs.HUB_SEQUENCING_RUN)
