"""Load models into a warehouse directory and manage its tables."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import datetime
from enum import Enum
from functools import cache
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from seqledger.errors import WarehouseError
from seqledger.operators.upserts import INSERT, UPDATE
from seqledger.plans.arrival import ARRIVAL_PROGRESS, DeliveryTracker
from seqledger.plans.load import Inputs, Load
from seqledger.plans.model import Model
from seqledger.quality.audit import LOAD_AUDIT, LoadAudit
from seqledger.quality.checks import CHECK_RESULTS_SCHEMA, Check, run_checks
from seqledger.session import configured
from seqledger.sources.deliveries import Deliveries
from seqledger.sources.tables import Sources
from seqledger.storage.layout import (
    TableSpec,
    choose_bucket_count,
    get_parallelism_settings,
)
from seqledger.storage.table import StoredTable, get_max_bucket_count

log = logging.getLogger(__name__)

TEST_RESULTS = TableSpec("test_results", CHECK_RESULTS_SCHEMA)


class Upstream(Enum):
    """How a run handles the upstream dependencies of the selected models."""

    LOAD = "load"  # Load them first.
    STORED = "stored"  # Read their stored tables without refreshing them.
    DERIVE = (
        "derive"  # Compute the required rows from the sources without persisting them.
    )


class Warehouse:
    """The tables under one root directory and the sources they are loaded from.

    If ``deliveries`` is given, feeds are read from it, and incremental loads select changes by
    arrival time instead of commit time.
    """

    def __init__(
        self, folder: str, sources: Sources, deliveries: Deliveries | None = None
    ):
        self.folder = folder
        self.sources = sources
        self.spark = sources.spark
        self.deliveries = deliveries

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, self.folder, spec)

    def read(self, model: Model) -> DataFrame:
        """Return the model's stored rows, or an empty DataFrame if it was never loaded."""
        return self.table(model.table).read()

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register the current snapshot of each table as a temp view with the same name."""
        for spec in specs:
            self.table(spec).read().createOrReplaceTempView(spec.name)

    def run(
        self,
        models: Sequence[Model],
        load: Load,
        upstream: Upstream = Upstream.LOAD,
        full_refresh: bool = False,
        audit: bool = False,
        on_stored: Callable[[Model], None] = lambda model: None,
    ) -> dict[Model, Counter]:
        """Load the models incrementally in dependency order and return write counts per model.

        A full refresh rebuilds only the selected models from scratch. With ``audit``, each model's
        inserts are audited during the write. An error stops the run before the next model starts;
        rerunning the same load completes the remaining work.
        """
        self.sources = self.sources.reopened()
        models_to_load = (
            include_upstream_models(models, load)
            if upstream is Upstream.LOAD
            else list(models)
        )
        progress_table = self.table(ARRIVAL_PROGRESS)
        delivery_tracker = self.deliveries and DeliveryTracker.at(
            load.run_time, self.deliveries, progress_table
        )
        dependencies = {
            model: [dep for dep in model.needs(load) if dep in models_to_load]
            for model in models_to_load
        }
        bucket_count = self._buckets(
            models_to_load, Inputs(self.sources, load, arrivals=delivery_tracker)
        )
        write_counts = {}
        for model in TopologicalSorter(dependencies).static_order():
            unselected_deps = [
                dep for dep in model.needs(load) if dep not in models_to_load
            ]
            stored_deps = unselected_deps if upstream is Upstream.STORED else []
            tables = {
                other: self.table(other.table)
                for other in (*models_to_load, *stored_deps)
            }
            tables[model] = replace(tables[model], first_buckets=bucket_count)
            inputs = Inputs(
                self.sources, load, stored=tables, arrivals=delivery_tracker
            )
            if not (full_refresh and model in models):
                inputs = _get_incremental_inputs(inputs, tables[model])
            settings = (
                get_parallelism_settings(self.spark, bucket_count)
                if model.table.bucket_by
                else {}
            )
            with configured(self.spark, settings):
                write_counts[model] = _load_model(
                    model, inputs, _compute_next_horizon(inputs, stored_deps), audit
                )
            on_stored(model)
        return write_counts

    def compact(self, specs: Iterable[TableSpec]) -> list[str]:
        """Compact the tables without changing their data and return the superseded folders.

        Each table is replaced atomically, so an interruption leaves all tables readable and intact.
        """
        tables = [self.table(spec) for spec in specs]
        for table in tables:
            table.compact()
        return [folder for table in tables for folder in table.superseded_folders()]

    def check(self, checks: Sequence[Check]) -> DataFrame:
        """Run the checks and return one result row each. The tables must already be loaded."""
        read_table = cache(lambda spec: self.table(spec).required().read())
        return run_checks(self.spark, checks, read_table)

    def test(self, models: Sequence[Model]) -> DataFrame:
        """Run all checks declared by the models and persist the results in the warehouse."""
        results_table = self.table(TEST_RESULTS)
        results_table.replace(
            self.check([check for model in models for check in model.checks()])
        )
        return results_table.read()

    def _buckets(self, models: Sequence[Model], inputs: Inputs) -> int:
        """Choose the bucket count for new tables from existing tables, or else from source size."""
        bucketed_models = [model for model in models if model.table.bucket_by]
        if not bucketed_models:
            return 0
        if existing_bucket_count := get_max_bucket_count(self.spark, self.folder):
            return choose_bucket_count(self.spark, existing_bucket_count)
        required_models = include_upstream_models(bucketed_models, inputs.load)
        sources = {
            source for model in required_models for source in model.grows_with(inputs)
        }
        return choose_bucket_count(self.spark, n_rows=sum(map(inputs.size, sources)))


def include_upstream_models(models: Iterable[Model], load: Load) -> list[Model]:
    """Return the models together with their transitive dependencies."""
    resolved: dict[Model, None] = {}
    for model in models:
        resolved |= dict.fromkeys(
            [*include_upstream_models(model.needs(load), load), model]
        )
    return list(resolved)


def _get_incremental_inputs(inputs: Inputs, table: StoredTable) -> Inputs:
    """Return the inputs for an incremental load into the table."""
    if not table.exists():
        return inputs
    horizon = table.horizon()
    if horizon is not None and horizon > inputs.load.run_time:
        raise WarehouseError(f"{table.spec.name} is already loaded up to {horizon}")
    # An empty table gets a full load, regardless of the horizon recorded by earlier loads.
    return replace(inputs, horizon=None if table.is_empty() else horizon, target=table)


def _load_model(
    model: Model, inputs: Inputs, horizon: datetime | None, is_audited: bool
) -> Counter:
    start_time = time.monotonic()
    table = replace(inputs.stored[model], run_time=inputs.load.run_time)
    if not model.has_input(inputs):
        return (
            Counter()
            if inputs.target
            else table.replace(table.spec.schema.frame(table.spark))
        )
    audit = LoadAudit(table, model.checks()) if is_audited else None
    if inputs.horizon is None or model.has_news(inputs):
        write_counts = model.store(audit.table if audit else table, inputs, horizon)
    else:
        write_counts = table.advance(horizon)
    if audit:
        audit.record(write_counts, replace(table, spec=LOAD_AUDIT))
    log_args = (
        table.spec.name,
        time.monotonic() - start_time,
        write_counts[INSERT],
        write_counts[UPDATE],
    )
    log.info("loaded %s in %.1f s: %d rows inserted, %d updated", *log_args)
    return write_counts


def _compute_next_horizon(
    inputs: Inputs, stored_deps: Sequence[Model]
) -> datetime | None:
    """Return the next horizon (high watermark), capped by stored dependencies that receive input.

    A model is only as up to date as those dependencies. Backfills do not advance the horizon.
    """
    horizons = {
        model: inputs.stored[model].required().horizon() for model in stored_deps
    }
    upper_bounds = [
        horizon for model, horizon in horizons.items() if model.has_input(inputs)
    ]
    if not inputs.load.active or None in upper_bounds:
        return inputs.horizon
    return min([inputs.load.run_time, *upper_bounds])
