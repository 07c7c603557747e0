"""Temporary warehouses and the load schedule that jobs replay against them."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seqledger.catalog import MODELS
from seqledger.errors import WarehouseError
from seqledger.files import create_scratch_dir
from seqledger.functions.sql import literal
from seqledger.operators.joins import union_all
from seqledger.plans.load import Inputs, Load
from seqledger.plans.model import Model
from seqledger.plans.warehouse import Upstream, Warehouse
from seqledger.sources.tables import Sources
from seqledger.vault.links import Link
from seqledger.vault.satellite import Satellite

# Load schedule: initial load at go-live, catch-up on all later data, then legacy index backfill.
GO_LIVE_TIME = datetime(2025, 1, 1)
MONTH_END_TIME = datetime(2025, 2, 1)
CATCH_UP_TIME = datetime(2025, 5, 1)
BACKFILL_TIME = datetime(2025, 5, 2)

GO_LIVE = Load(GO_LIVE_TIME, legacy=True)
GO_LIVE_WITHOUT_LEGACY = Load(GO_LIVE_TIME)
CATCH_UP = Load(CATCH_UP_TIME, open_ended=True)
BACKFILL = Load(BACKFILL_TIME, legacy=True, active=False)
FULL_LOAD = Load(CATCH_UP_TIME, legacy=True, open_ended=True)


def create_temp_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """Create an empty warehouse that exists for the lifetime of the Spark application."""
    return Warehouse(create_scratch_dir(spark, "warehouse"), Sources(spark, source_dir))


def replay_loads(
    spark: SparkSession,
    source_dir: str,
    models: Sequence[Model],
    loads: Sequence[Load] = (GO_LIVE, CATCH_UP),
    upstream: Upstream = Upstream.DERIVE,
) -> Warehouse:
    """Run the loads in order for the given models and return the resulting temporary warehouse."""
    warehouse = create_temp_warehouse(spark, source_dir)
    for load in loads:
        warehouse.run(models, load, upstream)
    return warehouse


def build_preview_inputs(
    spark: SparkSession, source_dir: str, load: Load = FULL_LOAD
) -> Inputs:
    """Build inputs that compute any model as a single initial load, without writing it."""
    return Inputs(Sources(spark, source_dir), load)


def build_vault_inputs(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None,
    load: Load = FULL_LOAD,
) -> Inputs:
    """Like ``build_preview_inputs``, but read stored models from ``warehouse_dir`` if given."""
    inputs = build_preview_inputs(spark, source_dir, load)
    if warehouse_dir is None:
        return inputs
    warehouse = Warehouse(warehouse_dir, inputs.sources)
    tables = {model: warehouse.table(model.table) for model in MODELS}
    existing_tables = {
        model: table for model, table in tables.items() if table.exists()
    }
    if not existing_tables:
        raise WarehouseError(f"{warehouse_dir} has never been loaded")
    return replace(inputs, stored=existing_tables)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a column that labels each row with its key in ``dfs``."""
    return union_all(
        df.selectExpr(f"{literal(label)} AS {label_column}", "*")
        for label, df in dfs.items()
    )


def read_stored_hashes(
    warehouse: Warehouse, satellites: Sequence[Satellite], links: Sequence[Link]
) -> DataFrame:
    """Return the hashes and load timestamp of every row in the given satellites and links."""

    def read_hashes(model: Model, hash_key: str, *change_exprs: str) -> DataFrame:
        df = warehouse.read(model).selectExpr(hash_key, *change_exprs, "load_datetime")
        return df.toDF("hash_key", "hash_diff", "cdc_timestamp", "load_datetime")

    satellite_dfs = {
        sat.table.name: read_hashes(
            sat, sat.parent.hash_key, "hash_diff", "cdc_timestamp"
        )
        for sat in satellites
    }
    null_exprs = ("string(NULL)", "CAST(NULL AS timestamp_ntz)")
    link_dfs = {
        link.table.name: read_hashes(link, link.hash_key, *null_exprs) for link in links
    }
    return union_with_label("model", satellite_dfs | link_dfs)
