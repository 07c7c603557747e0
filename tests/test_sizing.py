"""Tests that load parallelism scales with source size, keeping task size bounded."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from seqledger import Inputs, Load, select
from seqledger.plans.model import ComputedModel
from seqledger.storage import layout
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_OBJECT
from tests.site import WarehouseHarness, day, object_change


@pytest.fixture(autouse=True)
def small_buckets(monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_BUCKET", 25, raising=False)


def add_objects(site: WarehouseHarness, count: int) -> None:
    site.add(
        "object_changes", *(object_change(str(name), day(1)) for name in range(count))
    )


def count_data_files(site: WarehouseHarness, model_name: str) -> int:
    return len(site.warehouse.read(*select([model_name])).inputFiles())


def count_load_tasks(
    site: WarehouseHarness, transform: Callable[[DataFrame], DataFrame]
) -> int:
    """Count the tasks that run a transform between the object change feed and a bucketed table."""

    def compute(inputs: Inputs) -> DataFrame:
        transformed_df = transform(inputs.changes("object_changes"))
        return transformed_df.selectExpr("object_key", "spark_partition_id() AS task")

    spec = layout.TableSpec(
        "tasks", Schema("object_key, task int"), ("object_key",), "object_key"
    )
    model = ComputedModel(spec, compute, upstream=(HUB_OBJECT,))
    site.warehouse.run([model], Load(day(1)))
    return site.warehouse.read(model).select("task").distinct().count()


@pytest.mark.parametrize(("n_objects", "buckets"), [(101, 8), (300, 12)])
def test_bucket_count_scales_with_feed_and_is_reused_by_later_tables(
    site, n_objects, buckets
):
    add_objects(site, n_objects)
    site.load("sat_object_current", day(1))
    add_objects(site, n_objects)
    site.load("hub_object", day(1))
    for name in ("sat_object_history", "sat_object_current", "hub_object"):
        assert (count_data_files(site, name), len(site.stored(name))) == (
            buckets,
            n_objects,
        )


def test_bucket_count_accounts_for_later_backfill(site):
    add_objects(site, 1)
    legacy_rows = ({"id": i, "bucket": "old", "object_key": str(i)} for i in range(250))
    site.add("legacy_objects", *legacy_rows)
    site.load("hub_object", day(1))
    site.load("sat_object_legacy", day(2), legacy=True, active=False)
    assert count_data_files(site, "sat_object_legacy") == 12


def test_input_splits_scale_with_feed_size(spark, site, configure):
    configure({"spark.sql.files.openCostInBytes": "0"})
    for _ in range(16):
        add_objects(site, 25)
    assert count_load_tasks(site, lambda changes: changes) == 16
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_shuffle_partitions_scale_with_feed_size(spark, site, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    add_objects(site, 400)
    assert (
        count_load_tasks(site, lambda changes: changes.groupBy("object_key").count())
        == 16
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
