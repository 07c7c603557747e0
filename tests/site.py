"""Test helpers for appending to source tables and loading them into a warehouse incrementally."""

import hashlib
import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seqledger import Load, Sources, Upstream, Warehouse, select
from seqledger.sources.schemas import REQUIRED_SOURCES, SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_month: int, hour: int = 0) -> datetime:
    return datetime(2025, 1, day_of_month, hour)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def job_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    ids += sc.statusTracker().getJobIdsForGroup(group_id)


def count_shuffles(spark: SparkSession, func: Callable[[], object]) -> int:
    """Return the number of shuffles Spark registers while running `func`."""
    next_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId
    start_id = next_shuffle_id()
    func()
    return next_shuffle_id() - start_id - 1


def write_source(path: Path, source: str, records: Sequence[dict]) -> None:
    """Write one Parquet file for a source table, filling missing columns with nulls."""
    types = SOURCE_SCHEMAS[source].types
    assert all(record.keys() <= types.keys() for record in records)
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


class WarehouseHarness:
    """Test harness that manages Parquet source directories and a warehouse loaded from them."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.source_dir = base_dir / "sources"
        self.warehouse = Warehouse(
            str(base_dir / "warehouse"), Sources(spark, str(self.source_dir))
        )
        self._numbers = itertools.count(1)
        for source in REQUIRED_SOURCES:
            self.add(source)

    def add(self, source: str, *records: dict) -> None:
        """Append records to a source table as a new Parquet file."""
        if source.endswith("_changes"):
            records = self.numbered(records)
        relative_path = f"{source}.parquet/{next(self._numbers)}.parquet"
        write_source(self.source_dir / relative_path, source, records)

    def numbered(self, records: Sequence[dict]) -> list[dict]:
        """Default each CDC record's `change_seq` to the next sequence number and `op` to insert."""
        return [
            {"change_seq": next(self._numbers), "op": "I", **change}
            for change in records
        ]

    def source(self, name: str) -> DataFrame:
        return self.warehouse.sources.reopened().read(name)

    def load(
        self,
        names: str,
        run_time: datetime,
        upstream: Upstream = Upstream.LOAD,
        full_refresh: bool = False,
        **load_options,
    ) -> None:
        load = Load(run_time, **load_options)
        self.warehouse.run(select(names.split()), load, upstream, full_refresh)

    def stored(self, name: str, *columns: str) -> list[tuple]:
        return rows(self.warehouse.read(*select([name])), *columns)


def record(source_table: str, record_id: str, committed: datetime, **columns) -> dict:
    """Build a record for a multi-table CDC feed."""
    return dict(
        source_table=source_table,
        record_id=record_id,
        cdc_timestamp=committed,
        **columns,
    )


def object_change(object_key: str, committed: datetime, **columns) -> dict:
    """Build an S3 object CDC record, defaulting to a Created event for the current version."""
    return {
        "s3_object_id": "row",
        "bucket": "main",
        "object_key": object_key,
        "version_id": "v1",
        "event_type": "Created",
        "is_current_state": "true",
        "cdc_timestamp": committed,
        "event_time": committed,
        "partition_0": f"{committed:%Y}",
        "partition_1": f"{committed:%m}",
        "partition_2": f"{committed:%d}",
        **columns,
    }
