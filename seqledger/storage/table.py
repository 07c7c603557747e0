"""Warehouse tables stored as Parquet files, partitioned by write *batch*.

A batch holds only the rows its load inserted or updated, so it is also that load's change set.
It is committed once its ``_SUCCESS`` marker exists, and existing files are never modified. Updates
are merged on read by key until compaction. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqledger import files
from seqledger.errors import WarehouseError
from seqledger.functions.sql import is_in
from seqledger.operators.affected import AffectedRows
from seqledger.operators.upserts import (
    INSERT,
    UPDATE,
    build_insert_changes,
    build_update_mapping,
    build_upsert_changes,
)
from seqledger.session import configured
from seqledger.storage.layout import (
    BATCH_COLUMN,
    CHANGE_COLUMNS,
    BUCKETED_CHECKPOINT_SETTINGS,
    FILE_OPTIONS,
    BUCKETED_SCAN_SETTINGS,
    TableSpec,
    choose_bucket_count,
    register_external_table,
)

# Full and compacted batches supersede all earlier batches.
FULL = "full"
COMPACTED = "compacted"
CHANGES = "changes"
_TIME_FORMAT, _NO_TIME = "%Y%m%d%H%M%S.%f", "none"
_RUN_STAMP = f"nullif(split_part({BATCH_COLUMN}, '_', 3), '{_NO_TIME}')"
_RUN_TIME = f"to_timestamp_ntz({_RUN_STAMP}, 'yyyyMMddHHmmss.SSSSSS')"
_CHANGE_COUNT_EXPRS = tuple(
    f"count_if(change_type = '{op}') AS {op}" for op in (INSERT, UPDATE)
)


class Batch(NamedTuple):
    """A committed write, named ``number_kind_runtime_horizon_buckets_schema_attempt``."""

    name: str
    number: int
    kind: str
    run_time: datetime | None
    horizon: datetime | None
    buckets: int
    schema_checksum: str
    change_types: list[str]

    @classmethod
    def of(cls, folder_name: str, entries: list[str]) -> Batch:
        name = folder_name.removeprefix(f"{BATCH_COLUMN}=")
        number, kind, *timestamps, buckets, checksum, _ = name.split("_")
        times = (
            None if ts == _NO_TIME else datetime.strptime(ts, _TIME_FORMAT)
            for ts in timestamps
        )
        change_types = [op for op in (INSERT, UPDATE) if f"change_type={op}" in entries]
        return cls(
            name, int(number), kind, *times, int(buckets), checksum, change_types
        )


def get_max_bucket_count(spark: SparkSession, warehouse_folder: str) -> int:
    """Return the highest current bucket count of any warehouse table, or 0 if none is bucketed."""
    latest_dirs = files.find_latest_completed_dirs(
        spark, warehouse_folder, f"{BATCH_COLUMN}=*"
    )
    return max((Batch.of(name, []).buckets for name in latest_dirs), default=0)


@dataclass(frozen=True)
class StoredTable:
    """Reads and writes a single table under a warehouse folder.

    Every write takes a ``horizon``: the high-water mark up to which the table is complete. It is
    committed atomically with the rows, so a restarted load resumes exactly where the data ends. A
    write belongs to the load at ``run_time``, which defaults to its horizon. It returns the insert
    and update counts and the SQL aggregates in ``measures``, all observed during the write.
    ``first_buckets``, if set, is the bucket count for a bucketed table's initial write.
    """

    spark: SparkSession
    warehouse_folder: str
    spec: TableSpec
    run_time: datetime | None = None
    measures: Sequence[str] = ()
    first_buckets: int = 0

    @property
    def folder(self) -> str:
        return f"{self.warehouse_folder}/{self.spec.name}"

    def exists(self) -> bool:
        return bool(self._batches())

    def required(self) -> StoredTable:
        """Return this table, raising if it is missing so it cannot be mistaken for an empty one."""
        if not self.exists():
            raise WarehouseError(f"{self.folder} has never been loaded")
        return self

    def is_empty(self) -> bool:
        return not any(batch.change_types for batch in self._live())

    def has_changed(
        self, since: datetime, by: Sequence[str] = (INSERT, UPDATE)
    ) -> bool:
        """Return whether a load run at or after ``since`` may have made changes of a type in ``by``."""
        return any(
            {*by} & {*batch.change_types} or batch.kind == FULL
            for batch in self._live(since)
        )

    def was_loaded_at(self, run_time: datetime) -> bool:
        return any(batch.run_time == run_time for batch in self._batches())

    def horizon(self) -> datetime | None:
        """Return the high-water mark of the latest write."""
        batches = self._batches()
        return batches[-1].horizon if batches else None

    def read(
        self, since: datetime | None = None, among: AffectedRows | None = None
    ) -> DataFrame:
        """Read current rows, optionally filtered by minimum run time (``since``) or keys (``among``)."""
        batches = self._live(since)
        scanned_df = self._scan(batches)
        df = among.among(scanned_df) if among else scanned_df
        if any(UPDATE in batch.change_types for batch in batches[1:]):
            updates_df = scanned_df.where(f"change_type = '{UPDATE}'").alias("later")
            key_condition = " AND ".join(
                f"later.{name} = earlier.{name}" for name in self.spec.key
            )
            is_superseded = F.expr(
                f"{key_condition} AND later.{BATCH_COLUMN} > earlier.{BATCH_COLUMN}"
            )
            df = df.alias("earlier").join(updates_df, is_superseded, "left_anti")
        return df.selectExpr(*self.spec.schema.names)

    def placed(self, df: DataFrame, bucket_expr: str) -> DataFrame:
        """Repartition into the table's buckets by the SQL expression for a bucket column added later."""
        if not self.spec.bucket_by:
            return df
        last_batch = (self._batches() or [None])[-1]
        return df.repartition(
            (last_batch and last_batch.buckets) or self._buckets_due(last_batch),
            F.expr(bucket_expr),
        )

    def affected_by(
        self, df: DataFrame, *key: str, rising: str | None = None
    ) -> AffectedRows:
        """Like ``AffectedRows.by``, but co-partitioned with this table to join without a shuffle."""
        active_batches = (
            self._live() if self.spec.bucket_by in (key or df.columns) else []
        )
        if not (active_batches and active_batches[-1].buckets):
            return AffectedRows.by(df, *key, rising=rising)
        # In a self-join, a checkpoint loses its partitioning unless the bucket column is re-aliased.
        aliased_df = df.withMetadata(
            self.spec.bucket_by, {"buckets": active_batches[-1].buckets}
        )
        bucketed_df = aliased_df.repartition(
            active_batches[-1].buckets, self.spec.bucket_by
        )
        with configured(df.sparkSession, BUCKETED_CHECKPOINT_SETTINGS):
            return AffectedRows.by(bucketed_df, *key, rising=rising, bucketed=True)

    def inserted(self, since: datetime) -> DataFrame:
        """Return at least the rows inserted by loads run at or after ``since``, as first written."""
        df = self._scan(self._live(since)).where(f"change_type = '{INSERT}'")
        return df.selectExpr(*self.spec.schema.names)

    def change_sets(self) -> DataFrame:
        """Return each load's changes, with ``run_time``, ``change_type`` and ``changed_columns``."""
        load_batches = [
            batch._replace(buckets=0)
            for batch in self._batches()
            if batch.kind != COMPACTED
        ]
        return self._scan(load_batches).selectExpr(
            f"* EXCEPT ({BATCH_COLUMN})", f"{_RUN_TIME} AS run_time"
        )

    def advance(self, horizon: datetime | None) -> Counter:
        """Commit an empty batch to advance the high-water mark when a load has no rows to write."""
        return self._write(CHANGES, None, horizon)

    def replace(self, df: DataFrame, horizon: datetime | None = None) -> Counter:
        """Overwrite the table. This is also how changes to its spec are applied."""
        self.spec.schema.require(df, self.spec.name)
        return self._write(FULL, df, horizon)

    def append(self, df: DataFrame, horizon: datetime | None = None) -> Counter:
        """Append all rows to the table."""
        self._refuse_drift(df)
        return self._write(CHANGES, df, horizon)

    def append_unseen(
        self, df: DataFrame, horizon: datetime | None = None, rising: str | None = None
    ) -> Counter:
        """Append rows whose key is not yet stored, using null-safe key comparison.

        With a ``rising`` column (see ``AffectedRows``), only recent files are scanned.
        """
        self._refuse_drift(df)
        if self.is_empty():
            return self._write(CHANGES, df, horizon)
        incoming = self.affected_by(df, *self.spec.key, rising=rising)
        if not incoming.count:
            return self.advance(horizon)
        new_df = incoming.absent_from(self.read(), self.spec.key_repeats)
        return self._write_placed(CHANGES, new_df, horizon)

    def merge(
        self,
        df: DataFrame,
        horizon: datetime | None = None,
        update: Mapping[str, str] | None = None,
        when: str = "true",
    ) -> Counter:
        """Upsert rows by key. Keys must be unique and non-null.

        Matched rows are fully replaced by default; see ``build_upsert_changes`` for the options.
        """
        self._refuse_drift(df)
        if self.is_empty():
            return self._write(CHANGES, df, horizon)
        key = self.spec.key
        incoming = self.affected_by(df, *key)
        if not incoming.count:
            return self.advance(horizon)
        update = update or build_update_mapping(*self.spec.schema.without(*key).names)
        changes_df = build_upsert_changes(
            incoming.rows, self.read(among=incoming), key, update, when
        )
        return self._write_placed(CHANGES, changes_df, horizon)

    def compact(self, beyond: int = 1) -> None:
        """Compact the table if it has more than ``beyond`` non-empty batches or needs rebucketing."""
        active_batches = self._live()
        data_batches = [batch for batch in active_batches if batch.change_types]
        if len(data_batches) > beyond or (
            data_batches
            and active_batches[-1].buckets != self._buckets_due(active_batches[-1])
        ):
            df = self.read()
            self._refuse_drift(df)
            run_time = max(
                filter(None, (batch.run_time for batch in data_batches)), default=None
            )
            replace(self, run_time=run_time)._write_placed(
                COMPACTED, df, active_batches[-1].horizon
            )

    def superseded_folders(self) -> list[str]:
        """Return batch folders that only ``change_sets`` still reads. Cleanup is left to the owner."""
        superseded_batches = self._batches()[: -len(self._live())]
        return [self._folder_of(batch.name) for batch in superseded_batches]

    def _buckets_due(self, last_batch: Batch | None) -> int:
        current_buckets = (last_batch and last_batch.buckets) or self.first_buckets
        return (
            choose_bucket_count(self.spark, current_buckets)
            if self.spec.bucket_by
            else 0
        )

    def _folder_of(self, batch_name: str) -> str:
        return f"{self.folder}/{BATCH_COLUMN}={batch_name}"

    def _scan(self, batches: list[Batch]) -> DataFrame:
        schema = self.spec.schema + CHANGE_COLUMNS
        partitions = {
            batch.name: batch.change_types for batch in batches if batch.change_types
        }
        if not partitions:
            return schema.frame(self.spark)
        if not (self.spec.bucket_by and batches[0].buckets):
            folders = (files.escape_glob(self._folder_of(name)) for name in partitions)
            reader = self.spark.read.schema(schema.ddl).option("basePath", self.folder)
            return reader.parquet(*folders)
        table_name = register_external_table(
            self.spark, self.spec, self.folder, batches[0].buckets
        )
        partition_specs = (
            f"PARTITION ({BATCH_COLUMN}='{name}', change_type='{op}')"
            for name in partitions
            for op in partitions[name]
        )
        self.spark.sql(
            f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
        return self.spark.table(table_name).where(is_in(BATCH_COLUMN, partitions))

    def _write_placed(
        self, kind: str, df: DataFrame, horizon: datetime | None
    ) -> Counter:
        """Write rows that are already partitioned to match the table's buckets, if any."""
        return self._write(kind, df, horizon, True)

    def _write(
        self,
        kind: str,
        df: DataFrame | None,
        horizon: datetime | None,
        is_bucketed: bool = False,
    ) -> Counter:
        last_batch = (self._batches() or [None])[-1]
        buckets = (
            last_batch.buckets
            if last_batch and kind == CHANGES
            else self._buckets_due(last_batch)
        )
        times = (self.run_time or horizon, horizon)
        timestamps = (
            time.strftime(_TIME_FORMAT) if time else _NO_TIME for time in times
        )
        number = f"{last_batch.number + 1 if last_batch else 1:08d}"
        attempt_id = uuid.uuid4().hex[:8]
        batch_name = "_".join(
            [
                number,
                kind,
                *timestamps,
                str(buckets),
                self.spec.schema.checksum,
                attempt_id,
            ]
        )
        metrics = (
            Counter()
            if df is None
            else self._save(df, batch_name, buckets, is_bucketed)
        )
        files.write_success_marker(self.spark, self._folder_of(batch_name))
        return metrics

    def _save(
        self, changes_df: DataFrame, batch_name: str, buckets: int, is_bucketed: bool
    ) -> Counter:
        """Write a batch, observing metrics in the final stage so retried tasks count only once."""
        is_upsert = "change_type" in changes_df.columns
        observation = Observation()
        df = self.spec.distribute(changes_df, buckets, is_bucketed)
        df = df if is_upsert else build_insert_changes(df)
        # Adding the literals after observe() lets Spark skip sorting by the partition columns.
        df = df.observe(
            observation, *map(F.expr, (*_CHANGE_COUNT_EXPRS, *self.measures))
        ).selectExpr(
            *self.spec.schema.names,
            "changed_columns",
            f"'{batch_name}' AS {BATCH_COLUMN}",
            "change_type" if is_upsert else f"'{INSERT}' AS change_type",
        )
        if buckets:
            with configured(df.sparkSession, BUCKETED_SCAN_SETTINGS):
                df.write.insertInto(
                    register_external_table(self.spark, self.spec, self.folder, buckets)
                )
        else:
            writer = (
                df.drop(BATCH_COLUMN)
                .sortWithinPartitions("change_type", *self.spec.order)
                .write
            )
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            writer = writer.options(**FILE_OPTIONS)
            writer.parquet(self._folder_of(batch_name), partitionBy="change_type")
        return Counter(observation.get)

    def _refuse_drift(self, df: DataFrame) -> None:
        self.spec.schema.require(df, self.spec.name)
        active_batches = self._live()
        if active_batches and bool(active_batches[0].buckets) != bool(
            self.spec.bucket_by
        ):
            raise WarehouseError(
                f"{self.folder} is not bucketed as declared; refresh it in full"
            )
        for batch in active_batches:
            if (
                batch.change_types
                and batch.schema_checksum != self.spec.schema.checksum
            ):
                stored_df = self.spark.read.parquet(
                    files.escape_glob(self._folder_of(batch.name))
                )
                stored_df = stored_df.drop(*CHANGE_COLUMNS.names)
                self.spec.schema.require(stored_df, f"stored {self.spec.name}")

    def _batches(self) -> list[Batch]:
        listing = files.list_completed_subdir_contents(
            self.spark, self.folder, f"{BATCH_COLUMN}=*"
        )
        return [Batch.of(name, entries) for name, entries in listing.items()]

    def _live(self, since: datetime | None = None) -> list[Batch]:
        batches = self._batches()
        start = max(
            (i for i, batch in enumerate(batches) if batch.kind != CHANGES), default=0
        )
        since = since or datetime.min
        return list(
            dropwhile(lambda batch: (batch.run_time or since) < since, batches[start:])
        )
