"""Structured Streaming loaders that ingest a change feed from its landing folder."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seqledger.files import checkpointed
from seqledger.operators.affected import AffectedRows
from seqledger.operators.picking import aggregate
from seqledger.session import RUNTIME_SETTINGS, configure_session
from seqledger.sources.feeds import FeedId
from seqledger.sources.schemas import SOURCE_SCHEMAS
from seqledger.storage.layout import COLOCATED_JOIN_SETTINGS, TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

log = logging.getLogger(__name__)

# Streaming loaders write far more often than the nightly load, so they run their own compaction.
WRITES_BEFORE_COMPACTION = 100


class StreamingLoader(ABC):
    """Base class for incrementally updating a table from a feed's incoming Parquet files.

    Records can arrive weeks late, so there is no watermark. State is stored in tables rather than
    in Spark's state store, which cannot split a hot key. Each micro-batch filters the tables to its
    own keys before any shuffle and writes only changed rows. Processing is idempotent because Spark
    may replay a batch after a crash.
    """

    feed: str
    spec: TableSpec

    def __init__(self, spark: SparkSession, warehouse_folder: str):
        self.spark = configure_session(
            spark, RUNTIME_SETTINGS | COLOCATED_JOIN_SETTINGS
        )
        self.warehouse_folder = warehouse_folder
        self.table = StoredTable(spark, warehouse_folder, self.spec)
        self.tables = [self.table]

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch to the table. Must tolerate out-of-order and duplicate records."""

    def source(self, landing_folder: str, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""
        return self.stream(self.feed, landing_folder, files_per_batch)

    def stream(self, feed: str, folder: str, files_per_batch: int | None) -> DataFrame:
        """Read a feed's Parquet files from a folder as a stream."""
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS[feed].ddl)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    def start(
        self,
        landing_folder: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query from its checkpoint. Without an interval, stop once all files are read."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source(landing_folder, files_per_batch)
            .writeStream.foreachBatch(self._on_batch)
            .option(
                "checkpointLocation",
                f"{self.warehouse_folder}/progress/{self.spec.name}",
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_folder: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(landing_folder, files_per_batch=files_per_batch).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.absorb(batch_df)
        for table in self.tables:
            table.compact(beyond=WRITES_BEFORE_COMPACTION)
        log.info("%s absorbed batch %d", self.spec.name, batch_id)


def build_join_state_spec(
    spec: TableSpec, target: FeedId, referencing_schema: Schema
) -> TableSpec:
    """Build a join state spec. Each row has a join key and either a target ID or referencing columns."""
    schema = Schema(target.ref, target.name) + referencing_schema
    return TableSpec(f"{spec.name}_held", schema, key=schema.names)


class StreamingJoinLoader(StreamingLoader):
    """Base class for joining records to a ``target`` that may arrive before or long after them.

    A state table stores the required columns from both sides of the join. Each micro-batch reads it
    once, filtered to the batch's join keys, reprocesses those keys and appends any new state rows.
    """

    target: FeedId
    held_spec: TableSpec

    def __init__(self, spark: SparkSession, warehouse_folder: str):
        super().__init__(spark, warehouse_folder)
        self.held = StoredTable(spark, warehouse_folder, self.held_spec)
        self.tables.append(self.held)

    @abstractmethod
    def referring(self, batch_df: DataFrame) -> DataFrame:
        """Select the join key and state columns from the batch's referencing records."""

    @abstractmethod
    def revisit(self, resolved_df: DataFrame) -> None:
        """Update the table from all referencing rows of the affected keys, joined to each target ID."""

    def absorb(self, batch_df: DataFrame) -> None:
        join_key = self.target.ref
        id_column = self.target.name
        state_key = self.held_spec.key
        both_sides_df = self.referring(batch_df).unionByName(
            self.target.ids(batch_df), allowMissingColumns=True
        )
        affected = AffectedRows.by(
            both_sides_df.where(f"{join_key} IS NOT NULL"), join_key
        )
        stored_df = self.held.read(among=affected).selectExpr("*", "false AS is_new")
        combined_df = stored_df.unionByName(
            affected.rows.selectExpr("*", "true AS is_new")
        )
        state_df = checkpointed(
            aggregate(combined_df, state_key, "every(is_new) AS is_new")
        )
        ids_df = state_df.where(f"{id_column} IS NOT NULL").select(join_key, id_column)
        self.revisit(
            state_df.where(f"{id_column} IS NULL")
            .drop(id_column, "is_new")
            .join(ids_df, join_key)
        )
        self.held.append(state_df.where("is_new").drop("is_new"))
