"""Table specifications and physical file layout: bucketing, clustering and sort order."""

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger import files
from seqledger.errors import WarehouseError
from seqledger.functions.sql import literal
from seqledger.session import configure_session
from seqledger.storage.schema import Schema

BUCKETS_SETTING = "spark.seqledger.buckets"
# A single task sorts an entire bucket, up to three times. This many rows need about 250 MB.
ROWS_PER_BUCKET = 250_000

# Metadata columns added to every stored row. The last two are partition columns.
BATCH_COLUMN = "write_batch"
CHANGE_COLUMNS = Schema("changed_columns", BATCH_COLUMN, "change_type")

# Hashes have no repeating patterns to compress, so higher zstd levels only add write time.
FILE_OPTIONS = {
    "compression": files.COMPRESSION,
    "parquet.compression.codec.zstd.level": "1",
}

# Join keys include columns besides the bucket column, which by default would trigger a shuffle.
COLOCATED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# By default, Spark uses a bucketed scan only for a join or an aggregation.
BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}
# Checkpointing an adaptive (AQE) plan loses its output partitioning.
BUCKETED_CHECKPOINT_SETTINGS = BUCKETED_SCAN_SETTINGS | {
    "spark.sql.adaptive.enabled": "false"
}

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, key and file layout.

    ``bucket_by`` is the key column by which Spark buckets and sorts the table. Identically bucketed
    tables can be joined and grouped on that column without a shuffle. ``arrives_bucketed`` means
    incoming rows are already partitioned by bucket, so the write needs no shuffle either.

    ``cluster_by`` colocates equal values in one file, splitting skewed values across several.
    ``sort_by`` adds a secondary sort within each file. ``descending_by`` instead sorts globally,
    nulls last. ``key_repeats`` marks a history table that allows multiple rows per key.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    bucket_by: str | None = None
    arrives_bucketed: bool = False
    cluster_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    descending_by: tuple[str, ...] = ()
    key_repeats: bool = False

    def __post_init__(self) -> None:
        if self.bucket_by not in (None, *self.key):
            raise WarehouseError(
                f"{self.name} can only be bucketed by a column of its key"
            )

    @property
    def order(self) -> list[Column | str]:
        """The sort order of rows within a file."""
        leading_columns = [self.bucket_by] if self.bucket_by else self.cluster_by
        return [
            *map(F.desc_nulls_last, self.descending_by),
            *leading_columns,
            *self.sort_by,
        ]

    def distribute(self, df: DataFrame, buckets: int, is_bucketed: bool) -> DataFrame:
        """Repartition rows for writing. Set ``is_bucketed`` if already partitioned by bucket."""
        if self.bucket_by and (is_bucketed or self.arrives_bucketed):
            # Spark skips this shuffle if the rows are already in the same number of buckets.
            return df.repartition(buckets, self.bucket_by)
        if self.bucket_by:
            return df.hint("rebalance", buckets, self.bucket_by)
        if self.descending_by:
            return df.repartitionByRange(*self.order)
        return df.hint("rebalance", *self.cluster_by) if self.cluster_by else df


def choose_bucket_count(spark: SparkSession, present: int = 0, n_rows: int = 0) -> int:
    """Return the bucket count for a full write. Only ``BUCKETS_SETTING`` overrides ``present``.

    A new table defaults to the shuffle partition count, capped at the core count in local mode.
    If that is too few for ``n_rows``, the smallest sufficient multiple is used.
    """
    default_buckets = int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    if files.is_local(spark):
        default_buckets = min(default_buckets, spark.sparkContext.defaultParallelism)
    default_buckets *= max(1, math.ceil(n_rows / (default_buckets * ROWS_PER_BUCKET)))
    return int(spark.conf.get(BUCKETS_SETTING, None) or present or default_buckets)


def get_parallelism_settings(spark: SparkSession, buckets: int) -> dict[str, str]:
    """Return settings that give the stages before a bucketed write at least one task per bucket.

    These stages sort the same rows as the write, and on-disk split size is a poor proxy for that.
    """
    current_settings = {
        _MIN_SCAN_PARTITIONS_SETTING: spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism,
        _SHUFFLE_PARTITIONS_SETTING: spark.conf.get(_SHUFFLE_PARTITIONS_SETTING),
    }
    return {
        name: str(buckets)
        for name in current_settings
        if int(current_settings[name]) < buckets
    }


def register_external_table(
    spark: SparkSession, spec: TableSpec, folder: str, buckets: int
) -> str:
    """Register the folder as an external table and return its name. Bucketing needs the catalog."""
    options = (
        f"{literal(name)} {literal(value)}" for name, value in FILE_OPTIONS.items()
    )
    definition = f"""({(spec.schema + CHANGE_COLUMNS).ddl}) USING parquet
        OPTIONS ({", ".join(options)})
        PARTITIONED BY ({BATCH_COLUMN}, change_type)
        CLUSTERED BY ({spec.bucket_by}) SORTED BY ({", ".join(spec.order)}) INTO {buckets} BUCKETS
        LOCATION {literal(files.qualify_path(spark, folder))}"""
    name = f"{spec.name}_{hashlib.sha256(definition.encode()).hexdigest()[:16]}"
    configure_session(spark, COLOCATED_JOIN_SETTINGS).sql(
        f"CREATE TABLE IF NOT EXISTS {name} {definition}"
    )
    return name
