"""Write feeds to the landing zone. The file feed is partitioned by year, month and day."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger import files
from seqledger.functions.cells import strict_date
from seqledger.functions.sql import literal
from seqledger.operators.affected import AffectedRows
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.sources.schemas import LANDING_PARTITION_COLUMNS, OBJECT_CHANGES

LANDING_DATE = strict_date("concat(partition_0, '-', partition_1, '-', partition_2)")
# Value of all three partition columns for records without a valid landing date.
UNDATED_PARTITION = "undated"

# Allow for clock skew between the database and the landing zone around midnight.
CLOCK_SKEW_MARGIN = timedelta(days=1)

# Each block covers 64 consecutive sequence numbers, with one bit per number in its bitmap.
_BITMAP_BLOCK = "shiftright(change_seq, 6) AS change_block"
_BITMAP_MASK = "shiftleft(1L, int(change_seq & 63))"


def land_records(records: DataFrame, folder: str) -> None:
    """Append a delivery of any feed to a folder, skipping changes that have already landed."""
    spark = records.sparkSession
    if files.exists(spark, folder):
        records = exclude_landed_records(
            records, spark.read.schema(records.schema).parquet(folder)
        )
    records.write.mode("append").parquet(folder, compression=files.COMPRESSION)


def land_changes(changes: DataFrame, folder: str) -> None:
    """Append file feed changes to date partitions, skipping those that have already landed."""
    spark = changes.sparkSession
    partition_columns = LANDING_PARTITION_COLUMNS.names
    if files.exists(spark, folder):
        (start_date,) = changes.selectExpr(f"min({LANDING_DATE})").first()
        changes = exclude_landed_records(
            changes, _prune_partitions_before(read_landed(spark, folder), start_date)
        )
    has_date = F.expr(LANDING_DATE).isNotNull()
    partition_values = {
        name: F.when(has_date, F.col(name)).otherwise(UNDATED_PARTITION)
        for name in partition_columns
    }
    rebalanced = changes.withColumns(partition_values).hint(
        "rebalance", *partition_columns
    )
    rebalanced.write.partitionBy(*partition_columns).mode("append").parquet(
        folder, compression=files.COMPRESSION
    )


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all partitions of the file feed using the declared schema."""
    return spark.read.schema(OBJECT_CHANGES.ddl).parquet(folder)


def filter_changes_after(changes: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return changes committed strictly after ``watermark``, or all changes if it is None."""
    if watermark is None:
        return changes
    start_date = watermark.date() - CLOCK_SKEW_MARGIN
    return _prune_partitions_before(changes, start_date).where(
        f"cdc_timestamp > {literal(watermark)}"
    )


def _prune_partitions_before(landed: DataFrame, start_date: date | None) -> DataFrame:
    """Keep partitions on or after ``start_date``, plus the undated partition.

    The three partition columns are compared as one date, so pruning works across month and year
    boundaries and no files from earlier dates are opened.
    """
    return landed.where(
        f"{LANDING_DATE} IS NULL OR {LANDING_DATE} >= {literal(start_date)}"
    )


def exclude_landed_records(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Drop records whose ``change_seq`` has already landed.

    Landed sequence numbers are aggregated into bitmaps and broadcast. The incoming records are
    shuffled only if they span too many blocks to broadcast.
    """
    blocks = aggregate(records, [_BITMAP_BLOCK], "min(change_seq) AS change_seq")
    affected = AffectedRows.by(blocks, "change_block", rising="change_seq")
    candidates = affected.among(
        landed.where(affected.reach).selectExpr("change_seq", _BITMAP_BLOCK)
    )
    bitmaps = aggregate(
        candidates, ["change_block"], f"bit_or({_BITMAP_MASK}) AS landed_bits"
    )
    bitmaps = (
        F.broadcast(bitmaps) if affected.is_small else prepare_for_skew_join(bitmaps)
    )
    joined = records.selectExpr("*", _BITMAP_BLOCK).join(
        bitmaps, "change_block", "left"
    )
    return joined.where(f"coalesce(landed_bits & {_BITMAP_MASK}, 0) = 0").select(
        *records.columns
    )
