"""Materialize intermediate tables in the cluster's shared storage to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger import files
from seqledger.session import configured, configure_session

Materializer = Callable[[DataFrame], DataFrame]

# With a few numeric columns per row, a broadcast of this many rows stays well under 100 MB.
MAX_BROADCAST_ROWS = 1_000_000

_STEP_SETTINGS = {
    # Once a step's result is written, its shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A Python worker holds several copies of a batch in memory while processing it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames for the duration of the ``with`` block."""
    with files.passing_folder(configure_session(spark), label) as temp_dir:
        yield partial(_materialize, spark, temp_dir)


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame for the lifetime of the Spark application."""
    return _materialize(
        rows.sparkSession, files.create_scratch_dir(rows.sparkSession, label), rows
    )


def broadcast_if_small(rows: DataFrame, weight: str = "1") -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if small; larger ones use a shuffle join.

    ``weight`` is a SQL expression for each row's size, as an equivalent number of narrow rows.
    """
    (weighted_count,) = rows.selectExpr(f"coalesce(sum({weight}), 0)").first()
    return F.broadcast(rows) if weighted_count <= MAX_BROADCAST_ROWS else rows


def _materialize(spark: SparkSession, parent: str, rows: DataFrame) -> DataFrame:
    path = f"{parent}/{uuid.uuid4().hex}"
    with configured(spark, _STEP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))
