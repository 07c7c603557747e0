"""Hadoop file system utilities and shared scratch directory management."""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from seqledger.errors import WarehouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The data is mostly hex hashes and ids, which compress poorly with the default Snappy codec.
COMPRESSION = "zstd"


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def escape_glob(location: str) -> str:
    """Escape glob metacharacters, since Spark treats input paths as glob patterns."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's files and subdirectories."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def list_completed_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*/_SUCCESS"
    )
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def list_completed_subdir_contents(
    spark: SparkSession, folder: str, names: str
) -> dict[str, list[str]]:
    """Map each completed subdirectory matching ``names`` to its entries, using one glob call."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{names}/*"
    )
    contents = defaultdict(list)
    for path in sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ):
        *_, name, entry = path.split("/")
        contents[name].append(entry)
    return {
        name: entries for name, entries in contents.items() if "_SUCCESS" in entries
    }


def find_latest_completed_dirs(
    spark: SparkSession, folder: str, names: str
) -> list[str]:
    """Return the name of each subdirectory's last completed child matching ``names``, by sort order."""
    file_system, pattern = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/*/{names}/_SUCCESS"
    )
    markers = sorted(
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    )
    return list(dict(marker.split("/")[-3:-1] for marker in markers).values())


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to the directory, as Spark does after a successful write."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    file_system.create(marker, False).close()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory under the shared checkpoint directory, to be deleted on application exit."""
    folder = f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a directory from ``create_scratch_dir`` and delete it when the context exits."""
    folder = create_scratch_dir(spark, label)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as temporary Parquet so later joins get accurate size statistics."""
    folder = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode defaults to a temp dir."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = context.getCheckpointDir()
    if current_dir is None:
        if configured_dir is None and not is_local(spark):
            raise WarehouseError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="seqledger-")
        )
    return configured_dir or context.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
