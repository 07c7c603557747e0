"""Resumable corpus pipelines, with stage checkpoints that persist across Spark applications.

Each stage has a numbered directory with one subdirectory per attempt. An attempt is reused only if
Spark marked it successful and its input is unchanged. Nothing is overwritten or deleted.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from seqledger import files
from seqledger.llm.corpus import read_table, get_table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run the stages in order on ``documents`` and return their checkpointed outputs by name.

    A rerun resumes from the first incomplete stage. If any table file in the corpus directory has
    changed, all stages run again. Stages are identified only by position and name, so changing a
    stage's code requires a new name or a new ``output_dir``.
    """
    docs = read_table(spark, corpus_dir, "documents")
    input_version = _fingerprint_corpus(spark, corpus_dir)
    results = {}
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"{output_dir}/{stage_number}_{name}"
        input_hash = hashlib.sha256(input_version.encode()).hexdigest()[:16]
        completed_attempts = files.list_completed_subdirs(spark, stage_dir)
        attempt = next(
            (subdir for subdir in completed_attempts if subdir.startswith(input_hash)),
            None,
        )
        if attempt is None:
            attempt = f"{input_hash}_{uuid.uuid4().hex[:8]}"
            writer = stage(spark, docs, corpus_dir).write
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(f"{stage_dir}/{attempt}", compression="zstd")
        _log.info("the result of %s is in %s/%s", name, stage_dir, attempt)
        docs = spark.read.parquet(files.escape_glob(f"{stage_dir}/{attempt}"))
        input_version = attempt
        results[name] = docs
    return results


def _fingerprint_corpus(spark: SparkSession, corpus_dir: str) -> str:
    """Hash the paths, sizes and modification times of the table files without opening them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load(get_table_path(files.escape_glob(corpus_dir), "*"))
    return str(
        listing.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[
            0
        ]
    )
