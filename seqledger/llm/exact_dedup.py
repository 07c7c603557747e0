"""Exact deduplication of a growing corpus with Structured Streaming.

State is stored in RocksDB and never expires. For each digest, it holds the first document's id and
a locator (source file and row index), but not the text. When a document matches a known digest,
both texts are fetched by locator and compared byte for byte.

State is maintained by a streaming aggregation, so each task pre-aggregates its duplicates into one
row before accessing the state store. This avoids skew, even if one text is a third of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seqledger import files
from seqledger.functions.sql import is_in
from seqledger.llm.corpus import has_duplicate_ids, collapse_whitespace, select_texts
from seqledger.llm.workspace import broadcast_if_small, stored, workspace
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.session import configured
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable, TableSpec

_LANDING_SCHEMA = "doc_id long, text string"
# Select files by a 16-bit path hash to bound the size of the filter list.
_FILE_HASH_EXPR = "pmod(xxhash64({}), 65536)"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Otherwise each state partition preallocates megabytes of disk, even when nearly empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# One row per ingested record. On a hash collision, the full text is logged in rival_text.
_LOG_TABLE = TableSpec(
    "log", Schema("batch bigint, doc_id bigint, digest, first_id bigint, rival_text")
)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``DedupStream.verdicts`` for all documents as one batch, keeping the smallest id.

    Ids and null texts follow the rules in ``seqledger.llm.corpus``.
    """
    with files.passing_folder(docs.sparkSession, "landing") as temp_dir:
        select_texts(docs).write.parquet(f"{temp_dir}/documents", compression="zstd")
        return _run_dedup_stream_once(docs.sparkSession, f"{temp_dir}/documents")


def find_exact_duplicates_in_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """Like ``exact_duplicates``, but for Parquet files. Copies them only if ids are duplicated."""
    docs = spark.read.schema(_LANDING_SCHEMA).parquet(files.escape_glob(landing_path))
    return (
        exact_duplicates(docs)
        if has_duplicate_ids(docs)
        else _run_dedup_stream_once(spark, landing_path)
    )


def _run_dedup_stream_once(spark: SparkSession, landing_path: str) -> DataFrame:
    with files.passing_folder(spark, "dedup-state") as state_dir:
        stream = DedupStream(spark, landing_path, state_dir)
        stream.start().awaitTermination()
        return stored(stream.verdicts(), "verdicts")


@dataclass(frozen=True)
class DedupStream:
    """Deduplicates the Parquet file or directory ``landing``, with its state and log in ``folder``.

    Texts are duplicates if they are identical after collapsing whitespace; null is treated as
    empty. The first document to arrive is kept permanently, with ties within a micro-batch broken
    by the smallest ``doc_id``. Source files must not be moved or deleted, as the state references
    them.

    The digest is a prefix of the text's hex-encoded SHA-256. A shorter ``digest_length`` reduces
    state size without changing which documents are kept.
    """

    spark: SparkSession
    landing: str
    folder: str
    digest_length: int = 64

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Process available files and stop, or poll at ``trigger_interval`` (e.g. "1 hour")."""
        reader = self.spark.readStream.schema(_LANDING_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Both branches below reuse this shuffle, so each text is read and hashed only once.
        incoming_docs = (
            _with_locator(reader.parquet(_to_glob_pattern(self.landing)))
            .where("doc_id IS NOT NULL")
            .select(self._digest().alias("digest"), "doc_id", "locator")
            .repartition("locator")
        )
        first_occurrences = (
            incoming_docs.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(F.min(F.struct("arrived", "doc_id", "locator")).alias("first"))
            .selectExpr("digest", "first.doc_id", "first.locator", "true AS from_state")
        )
        writer = (
            first_occurrences.unionByName(
                incoming_docs.withColumn("from_state", F.lit(False))
            )
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/state")
            .foreachBatch(self._settle)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with configured(self.spark, _STATE_STORE_SETTINGS):
            return writer.start()

    def verdicts(self) -> DataFrame:
        """Return the deduplication result for each document processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Rows with
        a null id are dropped. Redelivered documents are counted once, but an id delivered with
        different texts has one row per text. Other input columns are ignored.
        """
        log = self._log.read()
        collisions = log.where("rival_text IS NOT NULL").drop("first_id")
        collision_first_ids = collisions.groupBy("rival_text").agg(
            F.min(F.struct("batch", "doc_id"))["doc_id"].alias("first_id")
        )
        group_members = (
            log.where("rival_text IS NULL")
            .unionByName(
                collisions.join(
                    prepare_for_skew_join(collision_first_ids), "rival_text"
                )
            )
            .selectExpr("doc_id", "first_id AS keep_id", "digest")
            .distinct()
        )
        group_sizes = group_members.groupBy("keep_id", "digest").agg(
            F.count("*").alias("group_size")
        )
        return group_members.join(
            prepare_for_skew_join(group_sizes), ["keep_id", "digest"]
        ).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )

    @property
    def _log(self) -> StoredTable:
        return StoredTable(self.spark, self.folder, _LOG_TABLE)

    def _digest(self) -> Column:
        return F.sha2(_normalised_text(), 256).substr(1, self.digest_length)

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Verify a micro-batch's digest matches and append its rows to the log.

        A replayed batch appends the same rows, which are deduplicated on read.
        """
        with workspace(self.spark, "dedup-batch") as materialize:
            # AQE is disabled in the micro-batch's session, so it cannot split a skewed digest.
            batch_rows = materialize(batch_df)
            first_occurrences = batch_rows.where("from_state").selectExpr(
                "digest", "doc_id AS first_id", "locator AS first_locator"
            )
            incoming_docs = materialize(
                batch_rows.where("NOT from_state").join(first_occurrences, "digest")
            )
            digest_matches = incoming_docs.where("locator <> first_locator")
            locators = digest_matches.selectExpr(
                "explode(array(locator, first_locator)) AS locator"
            )
            texts = materialize(self._fetch(materialize(locators.distinct())))
            checked_matches = (
                digest_matches.join(texts, "locator", "left")
                .join(
                    texts.toDF("first_locator", "first_text"), "first_locator", "left"
                )
                .withColumn("rival_text", _text_if_different())
            )
            log_entries = incoming_docs.where("locator = first_locator").unionByName(
                checked_matches, True
            )
            log_entries = log_entries.withColumn("batch", F.lit(batch_id).cast("long"))
            self._log.append(log_entries.select(*_LOG_TABLE.schema.names))

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised ``text`` at each ``locator``, pruning most unrelated files."""
        file_hashes = (
            locators.selectExpr(_FILE_HASH_EXPR.format("locator.file"))
            .distinct()
            .collect()
        )
        file_filter = is_in(
            _FILE_HASH_EXPR.format("_metadata.file_path"),
            [file_hash for (file_hash,) in file_hashes],
        )
        source_docs = self.spark.read.schema(_LANDING_SCHEMA).parquet(
            files.escape_glob(self.landing)
        )
        locator_hashes = broadcast_if_small(
            locators.select(F.xxhash64("locator").alias("mark"))
        )
        return (
            _with_locator(source_docs.where(file_filter))
            .join(locator_hashes, F.xxhash64("locator") == F.col("mark"), "left_semi")
            .select("locator", _normalised_text().alias("text"))
        )


def _with_locator(source_docs: DataFrame) -> DataFrame:
    locator_expr = (
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )
    return source_docs.selectExpr("doc_id", "text", locator_expr)


def _normalised_text() -> Column:
    return collapse_whitespace(F.coalesce("text", F.lit("")))


def _text_if_different() -> Column:
    is_missing = F.isnull("text") | F.isnull("first_text")
    missing_file_error = F.raise_error(
        F.concat(F.lit("a landed file is gone: "), "first_locator.file")
    )
    return F.when(is_missing, missing_file_error).when(
        F.col("text") != F.col("first_text"), F.col("text")
    )


def _to_glob_pattern(path: str) -> str:
    """Build a glob matching only ``path``. Streaming sources accept a single file only as a glob."""
    parent, _, name = files.escape_glob(path.rstrip("/")).rpartition("/")
    return f"{parent or '.'}/{{{name}}}"
