"""Filter a large table to the keys affected by a batch before any shuffle.

The batch is computed once, and its metrics are collected while it is checkpointed. Its size then
determines the join strategy:

- Keys small enough to broadcast filter the table exactly, without a shuffle.
- For larger batches, Spark builds a runtime Bloom filter, sized here for the key count, and joins
  only the rows that pass it.
- A batch too large for a Bloom filter is a sizable fraction of any table and uses a regular join.

A batch with the same bucketing as the table needs neither of the last two strategies. It is joined
bucket by bucket, so no rows are shuffled regardless of batch size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seqledger import files
from seqledger.functions.sql import literal, struct
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.session import configured

MAX_BROADCAST_BYTES = 32 * 1024**2
MAX_FILTER_BYTES = 256 * 1024**2
# Gives the Bloom filter a false positive rate of about 1%.
FILTER_BITS_PER_KEY = 10
_BYTES_PER_VALUE = 16
_ROW_NUMBER_IN_PARTITION = f"monotonically_increasing_id() % {2**33} + 1"


@dataclass(frozen=True)
class AffectedRows:
    """A batch's checkpointed ``rows`` and the ``key`` columns used to join it to tables.

    ``fullest_bucket`` is the row count of the largest bucket, if the batch is bucketed.
    """

    rows: DataFrame
    key: tuple[str, ...]
    count: int
    key_bytes: int
    has_nulls: bool
    reach: str
    fullest_bucket: int | None = None

    @classmethod
    def by(
        cls, df: DataFrame, *key: str, rising: str | None = None, bucketed: bool = False
    ) -> AffectedRows:
        """Checkpoint a batch and collect its metrics. The key defaults to all columns.

        ``rising`` names a non-null column that is determined by the key and increases over time.
        ``absent_from`` uses its statistics to skip files older than every row in the batch.
        ``bucketed`` means the batch has the same bucketing as the tables it will be joined to.
        """
        key = key or tuple(df.columns)
        observation = Observation()
        key_size_expr = f"octet_length(concat_ws('', {', '.join(key)})) + {_BYTES_PER_VALUE * len(key)}"
        metric_exprs = (
            "count(*) AS count",
            f"coalesce(sum({key_size_expr}), 0) AS key_bytes",
            f"count({', '.join(key)}) < count(*) AS has_nulls",
            f"string(min({rising or 'NULL'})) AS least",
            f"max({_ROW_NUMBER_IN_PARTITION if bucketed else 'bigint(NULL)'}) AS fullest_bucket",
        )
        checkpointed_df = files.checkpointed(
            df.observe(observation, *map(F.expr, metric_exprs))
        )
        count, key_bytes, has_nulls, lower_bound, max_bucket_rows = (
            observation.get.values()
        )
        pruning_predicate = f"{rising} >= {literal(lower_bound)}" if rising else "true"
        return cls(
            checkpointed_df,
            key,
            count,
            key_bytes,
            has_nulls,
            pruning_predicate,
            max_bucket_rows,
        )

    def among(self, table: DataFrame) -> DataFrame:
        """Return the table rows whose key is in the batch, using null-safe equality."""
        if not self.count:
            return table.limit(0)
        filter_bytes = len(self.key) * self.count * FILTER_BITS_PER_KEY / 8
        if self.is_small or self._joins_in_place or filter_bytes > MAX_FILTER_BYTES:
            return self._join(table, self.rows, "left_semi")
        spark = table.sparkSession
        with files.passing_folder(spark, "keys") as temp_dir, configured(
            spark, self._sized_filter
        ):
            # Spark only builds a runtime filter from a scan with a known size and a predicate.
            self.rows.groupBy(*self.key).count().write.mode("append").parquet(temp_dir)
            keys_df = spark.read.parquet(files.escape_glob(temp_dir)).where("count > 0")
            return files.checkpointed(
                self._join(table, keys_df.hint("merge"), "left_semi")
            )

    def absent_from(self, table: DataFrame, key_repeats: bool = False) -> DataFrame:
        """Anti-join the batch to the table. Set ``key_repeats`` if the table may have duplicate keys."""
        existing_keys_df = self.among(table.where(self.reach).select(*self.key))
        existing_keys_df = (
            prepare_for_skew_join(existing_keys_df.distinct())
            if key_repeats
            else existing_keys_df
        )
        return self._join(self.rows, existing_keys_df, "left_anti")

    @property
    def is_small(self) -> bool:
        """Whether the keys are small enough to broadcast."""
        return self.key_bytes <= MAX_BROADCAST_BYTES

    @property
    def _joins_in_place(self) -> bool:
        return bool(self.fullest_bucket) and not self.has_nulls

    @property
    def _sized_filter(self) -> dict[str, str]:
        num_bits = self.count * FILTER_BITS_PER_KEY
        settings = {
            "expectedNumItems": self.count,
            "maxNumItems": self.count,
            "numBits": num_bits,
            "maxNumBits": num_bits,
            "creationSideThreshold": 2**62,
            "applicationSideScanSizeThreshold": 0,
        }
        conf_prefix = "spark.sql.optimizer.runtime.bloomFilter"
        return {
            f"{conf_prefix}.{name}": str(value) for name, value in settings.items()
        } | {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    def _join(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        """Join to a key set no larger than the batch. Plain equality preserves bucketing."""
        key_exprs = [struct(self.key)] if self.has_nulls else self.key
        keys_df = keys_df.selectExpr(
            *(f"{expr} AS affected_{i}" for i, expr in enumerate(key_exprs))
        )
        join_condition = " AND ".join(
            f"{expr} = affected_{i}" for i, expr in enumerate(key_exprs)
        )
        return df.join(self._hinted(keys_df), F.expr(join_condition), how)

    def _hinted(self, keys_df: DataFrame) -> DataFrame:
        """Add a join hint based on the batch's size and bucketing.

        A hash join avoids sorting the other side, but is only requested if each task's keys fit
        within the broadcast limit.
        """
        if self._joins_in_place:
            fits_in_memory = (
                self.key_bytes * self.fullest_bucket / self.count <= MAX_BROADCAST_BYTES
            )
            return keys_df.hint("shuffle_hash" if fits_in_memory else "merge")
        return F.broadcast(keys_df) if self.is_small else keys_df
