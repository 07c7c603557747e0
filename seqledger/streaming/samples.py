"""Streaming loader for the laboratory register's change feed."""

from pyspark.sql import DataFrame

from seqledger.business.periods import PERIOD_SCHEMA, recompute_affected_periods
from seqledger.functions.cells import filled
from seqledger.operators.picking import aggregate
from seqledger.sources.feeds import LIBRARY, SAMPLE, filter_source_table
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.streaming.follower import StreamingJoinLoader, build_join_state_spec

_PAIR_KEY = ("library_id", "sample_id")


class SampleEffectivityFollower(StreamingJoinLoader):
    """Maintains effectivity periods per (library, sample) pair, correcting them for late records."""

    feed = "metadata_changes"
    target = SAMPLE
    spec = TableSpec(
        "stream_sample_effectivity",
        Schema(*_PAIR_KEY) + PERIOD_SCHEMA,
        key=_PAIR_KEY,
        bucket_by="library_id",
    )
    held_spec = build_join_state_spec(
        spec, target, Schema("library_id, effective_from timestamp_ntz")
    )

    def referring(self, batch_df: DataFrame) -> DataFrame:
        return aggregate(
            filter_source_table(batch_df, "library"),
            ["sample_ref", LIBRARY.column],
            "min(cdc_timestamp) AS effective_from",
        )

    def revisit(self, resolved_df: DataFrame) -> None:
        pairs_df = resolved_df.where(filled("library_id")).select(
            *_PAIR_KEY, "effective_from"
        )
        self.table.merge(
            recompute_affected_periods(
                pairs_df, self.table, ["library_id"], "sample_id"
            )
        )
