"""Streaming loaders for the object change feed."""

from pyspark.sql import DataFrame

from seqledger.operators.picking import aggregate
from seqledger.operators.upserts import build_update_mapping
from seqledger.sources import objects
from seqledger.sources.objects import ADDRESS_COLUMNS, VERSION_KEY
from seqledger.sources.schemas import OBJECT_CHANGES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.streaming.follower import StreamingLoader
from seqledger.vault.hubs import HUB_OBJECT


class ObjectHubFollower(StreamingLoader):
    """Tracks each object's first and last change time. Late records can only widen that range."""

    feed = "object_changes"
    spec = TableSpec(
        "stream_object_hub",
        Schema(
            "s3object_hk",
            *ADDRESS_COLUMNS,
            "first_seen timestamp_ntz, last_seen timestamp_ntz",
        ),
        key=HUB_OBJECT.table.key,
        bucket_by=HUB_OBJECT.table.bucket_by,
    )

    def absorb(self, batch_df: DataFrame) -> None:
        time_ranges_df = aggregate(
            batch_df.where(objects.HAS_ADDRESS),
            ADDRESS_COLUMNS,
            "min(cdc_timestamp) AS first_seen",
            "max(cdc_timestamp) AS last_seen",
        )
        self.table.merge(
            time_ranges_df.selectExpr(f"{HUB_OBJECT.hash_value} AS s3object_hk", "*"),
            update={
                "first_seen": "least(old.first_seen, new.first_seen)",
                "last_seen": "greatest(old.last_seen, new.last_seen)",
            },
        )


class ObjectStateFollower(StreamingLoader):
    """Upserts the latest change per object version, including the columns used to order changes."""

    feed = "object_changes"
    change = OBJECT_CHANGES.only(
        """change_seq, cdc_timestamp, event_type, size_bytes, e_tag, storage_class, event_time,
        sequencer, op"""
    )
    spec = TableSpec(
        "stream_object_current",
        Schema(*VERSION_KEY) + change + Schema("is_live boolean"),
        key=VERSION_KEY,
        bucket_by="object_key",
    )

    def absorb(self, batch_df: DataFrame) -> None:
        valid_df = batch_df.where(
            f"{objects.HAS_VERSION} AND NOT {objects.IS_UPLOAD_TEST}"
        )
        is_live_expr = f"{objects.IS_LIVE} AS is_live"
        self.table.merge(
            objects.get_latest_changes(
                valid_df, VERSION_KEY, *self.change.names, is_live_expr
            ),
            update=build_update_mapping(*self.change.names, "is_live"),
            when=f"{objects.change_order_sql('new.')} > {objects.change_order_sql('old.')}",
        )
