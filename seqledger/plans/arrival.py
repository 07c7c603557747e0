"""Track which feed deliveries belong to each arrival-based load.

A load based on commit time misses records that arrive after the watermark has passed them. An
arrival-based load reads everything delivered since the previous load, regardless of age. It records
the latest visible delivery before writing any data, so all of its models see the same deliveries,
even after a restart.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from seqledger.errors import WarehouseError
from seqledger.sources.deliveries import Deliveries
from seqledger.sources.schemas import FEEDS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

ARRIVAL_PROGRESS = TableSpec(
    "arrival_progress",
    Schema("feed, run_time timestamp_ntz, last_delivery int"),
    key=("feed", "run_time"),
)


@dataclass(frozen=True)
class DeliveryTracker:
    """A snapshot of the deliveries visible to the load at ``run_time``."""

    deliveries: Deliveries
    run_time: datetime
    last_seen: Mapping[tuple[str, datetime], int]

    @classmethod
    def at(
        cls, run_time: datetime, deliveries: Deliveries, progress_table: StoredTable
    ) -> DeliveryTracker:
        """Start or resume a load. The progress table has one row per feed and load."""
        offsets = {
            (feed, load_time): offset
            for feed, load_time, offset in progress_table.read().collect()
        }
        recorded_run_times = {load_time for _, load_time in offsets}
        if run_time not in recorded_run_times:
            if recorded_run_times and run_time < max(recorded_run_times):
                raise WarehouseError(
                    f"deliveries have already been taken at {max(recorded_run_times)}"
                )
            new_offsets = [(feed, run_time, deliveries.last(feed)) for feed in FEEDS]
            progress_table.append(
                progress_table.spec.schema.frame(
                    progress_table.spark, new_offsets
                ).coalesce(1),
                run_time,
            )
            offsets |= {
                (feed, load_time): offset for feed, load_time, offset in new_offsets
            }
        return cls(deliveries, run_time, offsets)

    def after(self, feed: str, watermark: datetime | None) -> range:
        """Return a model's unprocessed delivery numbers, or all if its last load was not arrival-based."""
        last_processed = self.last_seen.get((feed, watermark), 0)
        return range(last_processed + 1, self.last_seen[feed, self.run_time] + 1)

    def read(self, feed: str, watermark: datetime | None) -> DataFrame:
        """Read the records from the deliveries returned by ``after``."""
        return self.deliveries.read(feed, self.after(feed, watermark))
