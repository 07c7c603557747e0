"""Settings for a warehouse run and the inputs available to each model."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from seqledger.errors import WarehouseError
from seqledger.functions.sql import literal
from seqledger.operators.affected import AffectedRows
from seqledger.operators.upserts import INSERT, UPDATE
from seqledger.plans.arrival import DeliveryTracker
from seqledger.sources.schemas import FEEDS
from seqledger.sources.tables import Sources
from seqledger.storage.table import StoredTable

if TYPE_CHECKING:
    from seqledger.plans.model import Model


@dataclass(frozen=True)
class Load:
    """Settings for a single run.

    Attributes:
        run_time: Load timestamp for this run's rows and watermark for the next run. Naive UTC.
        legacy: Also read the retired sources in full.
        active: Read the sources that are still updated. Disable for a backfill-only run, which
            leaves all watermarks unchanged.
        open_ended: Include rows timestamped after the run time, for sources that are complete.
        lookback: How far before the watermark to read to catch late-arriving rows. Rereading
            rows does not create duplicates.
    """

    run_time: datetime
    legacy: bool = False
    active: bool = True
    open_ended: bool = False
    lookback: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise WarehouseError(
                "the run time is meant as UTC and must not carry a time zone"
            )
        if self.lookback < timedelta(0):
            raise WarehouseError("a negative lookback would skip rows")

    @property
    def stamp(self) -> str:
        """The SQL expression for this run's ``load_datetime`` column."""
        return f"{literal(self.run_time)} AS load_datetime"


@dataclass(frozen=True)
class Inputs:
    """The sources and upstream models available to a model during a load.

    ``horizon`` is the model's watermark and ``target`` its existing table; both are None on an
    initial load. Upstream models missing from ``stored`` are derived from the sources on the fly,
    so ``Inputs(sources, load).read(model)`` previews a model's initial load without writing it.
    If ``arrivals`` is set, feeds are read by delivery instead of by commit time.
    """

    sources: Sources
    load: Load
    horizon: datetime | None = None
    target: StoredTable | None = None
    stored: Mapping[Model, StoredTable] = field(default_factory=dict)
    arrivals: DeliveryTracker | None = None

    @property
    def start(self) -> datetime | None:
        """The exclusive lower bound of the load window, or None if all rows are new."""
        return self.horizon and self.horizon - self.load.lookback

    @property
    def unseen_since(self) -> datetime:
        """The earliest run time whose upstream changes the model has not yet processed."""
        return min(self.horizon + timedelta.resolution, self.load.run_time)

    @property
    def ahead(self) -> Inputs:
        """A copy of these inputs that includes rows timestamped after the run time."""
        return replace(self, load=replace(self.load, open_ended=True))

    @property
    def unbounded(self) -> Inputs:
        """A copy of these inputs that ignores the watermark and reads all rows up to the run time."""
        return replace(self, horizon=None, load=replace(self.load, active=True))

    def window(self, timestamp_expr: str) -> str:
        """Return a SQL predicate for source rows whose timestamp is within the load window."""
        predicates = [literal(self.load.active)]
        if self.start is not None:
            predicates.append(f"{timestamp_expr} > {literal(self.start)}")
        if not self.load.open_ended:
            predicates.append(f"{timestamp_expr} <= {literal(self.load.run_time)}")
        return " AND ".join(predicates)

    def is_new(self, feed: str) -> str:
        """Return a SQL predicate for the feed records that belong to this load."""
        if self.arrivals is None:
            return self.window("cdc_timestamp")
        first_delivery = self.arrivals.after(feed, self.horizon).start
        return f"{literal(self.load.active)} AND delivery >= {first_delivery}"

    def whole(self, feed: str) -> DataFrame:
        """Read all feed records visible to this load, regardless of timestamp."""
        return (
            self.arrivals.read(feed, None) if self.arrivals else self.sources.read(feed)
        )

    def size(self, source: str) -> int:
        """Count the source rows visible to this load. For Parquet, only metadata is read."""
        source_df = self.whole(source) if source in FEEDS else self.sources.read(source)
        observation = Observation()
        observed_df = source_df.selectExpr("true AS seen").observe(
            observation, F.expr("count(*) AS n_rows")
        )
        observed_df.write.format("noop").mode("append").save()
        return observation.get["n_rows"]

    def changes(self, feed: str) -> DataFrame:
        """Read the feed records that belong to this load."""
        if self.arrivals:
            return self.arrivals.read(feed, self.horizon).where(self.is_new(feed))
        return self.sources.read(feed, self.start).where(self.is_new(feed))

    def exports(self, sheet: str) -> DataFrame:
        """Read the sheet rows exported within the load window."""
        return self.sources.read(sheet).where(self.window("exported_at"))

    def has_new_rows(self, source: str) -> bool:
        """Return whether a feed or sheet has any rows for this load."""
        if self.arrivals and source in FEEDS:
            return self.load.active and bool(self.arrivals.after(source, self.horizon))
        timestamp_column = "cdc_timestamp" if source in FEEDS else "exported_at"
        return self.sources.has_rows(source, self.window(timestamp_column), self.start)

    def has_changed(self, model: Model, by: Sequence[str] = (INSERT, UPDATE)) -> bool:
        """Return whether an upstream model may have changed since the watermark. Reads no rows."""
        if self.horizon is None or model not in self.stored:
            return True
        return self.stored[model].has_changed(self.unseen_since, by)

    def read(
        self, model: Model, among: AffectedRows | None = None, repeats_ok: bool = False
    ) -> DataFrame:
        """Read an upstream model, optionally filtered to the keys affected by a batch.

        Set ``repeats_ok`` if duplicate rows do not affect the caller's result. This lets a
        derived model skip the deduplication shuffle.
        """
        if model in self.stored:
            return self.stored[model].read(among=among)
        df = self.unbounded._derive(model, repeats_ok)
        return among.among(df) if among else df

    def placed(self, model: Model, df: DataFrame, hash_expr: str) -> DataFrame:
        """Repartition rows to match a model's storage layout before hash columns widen them."""
        return self.stored[model].placed(df, hash_expr) if model in self.stored else df

    def affected(self, model: Model, keys_df: DataFrame) -> AffectedRows:
        """Build a batch of keys for filtering an upstream model, partitioned to match its table."""
        return (
            self.stored[model].affected_by(keys_df)
            if model in self.stored
            else AffectedRows.by(keys_df)
        )

    def new_rows(self, model: Model, repeats_ok: bool = False) -> DataFrame:
        """Read the rows inserted into an upstream model since this model's watermark."""
        return self._unseen(model, StoredTable.inserted, repeats_ok)

    def changed_rows(self, model: Model) -> DataFrame:
        """Like ``new_rows``, but include updates if the model refreshes ``load_datetime`` on update."""
        return self._unseen(model, StoredTable.read, repeats_ok=False)

    def _unseen(
        self,
        model: Model,
        read_func: Callable[[StoredTable, datetime], DataFrame],
        repeats_ok: bool,
    ) -> DataFrame:
        if model not in self.stored:
            return self._derive(model, repeats_ok)
        if self.horizon is None:
            return self.stored[model].read()
        # Filter on load_datetime because compaction or a refresh mixes old and new rows.
        start_literal = literal(self.start)
        run_time_literal = literal(self.load.run_time)
        df = read_func(self.stored[model], self.unseen_since)
        return df.where(
            f"load_datetime > {start_literal} OR load_datetime = {run_time_literal}"
        )

    def _derive(self, model: Model, repeats_ok: bool) -> DataFrame:
        inputs = replace(self, target=None)
        if not model.has_input(inputs):
            return model.table.schema.frame(self.sources.spark)
        return model.sightings(inputs) if repeats_ok else model.rows(inputs)
