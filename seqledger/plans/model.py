"""Models define a warehouse table, its transformation and its data quality checks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from seqledger.operators.upserts import build_changed_condition, build_update_mapping
from seqledger.plans.load import Inputs, Load
from seqledger.quality.checks import Check
from seqledger.storage.layout import TableSpec
from seqledger.storage.table import StoredTable

Writer = Callable[[StoredTable, DataFrame, datetime | None], Counter]


def make_merge_writer(*columns: str) -> Writer:
    """Return a merge writer that updates a row and its ``load_datetime`` only if ``columns`` differ.

    This ensures that downstream models receive exactly the rows that changed.
    """
    update_mapping = build_update_mapping("load_datetime", *columns)
    return partial(
        StoredTable.merge, update=update_mapping, when=build_changed_condition(*columns)
    )


class Model(ABC):
    """Base class defining how the warehouse loads a table. Loads must be idempotent."""

    table: TableSpec

    def needs(self, load: Load) -> Sequence[Model]:
        """Return the upstream models that this model depends on for the given load."""
        return ()

    def grows_with(self, inputs: Inputs) -> Sequence[str]:
        """Return the sources used to estimate the size of this table and its downstream tables."""
        return ()

    def has_input(self, inputs: Inputs) -> bool:
        """Return False if none of the model's sources are included in the load."""
        return True

    def has_news(self, inputs: Inputs) -> bool:
        """Return False if none of the model's inputs have changed since its watermark."""
        upstream = self.needs(inputs.load)
        return not upstream or any(map(inputs.has_changed, upstream))

    @abstractmethod
    def rows(self, inputs: Inputs) -> DataFrame:
        """Compute the rows to pass to the writer for this load."""

    def sightings(self, inputs: Inputs) -> DataFrame:
        """Like ``rows``, but the result may contain one row per source occurrence."""
        return self.rows(inputs)

    @abstractmethod
    def writer(self, inputs: Inputs) -> Writer:
        """Return the function that writes the computed rows to the target table."""

    def store(
        self, table: StoredTable, inputs: Inputs, watermark: datetime | None
    ) -> Counter:
        """Write the load's rows. An initial load or full refresh overwrites the table."""
        write_func = self.writer(inputs) if inputs.target else StoredTable.replace
        return write_func(table, self.rows(inputs), watermark)

    def checks(self) -> Sequence[Check]:
        """Return the data quality checks declared for the table."""
        return ()

    def __repr__(self) -> str:
        return f"<model {self.table.name}>"


@dataclass(frozen=True, eq=False, repr=False)
class ComputedModel(Model):
    """A model defined by a function of its inputs. By default, each load overwrites the table.

    ``sources`` names the feeds and exports that it reads. Set ``reads_ahead`` on models used for
    reference lookups so that they also include records timestamped after the run time.
    """

    table: TableSpec
    compute: Callable[[Inputs], DataFrame]
    upstream: tuple[Model, ...] = ()
    write: Writer = StoredTable.replace
    tests: tuple[Check, ...] = ()
    sources: tuple[str, ...] = ()
    reads_ahead: bool = False

    def needs(self, load: Load) -> Sequence[Model]:
        return self.upstream

    def has_news(self, inputs: Inputs) -> bool:
        if not self.sources:
            return super().has_news(inputs)
        has_new_rows = (inputs.ahead if self.reads_ahead else inputs).has_new_rows
        return any(map(inputs.has_changed, self.upstream)) or any(
            map(has_new_rows, self.sources)
        )

    def rows(self, inputs: Inputs) -> DataFrame:
        return self.compute(inputs.ahead if self.reads_ahead else inputs)

    def writer(self, inputs: Inputs) -> Writer:
        return self.write

    def checks(self) -> Sequence[Check]:
        return self.tests
