"""Data Vault satellites: append-only attribute history for a hub or link."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame

from seqledger.functions.cells import filled
from seqledger.functions.hashing import hash_diff
from seqledger.functions.sql import literal, alias_if_needed
from seqledger.operators.picking import aggregate, get_max_row_per_key
from seqledger.plans.load import Inputs
from seqledger.plans.model import Writer
from seqledger.quality.checks import Check, not_null, relationship, unique
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault.hubs import Hub
from seqledger.vault.links import Link
from seqledger.vault.origins import MultiOriginModel, Origin

Deduplicator = Callable[[DataFrame, Sequence[str]], DataFrame]

CHANGE_SEQ = Schema("change_seq bigint")


def last_change(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``change_seq``."""
    return get_max_row_per_key(rows, key, ["change_seq"])


def prefer_empty_text(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, preferring empty strings to nulls.

    Rows with the same hash diff can differ only in null versus empty string.
    """
    max_exprs = (f"max({name}) AS {name}" for name in rows.columns if name not in key)
    return aggregate(rows, key, *max_exprs)


@dataclass(frozen=True, eq=False, repr=False)
class Satellite(MultiOriginModel):
    """Appends an origin's rows under their parent's hash key, skipping rows already stored.

    Attributes:
        name: Table name.
        parent: Hub or link whose business keys appear in the origin's rows.
        origin: Source of the rows.
        payload: Descriptive attributes, in the order they are hashed into ``hash_diff``.
        fold: Deduplicates incoming rows by key. Not needed if the origin has no duplicate keys.
        carried: Additional columns to store, excluded from the hash.
        stored_as: SQL expressions that convert attributes for storage. The hash uses raw values.
        key: Columns used to detect already stored rows. Defaults to the parent hash key and
            ``hash_diff``, so identical attributes under different parents are not duplicates.
        admits: SQL predicate for the rows to load. Defaults to requiring non-empty business keys.
        once_per_load: Check uniqueness per parent and load instead of on the key.
        new_records_only: Whether every row is a CDC record within the load window that retains
            its original ``cdc_timestamp``.
    """

    name: str
    parent: Hub | Link
    origin: Origin
    payload: Schema
    fold: Deduplicator | None = None
    carried: Schema = field(default_factory=Schema)
    stored_as: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    admits: str | None = None
    once_per_load: bool = False
    new_records_only: bool = False

    @property
    def origins(self) -> Sequence[Origin]:
        return (self.origin,)

    @property
    def columns(self) -> Schema:
        """The table schema, excluding the ``carried`` columns."""
        return (
            Schema(self.parent.hash_key)
            + LINEAGE_COLUMNS
            + Schema("hash_diff")
            + self.payload
        )

    @cached_property
    def table(self) -> TableSpec:
        key = self.key or (self.parent.hash_key, "hash_diff")
        schema = self.columns + self.carried
        bucket_by = self.parent.table.bucket_by
        return TableSpec(
            self.name, schema, key, bucket_by, arrives_bucketed=bool(bucket_by)
        )

    def stamp(self, inputs: Inputs) -> str:
        """Return the SQL expression for the ``load_datetime`` column."""
        return inputs.load.stamp

    def sightings(self, inputs: Inputs) -> DataFrame:
        input_schema = Schema(*self.parent.ids) + self.payload + self.carried
        source_df = self.origin.select(inputs, input_schema.names)
        valid_df = source_df.where(self.admits or filled(*self.parent.ids))
        return inputs.placed(self, valid_df, self.parent.hash_value).selectExpr(
            f"{self.parent.hash_value} AS {self.parent.hash_key}",
            self.stamp(inputs),
            f"{literal(self.origin.source)} AS record_source",
            *(
                alias_if_needed(self.stored_as.get(name, name), name)
                for name in self.payload.names
            ),
            *self.carried.names,
            f"{hash_diff(*self.payload.names)} AS hash_diff",
        )

    def rows(self, inputs: Inputs) -> DataFrame:
        incoming_df = self.sightings(inputs)
        return self.fold(incoming_df, self.table.key) if self.fold else incoming_df

    def writer(self, inputs: Inputs) -> Writer:
        key_determines_timestamp = (
            "hash_diff" in self.table.key and "cdc_timestamp" in self.payload.names
        )
        if (
            key_determines_timestamp
            and self.new_records_only
            and _is_newer_than_stored_rows(inputs)
        ):
            return StoredTable.append
        increasing_column = "cdc_timestamp" if key_determines_timestamp else None
        return partial(StoredTable.append_unseen, rising=increasing_column)

    def checks(self) -> Sequence[Check]:
        parent_key = self.parent.hash_key
        grain = (parent_key, "load_datetime") if self.once_per_load else self.table.key
        return (
            *not_null(self.table, parent_key, "load_datetime", "hash_diff"),
            unique(self.table, *grain),
            relationship(self.table, parent_key, self.parent.table),
        )


def _is_newer_than_stored_rows(inputs: Inputs) -> bool:
    """Return whether all incoming records are newer than the stored rows, ruling out overlap.

    File statistics answer this check. If it passes, the batch does not need to be materialized
    for comparison with the target table.
    """
    if inputs.arrivals or inputs.start is None:
        return False
    overlapping_df = inputs.target.read().where(
        f"cdc_timestamp > {literal(inputs.start)}"
    )
    return not overlapping_df.select("cdc_timestamp").take(1)
