"""Resolve a feed's foreign keys using an incrementally maintained join index.

Three tables per feed replace lookups against the feed's historical files:

- ``*_ids``: all historical IDs of each referenced record, with the time each was first seen.
- ``*_resolved``: the referencing records, one row per combination of target IDs. Links and
  satellites read only the rows newly added to this table.
- ``*_waiting``: pending records whose target has not arrived. They are resolved once it is loaded.

An incremental load therefore reads only new records and the few pending ones. Resolved records are
reprocessed only when an existing target gets another ID. If the index is not materialized, the same
joins run against the full feed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from seqledger.files import checkpointed
from seqledger.functions.sql import literal, is_in
from seqledger.operators.affected import AffectedRows
from seqledger.operators.joins import union_all
from seqledger.operators.picking import aggregate
from seqledger.operators.upserts import build_update_mapping
from seqledger.plans.load import Inputs, Load
from seqledger.plans.model import ComputedModel, Model, Writer
from seqledger.quality.checks import unique
from seqledger.sources.feeds import FeedId, unpivot_feed
from seqledger.sources.schemas import SOURCE_SCHEMAS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault.origins import Origin

_SIDES = ("first", "second")
_FOREIGN_KEY_SCHEMA = Schema(
    "reference, first_target, first_ref, second_target, second_ref"
)
_RESOLVED_IDS_SCHEMA = Schema("first_id, first_since timestamp_ntz, second_id")
_IDS_SCHEMA = Schema(
    "target, ref, id, since timestamp_ntz, first_load timestamp_ntz, load_datetime timestamp_ntz"
)
_IS_RESOLVED = (
    "first_id IS NOT NULL AND (second_target IS NULL OR second_id IS NOT NULL)"
)


@dataclass(frozen=True)
class Reference:
    """A source table's foreign keys to one or two target IDs, and the columns to ``keep``.

    If ``change_seq`` is not kept, consumers need only the earliest of otherwise identical records.
    """

    source_table: str
    targets: tuple[FeedId, ...]
    keep: str = ""

    @property
    def name(self) -> str:
        return ":".join([self.source_table, *(target.name for target in self.targets)])

    @property
    def id_columns(self) -> dict[str, str]:
        """A mapping from each target name to its ID column in the resolved records."""
        return {target.name: f"{side}_id" for side, target in zip(_SIDES, self.targets)}


class JoinIndex(Model):
    """The model for a feed's resolved records. Pending records are stored in a separate table."""

    def __init__(self, feed: str, *references: Reference):
        self.feed = feed
        self.references = references
        prefix = feed.removesuffix("_changes")
        ids_spec = TableSpec(f"{prefix}_ids", _IDS_SCHEMA, key=("target", "ref", "id"))
        update_mapping = build_update_mapping("since", "load_datetime")
        self.ids = ComputedModel(
            ids_spec,
            self._new_ids,
            write=partial(
                StoredTable.merge, update=update_mapping, when="new.since < old.since"
            ),
            tests=(unique(ids_spec, *ids_spec.key),),
            sources=(feed,),
            reads_ahead=True,
        )
        self.waiting = TableSpec(
            f"{prefix}_waiting", _FOREIGN_KEY_SCHEMA + self._kept(references)
        )
        resolved_schema = self.waiting.schema + _RESOLVED_IDS_SCHEMA
        self.table = TableSpec(
            f"{prefix}_resolved",
            resolved_schema + Schema("load_datetime timestamp_ntz"),
            key=resolved_schema.names,
            key_repeats=True,
        )

    def origin(self, *references: Reference) -> Origin:
        """Return an origin of newly resolved records, with one row per combination of target IDs.

        ``first_since`` is the time at which the first target was first seen with its ID.
        """

        def read_resolved(inputs: Inputs) -> DataFrame:
            if self not in inputs.stored:
                return self._looked_up_in_feed(inputs, references)
            reference_names = (reference.name for reference in references)
            return inputs.new_rows(self).where(is_in("reference", reference_names))

        return Origin(self.feed, read_resolved, references[0].id_columns, staged=self)

    def needs(self, load: Load) -> Sequence[Model]:
        return (self.ids,)

    def has_input(self, inputs: Inputs) -> bool:
        return inputs.load.active

    def has_news(self, inputs: Inputs) -> bool:
        inputs = self._resumed(inputs)
        return inputs.has_changed(self.ids) or inputs.has_new_rows(self.feed)

    def rows(self, inputs: Inputs) -> DataFrame:
        return self._outcomes(inputs).where(_IS_RESOLVED)

    def writer(self, inputs: Inputs) -> Writer:
        """Return an append writer. Consumers deduplicate, so only lookbacks and reruns skip existing rows."""
        is_reprocessing = inputs.load.lookback or inputs.target.was_loaded_at(
            inputs.load.run_time
        )
        append_new_rows = partial(StoredTable.append_unseen, rising="cdc_timestamp")
        return append_new_rows if is_reprocessing else StoredTable.append

    def store(
        self, table: StoredTable, inputs: Inputs, watermark: datetime | None
    ) -> Counter:
        inputs = self._resumed(inputs)
        joined_df = checkpointed(self._outcomes(inputs))
        write = self.writer(inputs) if inputs.horizon else StoredTable.replace
        write_counts = write(table, joined_df.where(_IS_RESOLVED), watermark)
        pending_df = joined_df.where(f"NOT ({_IS_RESOLVED})").select(
            *self.waiting.schema.names
        )
        replace(table, spec=self.waiting, measures=()).replace(
            pending_df.distinct(), watermark
        )
        return write_counts

    def _resumed(self, inputs: Inputs) -> Inputs:
        """Use the pending table's watermark. It is written last, so interrupted loads resume from it."""
        if inputs.horizon is None or inputs.target is None:
            return replace(inputs, horizon=None)
        return replace(
            inputs, horizon=replace(inputs.target, spec=self.waiting).horizon()
        )

    def _outcomes(self, inputs: Inputs) -> DataFrame:
        """Join this load's candidate records to their target IDs, leaving unresolved IDs null."""
        candidates_df = self._records(
            inputs.changes(self.feed), "true", self.references
        )
        if inputs.horizon is None:
            ids_df = inputs.read(self.ids).selectExpr("*", "true AS is_new")
        else:
            pending_df = replace(inputs.target, spec=self.waiting).read()
            candidates_df = union_all(
                [
                    candidates_df,
                    pending_df.selectExpr("*", "true AS is_new"),
                    self._renamed(inputs),
                ]
            )
            refs_df = candidates_df.selectExpr(
                "explode(array_compact(array(first_ref, second_ref))) AS ref"
            )
            is_new_expr = f"load_datetime >= {literal(inputs.unseen_since)} AS is_new"
            ids_df = inputs.read(self.ids, among=AffectedRows.by(refs_df)).selectExpr(
                "*", is_new_expr
            )
        joined_df = _join_target_ids(candidates_df, ids_df, self.references)
        return joined_df.selectExpr(*self.table.key, inputs.load.stamp)

    def _renamed(self, inputs: Inputs) -> DataFrame:
        """Return resolved records whose existing target has a new ID or an earlier ``since``."""
        changed_refs = AffectedRows.by(inputs.changed_rows(self.ids).select("ref"))
        was_loaded_expr = f"first_load <= {literal(inputs.horizon)}"
        updated_refs = AffectedRows.by(
            inputs.read(self.ids, among=changed_refs)
            .where(was_loaded_expr)
            .select("ref")
        )
        columns = self.waiting.schema.names
        ref_expr = "explode(array(first_ref, second_ref)) AS ref"
        records_df = updated_refs.among(
            inputs.target.read().selectExpr(*columns, ref_expr)
        )
        return records_df.selectExpr(*columns, "false AS is_new").distinct()

    def _new_ids(self, inputs: Inputs) -> DataFrame:
        ids_df = _ids(inputs.changes(self.feed), "true", self.references)
        first_load_expr = f"{literal(inputs.load.run_time)} AS first_load"
        return ids_df.selectExpr(
            "* EXCEPT (is_new)", first_load_expr, inputs.load.stamp
        )

    def _looked_up_in_feed(
        self, inputs: Inputs, references: Sequence[Reference]
    ) -> DataFrame:
        is_new_expr = inputs.is_new(self.feed)
        records_df = self._records(
            inputs.unbounded.changes(self.feed), is_new_expr, references
        )
        if "change_seq" not in records_df.columns:
            group_columns = records_df.drop("cdc_timestamp", "is_new").columns
            agg_exprs = (
                "min(cdc_timestamp) AS cdc_timestamp",
                "bool_or(is_new) AS is_new",
            )
            records_df = aggregate(records_df, group_columns, *agg_exprs)
        ids_df = _ids(inputs.whole(self.feed), is_new_expr, references)
        return _join_target_ids(records_df, ids_df, references).where(_IS_RESOLVED)

    def _kept(self, references: Sequence[Reference]) -> Schema:
        columns = [
            "cdc_timestamp",
            *(reference.keep for reference in references if reference.keep),
        ]
        return SOURCE_SCHEMAS[self.feed].only(", ".join(columns))

    def _records(
        self, feed: DataFrame, is_new_expr: str, references: Sequence[Reference]
    ) -> DataFrame:
        """Extract referencing records in one scan, dropping null foreign keys, which can never resolve."""

        def build_foreign_key_exprs(reference: Reference) -> list[str]:
            target_exprs = [
                f"'{target.name}', {target.ref}" for target in reference.targets
            ]
            return [
                literal(reference.name),
                *target_exprs,
                "string(NULL), string(NULL)",
            ][:3]

        payload_columns = self._kept(references).names
        projections = [
            (reference.source_table, build_foreign_key_exprs(reference))
            for reference in references
        ]
        return unpivot_feed(
            feed,
            projections,
            _FOREIGN_KEY_SCHEMA.names,
            *payload_columns,
            f"{is_new_expr} AS is_new",
        ).where(
            "first_ref IS NOT NULL AND (second_target IS NULL OR second_ref IS NOT NULL)"
        )


def _ids(
    feed: DataFrame, is_new_expr: str, references: Sequence[Reference]
) -> DataFrame:
    """Extract the non-empty IDs of all targets in one scan."""
    targets = dict.fromkeys(
        target for reference in references for target in reference.targets
    )
    projections = [
        (target.source_table, [literal(target.name), target.value])
        for target in targets
    ]
    columns = ("record_id AS ref", "cdc_timestamp", f"{is_new_expr} AS is_new")
    ids_df = unpivot_feed(feed, projections, ("target", "id"), *columns)
    first_occurrence_only = is_in(
        "target", (target.name for target in targets if target.counts_once)
    )
    return aggregate(
        ids_df.where("id <> '' AND ref IS NOT NULL"),
        ["target", "ref", "id"],
        "min(cdc_timestamp) AS since",
        f"IF({first_occurrence_only}, min_by(is_new, cdc_timestamp), bool_or(is_new)) AS is_new",
    )


def _join_target_ids(
    records_df: DataFrame, ids_df: DataFrame, references: Sequence[Reference]
) -> DataFrame:
    """Left join records to their target IDs, keeping rows where the record or either ID is new."""
    has_second_target = any(len(reference.targets) > 1 for reference in references)
    for side, lookup_df in zip(
        _SIDES, (ids_df, ids_df if has_second_target else ids_df.limit(0))
    ):
        columns = ("target", "ref", "id", "since", "is_new")
        side_ids_df = lookup_df.selectExpr(
            *(f"{column} AS {side}_{column}" for column in columns)
        )
        records_df = records_df.join(
            side_ids_df, [f"{side}_target", f"{side}_ref"], "left"
        )
    return records_df.where("is_new OR first_is_new OR second_is_new")
