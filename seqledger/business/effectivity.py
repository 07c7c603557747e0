"""Effectivity satellites: the validity periods and current flag of each library link.

All seven derive from a shared timeline, ``library_periods``, so each source is read only once. Each
satellite selects the periods of its own link that the load inserted or updated.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from seqledger.business.periods import (
    PERIOD_SCHEMA,
    build_periods,
    recompute_affected_periods,
)
from seqledger.functions.cells import filled
from seqledger.functions.hashing import hash_diff
from seqledger.functions.sql import literal
from seqledger.operators.joins import union_all
from seqledger.operators.picking import aggregate
from seqledger.operators.upserts import build_update_mapping
from seqledger.plans.load import Inputs, Load
from seqledger.plans.model import Model, Writer, make_merge_writer
from seqledger.quality.checks import Check, not_null, relationship, unique
from seqledger.sources import feeds
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault import links, references
from seqledger.vault.join_index import Reference
from seqledger.vault.links import Link
from seqledger.vault.origins import (
    RUN_SHEET,
    TRACKING_OCCURRENCES,
    MultiOriginModel,
    Origin,
)

_TIMELINE_KEY = ("library_id", "link")


class LinkTarget(NamedTuple):
    """A library link and its corresponding registry reference, if any."""

    link: Link
    reference: Reference | None = None

    @property
    def name(self) -> str:
        return self.link.partner.entity

    @property
    def id_column(self) -> str:
        return self.link.partner.ids[0]


class LibraryPeriods(MultiOriginModel):
    """Validity periods for multiple links in one table, as defined by ``build_periods``.

    Per link, each library has exactly one current row, and its periods have no overlaps or gaps.
    A load recomputes only keys with new observations. Each period retains the load that first saw
    its pair and that load's highest-priority source; here the registry outranks the sheets.
    """

    table = TableSpec(
        "library_periods",
        Schema(*_TIMELINE_KEY, "partner_id, first_load timestamp_ntz")
        + LINEAGE_COLUMNS
        + PERIOD_SCHEMA,
        key=(*_TIMELINE_KEY, "partner_id"),
        sort_by=("link",),
    )

    def __init__(self, *targets: LinkTarget):
        sheet_origins = (
            _get_sheet_origin(sheet, targets)
            for sheet in (TRACKING_OCCURRENCES, RUN_SHEET)
        )
        self.origins = tuple(
            filter(None, (_get_registry_origin(targets), *sheet_origins))
        )

    def rows(
        self, inputs: Inputs, first_load: str = "first_load", **stored_as: str
    ) -> DataFrame:
        """Compute periods. ``first_load`` and ``stored_as`` are SQL overrides for stored columns."""
        source_df = self.offers(inputs, [*self.table.key, "effective_from"])
        first_load_expr = f"{literal(inputs.load.run_time)} AS first_load"
        lineage_expr = (
            f"struct(source_rank, {self.record_source}, {first_load_expr}) AS lineage"
        )
        is_complete = (
            f"{filled('library_id', 'partner_id')} AND effective_from IS NOT NULL"
        )
        observations_df = source_df.where(is_complete).selectExpr(
            "* EXCEPT (source_rank)", lineage_expr
        )
        if inputs.target is None:
            periods_df = build_periods(observations_df, _TIMELINE_KEY, "partner_id")
        else:
            stored_lineage_expr = (
                f"struct(0 AS source_rank, record_source, {first_load} AS first_load)"
            )
            periods_df = recompute_affected_periods(
                observations_df,
                inputs.target,
                _TIMELINE_KEY,
                "partner_id",
                lineage=stored_lineage_expr,
                **stored_as,
            )
        flattened_columns = (
            "* EXCEPT (lineage)",
            "lineage.first_load",
            "lineage.record_source",
        )
        return periods_df.selectExpr(*flattened_columns, inputs.load.stamp)

    def writer(self, inputs: Inputs) -> Writer:
        return make_merge_writer(*PERIOD_SCHEMA.names)

    def checks(self) -> Sequence[Check]:
        return (unique(self.table, *self.table.key),)


def _get_sheet_origin(sheet: Origin, targets: Sequence[LinkTarget]) -> Origin | None:
    """Return an origin that unpivots the sheet into one row per link it supplies, if any."""
    stack_args = [
        f"'{target.name}', {sheet.values.get(target.id_column, target.id_column)}"
        for target in targets
        if sheet.source in (origin.source for origin in target.link.origins)
    ]
    stack_expr = (
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, partner_id)"
    )
    columns = ("library_id", stack_expr, "load_datetime AS effective_from")
    return sheet.then(lambda df: df.selectExpr(*columns)) if stack_args else None


def _get_registry_origin(targets: Sequence[LinkTarget]) -> Origin | None:
    """Return an origin that pairs each library record with all past and present reference targets."""
    exprs_by_reference = {
        target.reference: _get_registry_expressions(target)
        for target in targets
        if target.reference
    }
    if not exprs_by_reference:
        return None

    def build_case_expr(name: str) -> str:
        cases = (
            f"WHEN '{reference.name}' THEN {exprs[name]}"
            for reference, exprs in exprs_by_reference.items()
        )
        return f"CASE reference {' '.join(cases)} END"

    column_exprs = {
        name: build_case_expr(name)
        for name in (*_TIMELINE_KEY, "partner_id", "effective_from")
    }
    return references.REGISTER_INDEX.origin(*exprs_by_reference).with_values(
        **column_exprs
    )


def _get_registry_expressions(target: LinkTarget) -> dict[str, str]:
    """Return the SQL for each observation column. Junction rows are dated by the library records."""
    id_columns = target.reference.id_columns
    return {
        "link": literal(target.name),
        "library_id": id_columns.get("library_id", feeds.LIBRARY.value),
        "partner_id": id_columns[target.id_column],
        "effective_from": (
            "first_since" if "library_id" in id_columns else "cdc_timestamp"
        ),
    }


class EffectivitySatellite(Model):
    """One link's periods by hash key, computed from source if the shared timeline is not stored."""

    def __init__(self, link: Link, reference: Reference | None = None):
        self.link = link
        self.partner = LinkTarget(link, reference)
        self.partner_id = self.partner.id_column
        self._own_timeline = LibraryPeriods(self.partner)
        schema = (
            Schema(link.hash_key) + LINEAGE_COLUMNS + Schema("hash_diff", *link.ids)
        )
        table_name = link.table.name.replace("link_", "effsat_")
        self.table = TableSpec(table_name, schema + PERIOD_SCHEMA, key=link.ids)

    def needs(self, load: Load) -> Sequence[Model]:
        return (LIBRARY_PERIODS,)

    def has_input(self, inputs: Inputs) -> bool:
        return self._own_timeline.has_input(inputs)

    def rows(self, inputs: Inputs) -> DataFrame:
        link_literal = literal(self.partner.name)
        if LIBRARY_PERIODS in inputs.stored:
            periods_df = inputs.changed_rows(LIBRARY_PERIODS).where(
                f"link = {link_literal}"
            )
        else:
            stored_as = {
                "link": link_literal,
                "partner_id": self.partner_id,
                "first_load": "load_datetime",
            }
            periods_df = self._own_timeline.rows(inputs, **stored_as)
        return periods_df.withColumnRenamed("partner_id", self.partner_id).selectExpr(
            f"{self.link.hash_value} AS {self.link.hash_key}",
            "first_load AS load_datetime",
            "record_source",
            f"{hash_diff(*self.link.ids)} AS hash_diff",
            *self.link.ids,
            *PERIOD_SCHEMA.names,
        )

    def writer(self, inputs: Inputs) -> Writer:
        return partial(
            StoredTable.merge, update=build_update_mapping(*PERIOD_SCHEMA.names)
        )

    def checks(self) -> Sequence[Check]:
        return (
            *not_null(self.table, self.link.hash_key, "load_datetime", "hash_diff"),
            unique(self.table, self.link.hash_key),
            relationship(self.table, self.link.hash_key, self.link.table),
        )


def get_current_link_targets(
    inputs: Inputs, satellites: Sequence[EffectivitySatellite]
) -> DataFrame:
    """Return one row per ``library_id``, with a column for each satellite's current target id."""
    current_df = union_all(
        inputs.read(satellite)
        .where("is_current = 1")
        .unpivot("library_id", satellite.partner_id, "kind", "id")
        for satellite in satellites
    )
    id_columns = (satellite.partner_id for satellite in satellites)
    pivot_exprs = (
        f"max(id) FILTER (WHERE kind = '{column}') AS {column}" for column in id_columns
    )
    return aggregate(current_df, ["library_id"], *pivot_exprs)


EFFSAT_LIBRARY_SAMPLE = EffectivitySatellite(
    links.LINK_LIBRARY_SAMPLE, references.LIBRARY_SAMPLE
)
EFFSAT_LIBRARY_EXTERNAL_SAMPLE = EffectivitySatellite(
    links.LINK_LIBRARY_EXTERNAL_SAMPLE, references.LIBRARY_EXTERNAL_SAMPLE
)
EFFSAT_LIBRARY_EXTERNAL_SUBJECT = EffectivitySatellite(
    links.LINK_LIBRARY_EXTERNAL_SUBJECT, references.LIBRARY_EXTERNAL_SUBJECT
)
EFFSAT_LIBRARY_PROJECT = EffectivitySatellite(
    links.LINK_LIBRARY_PROJECT, references.LIBRARY_PROJECT
)
EFFSAT_LIBRARY_EXPERIMENT = EffectivitySatellite(links.LINK_LIBRARY_EXPERIMENT)
EFFSAT_LIBRARY_INTERNAL_SUBJECT = EffectivitySatellite(
    links.LINK_LIBRARY_INTERNAL_SUBJECT
)
EFFSAT_LIBRARY_OWNER = EffectivitySatellite(links.LINK_LIBRARY_OWNER)

EFFECTIVITY_SATELLITES = (
    EFFSAT_LIBRARY_INTERNAL_SUBJECT,
    EFFSAT_LIBRARY_EXTERNAL_SUBJECT,
    EFFSAT_LIBRARY_SAMPLE,
    EFFSAT_LIBRARY_EXTERNAL_SAMPLE,
    EFFSAT_LIBRARY_EXPERIMENT,
    EFFSAT_LIBRARY_PROJECT,
    EFFSAT_LIBRARY_OWNER,
)
LIBRARY_PERIODS = LibraryPeriods(
    *(satellite.partner for satellite in EFFECTIVITY_SATELLITES)
)
