"""Origins (record sources) of vault rows, and deduplication by origin priority."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from seqledger.functions.cells import clean
from seqledger.functions.sql import literal, alias_if_needed
from seqledger.operators.joins import union_all
from seqledger.operators.picking import aggregate
from seqledger.plans.load import Inputs, Load
from seqledger.plans.model import Model
from seqledger.sources.feeds import FeedId, filter_source_table
from seqledger.sources.schemas import SOURCE_SCHEMAS
from seqledger.staging.sheets import (
    STAGE_LIMS_SHEET,
    STAGE_RUN_ALIASES,
    STAGE_TRACKING_SHEET,
)

# Maps vault id columns to their sheet column names, where the two differ.
SHEET_COLUMN_MAPPING = {
    "internal_subject_id": "subject_id",
    "project_id": "project_name",
    "owner_id": "project_owner",
    "sequencing_run_id": "illumina_id",
}


@dataclass(frozen=True, eq=False)
class Origin:
    """Defines the rows that one source contributes to a load.

    Attributes:
        source: Source table name, stored as the rows' ``record_source``.
        read: Function that returns the rows.
        values: SQL expressions for vault columns that the source lacks under the same name.
        staged: Staging model whose rows ``read`` returns.
        lookups: Additional models that ``read`` uses as lookup tables.
        legacy: Whether the source is retired and read only during a legacy load.
    """

    source: str
    read: Callable[[Inputs], DataFrame]
    values: Mapping[str, str] = field(default_factory=dict)
    staged: Model | None = None
    lookups: tuple[Model, ...] = ()
    legacy: bool = False

    def takes_part(self, load: Load) -> bool:
        return load.legacy if self.legacy else load.active

    def has_news(self, inputs: Inputs) -> bool:
        """Return whether there is new data. Always true for legacy sources, which are read in full."""
        if self.legacy:
            return True
        return (
            inputs.has_changed(self.staged)
            if self.staged
            else inputs.has_new_rows(self.source)
        )

    def select(
        self, inputs: Inputs, columns: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Select the given vault columns and any extra SQL expressions."""
        column_exprs = (
            alias_if_needed(self.values.get(name, name), name) for name in columns
        )
        return self.read(inputs).selectExpr(*column_exprs, *extra_exprs)

    def with_values(self, **values: str) -> Origin:
        return replace(self, values={**self.values, **values})

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Origin:
        """Return a copy of this origin that applies ``transform`` to its rows."""
        return replace(self, read=lambda inputs: transform(self.read(inputs)))


class MultiOriginModel(Model):
    """A model loaded from one or more origins, listed highest priority first."""

    origins: Sequence[Origin]

    def needs(self, load: Load) -> Sequence[Model]:
        enabled_origins = (origin for origin in self.origins if origin.takes_part(load))
        return [
            model
            for origin in enabled_origins
            for model in (origin.staged, *origin.lookups)
            if model
        ]

    def grows_with(self, inputs: Inputs) -> Sequence[str]:
        """Return the source tables, including those this load skips, as a later load may read them."""
        existing_origins = [
            origin for origin in self.origins if inputs.sources.is_there(origin.source)
        ]
        return [
            origin.source
            for origin in (*self.present_origins(inputs), *existing_origins)
        ]

    def has_input(self, inputs: Inputs) -> bool:
        return bool(self.present_origins(inputs))

    def has_news(self, inputs: Inputs) -> bool:
        return any(origin.has_news(inputs) for origin in self.present_origins(inputs))

    def offers(self, inputs: Inputs, columns: Sequence[str]) -> DataFrame:
        """Union the given columns across the present origins, adding a 1-based ``source_rank``."""
        return union_all(
            origin.select(
                inputs, columns, f"{self.origins.index(origin) + 1} AS source_rank"
            )
            for origin in self.present_origins(inputs)
        )

    @property
    def record_source(self) -> str:
        """SQL expression that maps ``source_rank`` to the origin's source table name."""
        source_literals = ", ".join(literal(origin.source) for origin in self.origins)
        return f"elt(source_rank, {source_literals}) AS record_source"

    def present_origins(self, inputs: Inputs) -> list[Origin]:
        """Return the origins that are enabled for this load and whose source exists."""
        return [
            origin
            for origin in self.origins
            if origin.takes_part(inputs.load) and inputs.sources.has(origin.source)
        ]


def deduplicate_by_origin_priority(
    df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per combination of ids, with the rank of its highest-priority origin."""
    return aggregate(df, id_columns, "min(source_rank) AS source_rank")


@dataclass(frozen=True)
class Feed:
    """Builds origins from a multi-table CDC feed. Use its join index to resolve references."""

    name: str

    def rows(self, source_table: str) -> Origin:
        """Return an origin for the new records of a source table."""
        return Origin(
            self.name,
            lambda inputs: filter_source_table(inputs.changes(self.name), source_table),
        )

    def ids(self, *ids: FeedId) -> Origin:
        """Return an origin for new records with these ids, which must share a source table."""
        return self.rows(ids[0].source_table).with_values(
            **{feed_id.name: feed_id.value for feed_id in ids}
        )


def build_legacy_origin(table: str, **values: str) -> Origin:
    """Build an origin that reads a legacy portal table in full."""
    return Origin(table, lambda inputs: inputs.sources.read(table), values, legacy=True)


def _build_portal_sheet_origin(table: str) -> Origin:
    """Build an origin for the portal's copy of a sheet, cleaned the same way as the original."""
    column_exprs = [
        f"{clean(name)} AS {name}" if data_type == "string" else name
        for name, data_type in SOURCE_SCHEMAS[table].types.items()
    ]
    return build_legacy_origin(table, **SHEET_COLUMN_MAPPING).then(
        lambda df: df.selectExpr(*column_exprs)
    )


REGISTER = Feed("metadata_changes")
SEQUENCING = Feed("sequencing_changes")
WORKFLOWS = Feed("workflow_changes")
FILE_FEED = Origin("object_changes", lambda inputs: inputs.changes("object_changes"))

# Previously unseen versions of tracking sheet rows. TRACKING_OCCURRENCES also allows duplicates.
TRACKING_CHANGES = Origin(
    "tracking_sheet",
    STAGE_TRACKING_SHEET.new_forms,
    SHEET_COLUMN_MAPPING,
    STAGE_TRACKING_SHEET,
)
TRACKING_OCCURRENCES = replace(
    TRACKING_CHANGES,
    read=lambda inputs: inputs.new_rows(STAGE_TRACKING_SHEET, repeats_ok=True),
)
RUN_SHEET = Origin(
    "lims_sheet",
    lambda inputs: inputs.read(STAGE_LIMS_SHEET),
    SHEET_COLUMN_MAPPING,
    STAGE_LIMS_SHEET,
    legacy=True,
)
PORTAL_LAB_SHEET = _build_portal_sheet_origin("legacy_lab_metadata")
PORTAL_RUN_SHEET = _build_portal_sheet_origin("legacy_lims_rows")
PORTAL_LANES = build_legacy_origin(
    "legacy_library_runs",
    library_id=clean("library_id"),
    sequencing_run_id="instrument_run_id",
)
PORTAL_SEQUENCES = build_legacy_origin(
    "legacy_sequences", sequencing_run_id="instrument_run_id"
)
PORTAL_SEQUENCE_EVENTS = build_legacy_origin(
    "legacy_sequence_events", sequencing_run_id="instrument_run_id"
)
ALIAS_LIST = Origin(
    "run_aliases",
    lambda inputs: inputs.read(STAGE_RUN_ALIASES),
    staged=STAGE_RUN_ALIASES,
)


def get_legacy_sheet_origins(*id_columns: str) -> tuple[Origin, ...]:
    """Return the legacy sheets that contain all the given id columns, highest priority first."""
    return tuple(
        sheet
        for sheet in (RUN_SHEET, PORTAL_LAB_SHEET, PORTAL_RUN_SHEET)
        if all(
            SHEET_COLUMN_MAPPING.get(name, name) in SOURCE_SCHEMAS[sheet.source].names
            for name in id_columns
        )
    )
