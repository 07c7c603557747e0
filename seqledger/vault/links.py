"""Data Vault links: every observed pair of business keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.functions.cells import clean_columns, filled
from seqledger.functions.hashing import hash_diff
from seqledger.plans.load import Inputs
from seqledger.plans.model import Writer
from seqledger.quality.checks import Check, not_null, relationship, unique
from seqledger.sources import feeds
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault import hubs, origins, references
from seqledger.vault.hubs import Hub
from seqledger.vault.join_index import JoinIndex, Reference
from seqledger.vault.origins import (
    REGISTER,
    MultiOriginModel,
    Origin,
    deduplicate_by_origin_priority,
)
from seqledger.vault.references import REGISTER_INDEX, SEQUENCING_INDEX, WORKFLOW_INDEX


class Link(MultiOriginModel):
    """An append-only table of key pairs between an ``owner`` hub and a ``partner`` hub.

    Each row stores both business keys alongside the hash keys. Readers can therefore skip the hub
    joins, and retain pairs whose library appears only in the sequencing or workflow service.
    """

    def __init__(
        self,
        name: str,
        hash_key: str,
        owner: Hub,
        partner: Hub,
        sources: Sequence[Origin],
    ):
        self.owner = owner
        self.partner = partner
        self.ids = (*owner.ids, *partner.ids)
        self.hash_key = hash_key
        self.hash_value = hash_diff(partner.hash_value, owner.hash_value)
        self.origins = sources
        key_schema = Schema(hash_key, partner.hash_key, owner.hash_key)
        self.table = TableSpec(
            name, key_schema + LINEAGE_COLUMNS + Schema(*self.ids), key=(hash_key,)
        )

    def fed_by(self, *sources: str) -> Link:
        """Return a copy of this link restricted to origins from the given source tables."""
        selected_origins = [
            origin for origin in self.origins if origin.source in sources
        ]
        return Link(
            self.table.name, self.hash_key, self.owner, self.partner, selected_origins
        )

    def rows(self, inputs: Inputs) -> DataFrame:
        pairs_df = deduplicate_by_origin_priority(
            self.offers(inputs, self.ids).where(filled(*self.ids)), self.ids
        )
        return pairs_df.selectExpr(
            *(
                f"{model.hash_value} AS {model.hash_key}"
                for model in (self, self.partner, self.owner)
            ),
            inputs.load.stamp,
            self.record_source,
            *self.ids,
        )

    def writer(self, inputs: Inputs) -> Writer:
        return StoredTable.append_unseen

    def checks(self) -> Sequence[Check]:
        linked_hubs = (self.partner, self.owner)
        hub_keys = [hub.hash_key for hub in linked_hubs]
        return (
            *not_null(self.table, self.hash_key, *hub_keys, "load_datetime"),
            unique(self.table, self.hash_key),
            unique(self.table, *hub_keys),
            *(relationship(self.table, hub.hash_key, hub.table) for hub in linked_hubs),
        )


def _build_sheet_link(
    name: str, owner: Hub, partner: Hub, *register_origins: Origin
) -> Link:
    """Build a link from ids that share a sheet row, plus any pairs from the register."""
    sheet_origins = (
        origins.TRACKING_OCCURRENCES,
        *origins.get_legacy_sheet_origins(*owner.ids, *partner.ids),
    )
    return Link(
        name,
        f"{owner.entity}_{partner.entity}_hk",
        owner,
        partner,
        (*sheet_origins, *register_origins),
    )


def _build_library_pair_origin(index: JoinIndex, reference: Reference) -> Origin:
    """Build an origin that pairs a record's own library id with the referenced record's ids."""
    return index.origin(reference).with_values(library_id=feeds.LIBRARY.value)


def _read_portal_workflow_libraries(inputs: Inputs) -> DataFrame:
    """Join each legacy portal workflow run to the libraries whose lanes it read."""
    read = inputs.sources.read
    runs_df = read("legacy_workflows").selectExpr("id AS workflow_id", "portal_run_id")
    lanes_df = read("legacy_library_runs").selectExpr(
        "id AS libraryrun_id", *clean_columns("library_id")
    )
    return (
        read("legacy_workflow_links")
        .join(runs_df, "workflow_id")
        .join(lanes_df, "libraryrun_id")
    )


LINK_LIBRARY_SAMPLE = _build_sheet_link(
    "link_library_sample",
    hubs.HUB_LIBRARY,
    hubs.HUB_SAMPLE,
    _build_library_pair_origin(REGISTER_INDEX, references.LIBRARY_SAMPLE),
)
LINK_LIBRARY_EXTERNAL_SAMPLE = _build_sheet_link(
    "link_library_external_sample",
    hubs.HUB_LIBRARY,
    hubs.HUB_EXTERNAL_SAMPLE,
    _build_library_pair_origin(REGISTER_INDEX, references.LIBRARY_EXTERNAL_SAMPLE),
)
LINK_LIBRARY_EXTERNAL_SUBJECT = _build_sheet_link(
    "link_library_external_subject",
    hubs.HUB_LIBRARY,
    hubs.HUB_EXTERNAL_SUBJECT,
    _build_library_pair_origin(REGISTER_INDEX, references.LIBRARY_EXTERNAL_SUBJECT),
)
LINK_LIBRARY_PROJECT = _build_sheet_link(
    "link_library_project",
    hubs.HUB_LIBRARY,
    hubs.HUB_PROJECT,
    REGISTER_INDEX.origin(references.LIBRARY_PROJECT),
)
LINK_LIBRARY_EXPERIMENT = _build_sheet_link(
    "link_library_experiment", hubs.HUB_LIBRARY, hubs.HUB_EXPERIMENT
)
LINK_LIBRARY_INTERNAL_SUBJECT = _build_sheet_link(
    "link_library_internal_subject", hubs.HUB_LIBRARY, hubs.HUB_INTERNAL_SUBJECT
)
LINK_LIBRARY_OWNER = _build_sheet_link(
    "link_library_owner", hubs.HUB_LIBRARY, hubs.HUB_OWNER
)
LINK_PROJECT_OWNERSHIP = _build_sheet_link(
    "link_project_ownership",
    hubs.HUB_PROJECT,
    hubs.HUB_OWNER,
    REGISTER_INDEX.origin(references.PROJECT_OWNER),
)
LINK_SAMPLE_EXTERNAL = _build_sheet_link(
    "link_internal_to_external_sample",
    hubs.HUB_SAMPLE,
    hubs.HUB_EXTERNAL_SAMPLE,
    REGISTER.ids(feeds.SAMPLE, feeds.EXTERNAL_SAMPLE),
)
LINK_SUBJECT_EXTERNAL = _build_sheet_link(
    "link_internal_to_external_subject",
    hubs.HUB_INTERNAL_SUBJECT,
    hubs.HUB_EXTERNAL_SUBJECT,
    REGISTER_INDEX.origin(references.SUBJECT_IDS),
)
LINK_LIBRARY_SEQUENCING_RUN = Link(
    "link_library_sequencing_run",
    "library_sequencing_run_hk",
    hubs.HUB_LIBRARY,
    hubs.HUB_SEQUENCING_RUN,
    (
        origins.RUN_SHEET,
        origins.PORTAL_LANES,
        origins.PORTAL_RUN_SHEET,
        _build_library_pair_origin(SEQUENCING_INDEX, references.SEQUENCED_LIBRARY),
    ),
)
LINK_LIBRARY_WORKFLOW_RUN = Link(
    "link_library_workflow_run",
    "library_workflow_run_hk",
    hubs.HUB_LIBRARY,
    hubs.HUB_WORKFLOW_RUN,
    (
        Origin("legacy_workflow_links", _read_portal_workflow_libraries, legacy=True),
        WORKFLOW_INDEX.origin(references.ANALYSED_LIBRARY),
    ),
)

LINKS = (
    LINK_LIBRARY_SAMPLE,
    LINK_LIBRARY_EXTERNAL_SAMPLE,
    LINK_LIBRARY_EXTERNAL_SUBJECT,
    LINK_LIBRARY_PROJECT,
    LINK_LIBRARY_EXPERIMENT,
    LINK_LIBRARY_INTERNAL_SUBJECT,
    LINK_LIBRARY_OWNER,
    LINK_PROJECT_OWNERSHIP,
    LINK_SAMPLE_EXTERNAL,
    LINK_SUBJECT_EXTERNAL,
    LINK_LIBRARY_SEQUENCING_RUN,
    LINK_LIBRARY_WORKFLOW_RUN,
)
