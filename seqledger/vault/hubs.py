"""Hubs: one row per business key, with its highest-priority source and first and last seen times."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame

from seqledger.functions import hashing
from seqledger.functions.cells import filled
from seqledger.functions.sql import literal
from seqledger.operators.upserts import build_update_mapping
from seqledger.plans.load import Inputs
from seqledger.plans.model import Writer
from seqledger.quality.checks import Check, not_null, unique
from seqledger.sources import feeds
from seqledger.sources.objects import ADDRESS_COLUMNS
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault import origins
from seqledger.vault.origins import (
    MultiOriginModel,
    Origin,
    deduplicate_by_origin_priority,
)


@dataclass(frozen=True, eq=False, repr=False)
class Hub(MultiOriginModel):
    """A Data Vault hub storing the business keys of one entity type.

    Each key retains its original load timestamp and record source; later loads only update
    ``last_seen_datetime``. Rows are never removed, even when deleted in the source.
    """

    entity: str
    ids: tuple[str, ...]
    origins: Sequence[Origin]

    @property
    def hash_key(self) -> str:
        """The name of the hash key column."""
        return f"{self.entity}_hk"

    @property
    def hash_value(self) -> str:
        """The SQL expression that computes the hash key from the business key."""
        return hashing.hash_key(*self.ids)

    @cached_property
    def table(self) -> TableSpec:
        return TableSpec(f"hub_{self.entity}", self._schema, key=(self.hash_key,))

    def sightings(self, inputs: Inputs) -> DataFrame:
        return self._stamped(self._keys(inputs), inputs)

    def rows(self, inputs: Inputs) -> DataFrame:
        keys_df = deduplicate_by_origin_priority(self._keys(inputs), self.ids)
        return self._stamped(inputs.placed(self, keys_df, self.hash_value), inputs)

    def writer(self, inputs: Inputs) -> Writer:
        return partial(
            StoredTable.merge, update=build_update_mapping("last_seen_datetime")
        )

    def checks(self) -> Sequence[Check]:
        return (
            *not_null(self.table, self.hash_key, *self.ids, "load_datetime"),
            unique(self.table, self.hash_key),
        )

    @property
    def _schema(self) -> Schema:
        key_schema = Schema(self.hash_key, *self.ids)
        return key_schema + LINEAGE_COLUMNS + Schema("last_seen_datetime timestamp_ntz")

    def _keys(self, inputs: Inputs) -> DataFrame:
        return self.offers(inputs, self.ids).where(filled(*self.ids))

    def _stamped(self, keys_df: DataFrame, inputs: Inputs) -> DataFrame:
        return keys_df.selectExpr(
            f"{self.hash_value} AS {self.hash_key}",
            *self.ids,
            inputs.load.stamp,
            self.record_source,
            f"{literal(inputs.load.run_time)} AS last_seen_datetime",
        )


class ObjectHub(Hub):
    """The hub of stored objects, keyed by bucket and path. This is the largest hub."""

    hash_key = "s3object_hk"
    hash_value = hashing.hash_key(hashing.object_uri(*ADDRESS_COLUMNS))

    @cached_property
    def table(self) -> TableSpec:
        # Include the bucket in the key: a slash in its name could give two objects the same URI.
        key = (self.hash_key, "bucket")
        return TableSpec(
            "hub_object", self._schema, key, self.hash_key, arrives_bucketed=True
        )


def _read_tracking_rows(inputs: Inputs) -> DataFrame:
    """Read tracking rows, skipping unchanged re-exports. An initial load need not filter them out."""
    origin = (
        origins.TRACKING_OCCURRENCES
        if inputs.horizon is None
        else origins.TRACKING_CHANGES
    )
    return origin.read(inputs)


def _build_laboratory_hub(entity: str, register_id: feeds.FeedId | None = None) -> Hub:
    """Build a hub of IDs sourced from the sheets and, optionally, the register."""
    id_column = f"{entity}_id"
    register_origins = [origins.REGISTER.ids(register_id)] if register_id else []
    tracking_origin = replace(origins.TRACKING_CHANGES, read=_read_tracking_rows)
    return Hub(
        entity,
        (id_column,),
        (
            tracking_origin,
            *origins.get_legacy_sheet_origins(id_column),
            *register_origins,
        ),
    )


HUB_LIBRARY = _build_laboratory_hub("library", feeds.LIBRARY)
HUB_SAMPLE = _build_laboratory_hub("sample", feeds.SAMPLE)
HUB_EXTERNAL_SAMPLE = _build_laboratory_hub("external_sample", feeds.EXTERNAL_SAMPLE)
HUB_INTERNAL_SUBJECT = _build_laboratory_hub("internal_subject", feeds.INTERNAL_SUBJECT)
HUB_EXTERNAL_SUBJECT = _build_laboratory_hub("external_subject", feeds.EXTERNAL_SUBJECT)
HUB_PROJECT = _build_laboratory_hub("project", feeds.PROJECT)
HUB_OWNER = _build_laboratory_hub("owner", feeds.OWNER)
HUB_EXPERIMENT = _build_laboratory_hub("experiment")

HUB_SEQUENCING_RUN = Hub(
    "sequencing_run",
    ("sequencing_run_id",),
    (
        origins.PORTAL_SEQUENCE_EVENTS,
        origins.PORTAL_SEQUENCES,
        origins.PORTAL_LANES,
        origins.PORTAL_RUN_SHEET,
        origins.RUN_SHEET,
        origins.SEQUENCING.ids(feeds.SEQUENCING_RUN),
    ),
)
HUB_WORKFLOW_RUN = Hub(
    "workflow_run",
    ("portal_run_id",),
    (
        origins.build_legacy_origin("legacy_workflows"),
        origins.WORKFLOWS.ids(feeds.WORKFLOW_RUN),
        origins.ALIAS_LIST.with_values(
            portal_run_id="explode(array(base_portal_run_id, alias_portal_run_id))"
        ),
    ),
)
HUB_OBJECT = ObjectHub(
    "object",
    ADDRESS_COLUMNS,
    (origins.FILE_FEED, origins.build_legacy_origin("legacy_objects")),
)

LIBRARY_PARTNER_HUBS = (
    HUB_SAMPLE,
    HUB_EXTERNAL_SAMPLE,
    HUB_INTERNAL_SUBJECT,
    HUB_EXTERNAL_SUBJECT,
    HUB_PROJECT,
    HUB_OWNER,
    HUB_EXPERIMENT,
)
HUBS = (
    HUB_OBJECT,
    HUB_LIBRARY,
    *LIBRARY_PARTNER_HUBS,
    HUB_SEQUENCING_RUN,
    HUB_WORKFLOW_RUN,
)
