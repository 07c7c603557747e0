"""Same-as links that map library and workflow run aliases to their base ids."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from seqledger.functions.cells import filled
from seqledger.functions.hashing import hash_diff, hash_key
from seqledger.functions.identifiers import base_library_id, is_library_alias
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel, Model
from seqledger.quality.checks import not_null, relationship, unique
from seqledger.staging.sheets import LINEAGE_COLUMNS, STAGE_RUN_ALIASES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.vault.hubs import HUB_LIBRARY, HUB_WORKFLOW_RUN, Hub


def _build_same_as_link(
    hub: Hub, upstream: Model, get_pairs: Callable[[Inputs], DataFrame]
) -> ComputedModel:
    """Build a link from a hub's alias ids to its base ids. Each load upserts the incoming pairs."""
    base_id, alias_id = (f"{prefix}_{hub.ids[0]}" for prefix in ("base", "alias"))
    link_key, base_key, alias_key = (
        f"{prefix}_{hub.hash_key}" for prefix in ("sal", "base", "alias")
    )
    schema = (
        Schema(link_key, base_key, alias_key)
        + LINEAGE_COLUMNS
        + Schema(base_id, alias_id)
    )
    table = TableSpec(f"same_as_{hub.entity}", schema, key=(link_key,))

    def compute(inputs: Inputs) -> DataFrame:
        return get_pairs(inputs).selectExpr(
            f"{hash_diff(hash_key(base_id), hash_key(alias_id))} AS {link_key}",
            f"{hash_key(base_id)} AS {base_key}",
            f"{hash_key(alias_id)} AS {alias_key}",
            inputs.load.stamp,
            "record_source",
            base_id,
            alias_id,
        )

    checks = (
        *not_null(table, link_key, base_key, alias_key, "load_datetime"),
        unique(table, link_key),
        *(
            relationship(table, foreign_key, hub.table, hub.hash_key)
            for foreign_key in (base_key, alias_key)
        ),
    )
    return ComputedModel(table, compute, (upstream,), StoredTable.merge, checks)


def _get_library_aliases(inputs: Inputs) -> DataFrame:
    """Map new top-up and rerun ids to their base library id, which may be absent from the hub."""
    aliases_df = inputs.new_rows(HUB_LIBRARY).where(is_library_alias("library_id"))
    return aliases_df.selectExpr(
        f"{base_library_id('library_id')} AS base_library_id",
        "library_id AS alias_library_id",
        "record_source",
    )


def _get_run_aliases(inputs: Inputs) -> DataFrame:
    """Return all current alias pairs; ``reports.identities`` resolves chains and detects cycles."""
    id_columns = ("base_portal_run_id", "alias_portal_run_id")
    pairs_df = inputs.read(STAGE_RUN_ALIASES).where(filled(*id_columns))
    return pairs_df.selectExpr(*id_columns, "'run_aliases' AS record_source").distinct()


SAME_AS_LIBRARY = _build_same_as_link(HUB_LIBRARY, HUB_LIBRARY, _get_library_aliases)
SAME_AS_WORKFLOW_RUN = _build_same_as_link(
    HUB_WORKFLOW_RUN, STAGE_RUN_ALIASES, _get_run_aliases
)
