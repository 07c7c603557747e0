"""LIMS mart with one row per library and sequencing run."""

from pyspark.sql import DataFrame

from seqledger.business.effectivity import (
    EFFECTIVITY_SATELLITES,
    get_current_link_targets,
)
from seqledger.business.sequencing_state import SEQUENCING_RUN_DAYS
from seqledger.functions import identifiers
from seqledger.operators.joins import prepare_for_skew_join, filter_by_keys
from seqledger.operators.picking import (
    aggregate,
    get_max_row_per_key,
    get_min_row_per_key,
)
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_LIBRARY
from seqledger.vault.laboratory_satellites import (
    SAT_LIBRARY_TRACKING,
    TRACKING_ATTRIBUTES,
)
from seqledger.vault.links import LINK_LIBRARY_SEQUENCING_RUN


def _get_sequenced_libraries(inputs: Inputs) -> DataFrame:
    """Return known libraries paired with runs that succeeded on any day or have no recorded status."""
    run_outcomes_df = aggregate(
        inputs.read(SEQUENCING_RUN_DAYS),
        ["sequencing_run_id"],
        "bool_or(status IS NULL OR status = 'SUCCEEDED') AS usable",
    )
    failed_runs_df = prepare_for_skew_join(run_outcomes_df.where("NOT usable"))
    library_runs_df = inputs.read(LINK_LIBRARY_SEQUENCING_RUN).select(
        "library_id", "sequencing_run_id"
    )
    library_ids_df = inputs.read(HUB_LIBRARY, repeats_ok=True).select("library_id")
    return filter_by_keys(library_runs_df, library_ids_df).join(
        failed_runs_df, "sequencing_run_id", "left_anti"
    )


def _deduplicate_aliases(library_runs_df: DataFrame) -> DataFrame:
    """Keep one row per run and base library, preferring the longest alias (the latest top-up)."""
    normalized_df = library_runs_df.selectExpr(
        "sequencing_run_id",
        f"{identifiers.base_library_id('library_id')} AS library_id",
        f"IF({identifiers.is_library_alias('library_id')}, library_id, NULL) AS alias_library_id",
        "library_id AS original_id",
    )
    order_by = ["-coalesce(length(alias_library_id), 0)", "original_id"]
    return get_min_row_per_key(
        normalized_df, ["sequencing_run_id", "library_id"], order_by
    )


def _build_library_profiles(inputs: Inputs) -> DataFrame:
    """Combine each library's current link targets and latest attributes for a single join."""
    history_df = inputs.read(SAT_LIBRARY_TRACKING)
    latest_attributes_df = get_max_row_per_key(
        history_df.selectExpr("library_id", "load_datetime", *TRACKING_ATTRIBUTES),
        ["library_id"],
        ["load_datetime"],
    )
    link_targets_df = get_current_link_targets(inputs, EFFECTIVITY_SATELLITES)
    return link_targets_df.join(latest_attributes_df, "library_id", "full")


def _build_lims_mart(inputs: Inputs) -> DataFrame:
    profiles_df = _build_library_profiles(inputs).withColumnRenamed(
        "library_id", "original_id"
    )
    run_date_expr = identifiers.sequencing_run_date("sequencing_run_id")
    return (
        _deduplicate_aliases(_get_sequenced_libraries(inputs))
        .join(prepare_for_skew_join(profiles_df), "original_id", "left")
        .selectExpr("* EXCEPT (original_id)", f"{run_date_expr} AS sequencing_run_date")
    )


MART_LIMS = ComputedModel(
    TableSpec(
        "mart_lims",
        Schema(
            "sequencing_run_id, sequencing_run_date date, library_id, alias_library_id",
            *(satellite.partner_id for satellite in EFFECTIVITY_SATELLITES),
            *TRACKING_ATTRIBUTES,
            "load_datetime timestamp_ntz",
        ),
        descending_by=("sequencing_run_date", "library_id", "sequencing_run_id"),
    ),
    _build_lims_mart,
    upstream=(
        HUB_LIBRARY,
        LINK_LIBRARY_SEQUENCING_RUN,
        SEQUENCING_RUN_DAYS,
        SAT_LIBRARY_TRACKING,
        *EFFECTIVITY_SATELLITES,
    ),
)
