"""Catalog of warehouse models by layer, with model selection and the full build entry point."""

from collections.abc import Iterable
from datetime import datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame

from seqledger.business import object_paths, object_state, same_as, workflow_state
from seqledger.business.effectivity import EFFECTIVITY_SATELLITES, LIBRARY_PERIODS
from seqledger.business.sequencing_state import SEQUENCING_RUN_DAYS
from seqledger.errors import WarehouseError
from seqledger.marts.files import MART_BAM, MART_FASTQ, MART_WORKFLOW_OUTPUT
from seqledger.marts.lims import MART_LIMS
from seqledger.marts.objects import OBJECT_CATALOG
from seqledger.marts.timeline import LIBRARY_TIMELINE
from seqledger.marts.workflows import MART_WORKFLOW
from seqledger.plans.load import Load
from seqledger.plans.model import Model
from seqledger.plans.warehouse import Warehouse, include_upstream_models
from seqledger.quality.checks import report_failures
from seqledger.staging.sheets import (
    STAGE_LIMS_SHEET,
    STAGE_RUN_ALIASES,
    STAGE_TRACKING_SHEET,
)
from seqledger.staging.usage import STAGE_USAGE_REPORT
from seqledger.vault.hubs import HUBS
from seqledger.vault.laboratory_satellites import LABORATORY_SATELLITES
from seqledger.vault.links import LINKS
from seqledger.vault.object_satellites import OBJECT_SATELLITES
from seqledger.vault.references import JOIN_INDEXES
from seqledger.vault.sequencing_satellites import SEQUENCING_SATELLITES
from seqledger.vault.workflow_satellites import (
    WORKFLOW_DEFINITIONS,
    WORKFLOW_SATELLITES,
)

LAYERS: dict[str, tuple[Model, ...]] = {
    "staging": (
        STAGE_TRACKING_SHEET,
        STAGE_LIMS_SHEET,
        STAGE_USAGE_REPORT,
        STAGE_RUN_ALIASES,
    ),
    "indexes": (
        *(index.ids for index in JOIN_INDEXES),
        *JOIN_INDEXES,
        WORKFLOW_DEFINITIONS,
    ),
    "raw_vault": (
        *OBJECT_SATELLITES,
        *HUBS,
        *WORKFLOW_SATELLITES,
        *LINKS,
        *LABORATORY_SATELLITES,
        *SEQUENCING_SATELLITES,
    ),
    "business_vault": (
        object_state.SAT_OBJECT_CURRENT,
        object_state.COVERED_BUCKETS,
        object_paths.OBJECT_BY_RUN,
        object_paths.OBJECT_BY_LIBRARY,
        LIBRARY_PERIODS,
        *EFFECTIVITY_SATELLITES,
        same_as.SAME_AS_LIBRARY,
        same_as.SAME_AS_WORKFLOW_RUN,
        SEQUENCING_RUN_DAYS,
        workflow_state.WORKFLOW_RUN_CURRENT,
        workflow_state.WORKFLOW_RUN_WITH_ALIASES,
    ),
    "marts": (MART_LIMS, MART_FASTQ, MART_BAM, MART_WORKFLOW, MART_WORKFLOW_OUTPUT),
}
MODELS = tuple(model for layer in LAYERS.values() for model in layer)

# These models rescan the full history, so they are loaded only when selected by name.
ON_DEMAND_MODELS = (object_state.OBJECT_DAILY_PERIODS, OBJECT_CATALOG, LIBRARY_TIMELINE)


def select(selectors: Iterable[str]) -> list[Model]:
    """Select models by model name, layer name or glob pattern such as ``hub_*``.

    A trailing ``+`` adds all downstream models; use it for a full refresh of a history table.
    """
    selected: dict[Model, None] = {}
    for selector in selectors:
        matches = _find_matching_models(selector.removesuffix("+"))
        selected |= dict.fromkeys(
            matches + _get_downstream_models(matches)
            if selector.endswith("+")
            else matches
        )
    return list(selected)


def build(warehouse: Warehouse, run_time: datetime, legacy: bool = False) -> DataFrame:
    """Load all available source data into every model, run the tests and return their results.

    Test failures are reported but drop no rows. Reruns add no duplicates, even after an interruption.
    """
    warehouse.run(MODELS, Load(run_time, legacy=legacy, open_ended=True))
    results_df = warehouse.test(MODELS)
    report_failures(results_df)
    return results_df


def _find_matching_models(selector: str) -> list[Model]:
    matches = [
        *LAYERS.get(selector, ()),
        *(model for model in MODELS if fnmatchcase(model.table.name, selector)),
        *(model for model in ON_DEMAND_MODELS if model.table.name == selector),
    ]
    if not matches:
        raise WarehouseError(f"no model or layer matches {selector!r}")
    return matches


def _get_downstream_models(models: list[Model]) -> list[Model]:
    """Return the direct and transitive dependents of ``models`` when all sources are loaded."""
    load = Load(datetime.min, legacy=True)
    return [
        model
        for model in MODELS
        if set(models).intersection(include_upstream_models([model], load))
    ]
