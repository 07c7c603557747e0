"""End-of-day status of each sequencing run, accounting for late-arriving records."""

from functools import partial

from pyspark.sql import DataFrame

from seqledger.operators.picking import get_max_row_per_key
from seqledger.operators.upserts import build_newer_condition, build_update_mapping
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import unique
from seqledger.sources.feeds import CHANGE_ORDER, SEQUENCING_RUN
from seqledger.sources.schemas import SEQUENCING_CHANGES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

_CHANGE_SCHEMA = SEQUENCING_CHANGES.only("status, cdc_timestamp, change_seq")
_RUN_DAYS_SPEC = TableSpec(
    "sequencing_run_days",
    Schema("sequencing_run_id, day date") + _CHANGE_SCHEMA,
    key=("sequencing_run_id", "day"),
)
_IS_LATER = build_newer_condition(*CHANGE_ORDER)


def _get_latest_change_per_day(inputs: Inputs) -> DataFrame:
    day_expr = "CAST(cdc_timestamp AS date) AS day"
    changes_df = SEQUENCING_RUN.ids(
        inputs.changes("sequencing_changes"), day_expr, *_CHANGE_SCHEMA.names
    )
    return get_max_row_per_key(
        changes_df.select(*_RUN_DAYS_SPEC.schema.names),
        _RUN_DAYS_SPEC.key,
        CHANGE_ORDER,
    )


# Unlike the append-only daily satellite, this updates an existing day when a newer change arrives.
SEQUENCING_RUN_DAYS = ComputedModel(
    _RUN_DAYS_SPEC,
    _get_latest_change_per_day,
    write=partial(
        StoredTable.merge,
        update=build_update_mapping(*_CHANGE_SCHEMA.names),
        when=_IS_LATER,
    ),
    tests=(unique(_RUN_DAYS_SPEC, *_RUN_DAYS_SPEC.key),),
    sources=("sequencing_changes",),
)
