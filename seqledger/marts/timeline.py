"""Point-in-time table with all of a library's link targets in one row per validity interval."""

from pyspark.sql import DataFrame

from seqledger.business.effectivity import EFFECTIVITY_SATELLITES, LIBRARY_PERIODS
from seqledger.functions.sql import to_flag
from seqledger.functions.times import END_OF_TIME
from seqledger.operators.picking import aggregate
from seqledger.operators.timeline import Timeline
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import unique
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema

_PARTNER_NAMES_BY_ID_COLUMN = {
    satellite.partner_id: satellite.partner.name for satellite in EFFECTIVITY_SATELLITES
}


def _build_library_timeline(inputs: Inputs) -> DataFrame:
    """Build one row per library and period start, forward-filling other links instead of joining."""
    pivot_exprs = (
        f"max(IF(link = '{link}', partner_id, NULL)) AS {id_column}"
        for id_column, link in _PARTNER_NAMES_BY_ID_COLUMN.items()
    )
    group_by = ["library_id", "effective_from AS valid_from"]
    period_starts_df = aggregate(inputs.read(LIBRARY_PERIODS), group_by, *pivot_exprs)
    timeline = Timeline.of(period_starts_df, ["library_id"], ["valid_from"])
    intervals = timeline.following("valid_from", "next_from").latest(
        list(_PARTNER_NAMES_BY_ID_COLUMN), "partners"
    )
    return intervals.rows.selectExpr(
        "library_id",
        "valid_from",
        f"coalesce(next_from, {END_OF_TIME}) AS valid_to",
        f"{to_flag('next_from IS NULL')} AS is_current",
        "partners.*",
    )


_TIMELINE_TABLE = TableSpec(
    "library_timeline",
    Schema(
        "library_id, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current smallint",
        *_PARTNER_NAMES_BY_ID_COLUMN,
    ),
    key=("library_id", "valid_from"),
    sort_by=("library_id", "valid_from"),
)
LIBRARY_TIMELINE = ComputedModel(
    _TIMELINE_TABLE,
    _build_library_timeline,
    upstream=(LIBRARY_PERIODS,),
    tests=(unique(_TIMELINE_TABLE, *_TIMELINE_TABLE.key),),
)
