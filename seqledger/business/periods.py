"""Derive validity periods from timestamped observations of (key, link target) pairs.

A pair is effective from its first observation until the key's next new target appears, so returning
to an earlier target does not reopen its period. Timestamp ties are broken by target id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.functions.sql import alias_if_needed
from seqledger.functions.times import period_end_columns
from seqledger.operators.affected import AffectedRows
from seqledger.operators.picking import aggregate
from seqledger.operators.timeline import Timeline
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

PERIOD_SCHEMA = Schema(
    "effective_from timestamp_ntz, effective_to timestamp_ntz, is_current smallint"
)


def get_first_observations(observations_df: DataFrame, *pair_columns: str) -> DataFrame:
    """Return one row per pair with the minimum of ``effective_from`` and of each other column."""
    min_exprs = (
        f"min({name}) AS {name}"
        for name in observations_df.columns
        if name not in pair_columns
    )
    return aggregate(observations_df, pair_columns, *min_exprs)


def build_periods(
    observations_df: DataFrame, key: Sequence[str], target_column: str
) -> DataFrame:
    """Return one row per pair with ``effective_from``, ``effective_to`` and ``is_current``."""
    first_seen_df = get_first_observations(observations_df, *key, target_column)
    timeline = Timeline.of(first_seen_df, key, ["effective_from", target_column])
    return timeline.following("effective_from", "next_from").rows.selectExpr(
        *first_seen_df.columns, *period_end_columns("next_from IS NULL", "next_from")
    )


def recompute_affected_periods(
    observations_df: DataFrame,
    stored: StoredTable,
    key: Sequence[str],
    target_column: str,
    **stored_as: str,
) -> DataFrame:
    """Recompute periods for only the keys with new observations, ready to merge into ``stored``.

    A stored period summarizes all earlier observations of its pair, so the result is independent of
    arrival order and batching. ``stored_as`` maps observation columns that the table does not have
    under the same name to SQL expressions.
    """
    if not stored.is_empty():
        affected = AffectedRows.by(observations_df, *key)
        columns = (
            alias_if_needed(stored_as.get(name, name), name)
            for name in observations_df.columns
        )
        observations_df = affected.rows.unionByName(
            affected.among(stored.read().selectExpr(*columns))
        )
    return build_periods(observations_df, key, target_column)
