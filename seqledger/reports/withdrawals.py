"""Report relationships deleted in the source service, which vault links retain permanently."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from seqledger.functions.cells import filled
from seqledger.functions.sql import struct
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.sources import feeds
from seqledger.sources.feeds import CHANGE_ORDER, FeedId, filter_source_table


class JunctionTable(NamedTuple):
    """A source table that links two IDs, each stored inline or referenced by a foreign key."""

    feed: str
    source_table: str
    left: FeedId
    right: FeedId


JUNCTION_TABLES = {
    "library_project": JunctionTable(
        "metadata_changes", "library_project", feeds.LIBRARY, feeds.PROJECT
    ),
    "project_owner": JunctionTable(
        "metadata_changes", "project_contact", feeds.PROJECT, feeds.OWNER
    ),
    "subject": JunctionTable(
        "metadata_changes",
        "subject_individual",
        feeds.INTERNAL_SUBJECT,
        feeds.EXTERNAL_SUBJECT,
    ),
    "library_sequencing_run": JunctionTable(
        "sequencing_changes",
        "association",
        feeds.SEQUENCED_LIBRARY,
        feeds.SEQUENCING_RUN,
    ),
    "library_workflow_run": JunctionTable(
        "workflow_changes", "association", feeds.LIBRARY, feeds.WORKFLOW_RUN
    ),
}


def find_withdrawn_pairs(feed: DataFrame, junction: JunctionTable) -> DataFrame:
    """The pairs all of whose junction records end in a delete; one entered again is not listed."""
    records = filter_source_table(feed, junction.source_table)
    sides = (junction.left, junction.right)
    inline_sides = [
        side for side in sides if side.source_table == junction.source_table
    ]
    referenced_sides = [side for side in sides if side not in inline_sides]
    associations = aggregate(
        records,
        [
            "record_id",
            *(side.column for side in inline_sides),
            *(side.ref for side in referenced_sides),
        ],
        "min(cdc_timestamp) AS asserted_at",
    )
    deleted_at_expr = f"max_by(IF(op = 'D', cdc_timestamp, NULL), {struct(CHANGE_ORDER)}) AS deleted_at"
    pairs = associations.join(
        prepare_for_skew_join(aggregate(records, ["record_id"], deleted_at_expr)),
        "record_id",
    )
    for side in referenced_sides:
        pairs = side.resolve(pairs, feed)
    pair_states = aggregate(
        pairs.where(filled(junction.left.name, junction.right.name)),
        [f"{junction.left.name} AS left_id", f"{junction.right.name} AS right_id"],
        "min(asserted_at) AS first_asserted",
        "IF(every(deleted_at IS NOT NULL), max(deleted_at), NULL) AS withdrawn_at",
    )
    return pair_states.where("withdrawn_at IS NOT NULL")
