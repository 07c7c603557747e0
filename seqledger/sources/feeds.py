"""Read multi-table CDC feeds and resolve the foreign keys between their source tables.

A column ``x_ref`` references the ``record_id`` of source table ``x`` in the same feed. Updates can
change business IDs, so a foreign key resolves to every ID its target record has ever had.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seqledger.functions.cells import clean, filled
from seqledger.functions.sql import literal, is_in
from seqledger.operators.picking import aggregate

# Statuses that mark a workflow run as started (including waiting to run) or finished.
STARTED_STATUSES = ("READY", "INITIALIZING", "QUEUED", "PREPARING_INPUTS", "RUNNING")
TERMINAL_STATUSES = ("SUCCEEDED", "FAILED", "ABORTED")
RUN_STATUSES = ("DRAFT", *STARTED_STATUSES, *TERMINAL_STATUSES, "RESOLVED")

# CDC operation codes: insert, update and delete.
OPERATIONS = ("I", "U", "D")

# Sort columns that order changes from earliest to latest.
CHANGE_ORDER = ("cdc_timestamp", "change_seq")


def filter_source_table(feed: DataFrame, source_table: str) -> DataFrame:
    """Filter a feed to the records of one source table."""
    return feed.where(f"source_table = {literal(source_table)}")


def unpivot_feed(
    feed: DataFrame,
    projections: list[tuple[str, list[str]]],
    aliases: Sequence[str],
    *columns: str,
) -> DataFrame:
    """Unpivot each record into one row per SQL projection defined for its source table."""
    stack_args = ", ".join(
        ", ".join([literal(table), *exprs]) for table, exprs in projections
    )
    stack_expr = (
        f"stack({len(projections)}, {stack_args}) AS (applies_to, {', '.join(aliases)})"
    )
    return (
        feed.where(is_in("source_table", dict(projections)))
        .selectExpr("source_table", stack_expr, *columns)
        .where("source_table = applies_to")
        .drop("source_table", "applies_to")
    )


@dataclass(frozen=True)
class FeedId:
    """A business ID in a feed: the SQL expression ``value`` on ``source_table``, aliased ``name``.

    If ``counts_once`` is set, only a record's first change affects the records that reference it.
    """

    source_table: str
    value: str
    name: str
    counts_once: bool = False

    @property
    def ref(self) -> str:
        return f"{self.source_table}_ref"

    @property
    def column(self) -> str:
        return f"{self.value} AS {self.name}"

    def ids(self, feed: DataFrame, *columns: str) -> DataFrame:
        """Select the join key and business ID of every record with a non-empty ID."""
        records = filter_source_table(feed, self.source_table).where(filled(self.value))
        return records.selectExpr(f"record_id AS {self.ref}", self.column, *columns)

    def resolve(self, df: DataFrame, feed: DataFrame) -> DataFrame:
        """Join each row to every ID its referenced record has had, dropping unmatched rows."""
        return df.drop(self.name).join(self.ids(feed).distinct(), self.ref)


def resolve_junction_pairs(
    junction: DataFrame, feed: DataFrame, left: FeedId, right: FeedId
) -> DataFrame:
    """Resolve junction rows to business ID pairs with their association time, ``tied_at``.

    Junction rows are deduplicated before the joins. A pair can still appear more than once if
    several records share one of its IDs.
    """
    refs = aggregate(junction, [left.ref, right.ref], "min(cdc_timestamp) AS tied_at")
    pairs = right.resolve(left.resolve(refs, feed), feed)
    return pairs.selectExpr(left.name, right.name, "tied_at")


# Manually entered IDs are cleaned; machine-generated run IDs are used as is.
LIBRARY = FeedId("library", clean("library_id"), "library_id")
SAMPLE = FeedId("sample", clean("sample_id"), "sample_id")
EXTERNAL_SAMPLE = FeedId("sample", clean("external_sample_id"), "external_sample_id")
INTERNAL_SUBJECT = FeedId("individual", clean("individual_id"), "internal_subject_id")
EXTERNAL_SUBJECT = FeedId("subject", clean("subject_id"), "external_subject_id")
PROJECT = FeedId("project", clean("project_id"), "project_id")
OWNER = FeedId("contact", clean("contact_id"), "owner_id")
SEQUENCED_LIBRARY = FeedId("association", clean("library_id"), "library_id")
SEQUENCING_RUN = FeedId("sequence", "instrument_run_id", "sequencing_run_id")
WORKFLOW_RUN = FeedId("run", "portal_run_id", "portal_run_id")
# A workflow definition has no business ID. Its runs depend only on its existence.
DEFINITION = FeedId("definition", "'known'", "definition", counts_once=True)
