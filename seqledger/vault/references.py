"""Foreign key references that the vault resolves in the three service feeds, and their join indexes."""

from seqledger.sources import feeds
from seqledger.vault.join_index import JoinIndex, Reference


def _build_history_reference(
    source_table: str, target: feeds.FeedId, attributes: str
) -> Reference:
    """Build a reference that retains each individual change record."""
    return Reference(
        source_table, (target,), f"change_seq, op, record_id, {attributes}"
    )


_COMMENT_COLUMNS = "comment_text, created_at, created_by, updated_at, is_deleted"

LIBRARY_SAMPLE = Reference("library", (feeds.SAMPLE,), "library_id")
LIBRARY_EXTERNAL_SAMPLE = Reference("library", (feeds.EXTERNAL_SAMPLE,), "library_id")
LIBRARY_EXTERNAL_SUBJECT = Reference("library", (feeds.EXTERNAL_SUBJECT,), "library_id")
LIBRARY_PROJECT = Reference("library_project", (feeds.LIBRARY, feeds.PROJECT))
PROJECT_OWNER = Reference("project_contact", (feeds.PROJECT, feeds.OWNER))
SUBJECT_IDS = Reference(
    "subject_individual", (feeds.INTERNAL_SUBJECT, feeds.EXTERNAL_SUBJECT)
)
REGISTER_INDEX = JoinIndex(
    "metadata_changes",
    LIBRARY_SAMPLE,
    LIBRARY_EXTERNAL_SAMPLE,
    LIBRARY_EXTERNAL_SUBJECT,
    LIBRARY_PROJECT,
    PROJECT_OWNER,
    SUBJECT_IDS,
)

SEQUENCING_STATE = _build_history_reference(
    "state", feeds.SEQUENCING_RUN, "sequence_ref, status, state_timestamp, comment_text"
)
SEQUENCING_COMMENT = _build_history_reference(
    "comment", feeds.SEQUENCING_RUN, f"sequence_ref, {_COMMENT_COLUMNS}, target_type"
)
SEQUENCED_LIBRARY = _build_history_reference(
    "association",
    feeds.SEQUENCING_RUN,
    "sequence_ref, library_id, association_date, status",
)
SEQUENCING_INDEX = JoinIndex(
    "sequencing_changes", SEQUENCING_STATE, SEQUENCING_COMMENT, SEQUENCED_LIBRARY
)

RUN_DEFINITION = _build_history_reference(
    "run",
    feeds.DEFINITION,
    "definition_ref, portal_run_id, execution_id, workflow_run_name, comment_text, analysis_run_id",
)
WORKFLOW_STATE = _build_history_reference(
    "state",
    feeds.WORKFLOW_RUN,
    "run_ref, status, state_timestamp, comment_text, payload_id",
)
WORKFLOW_COMMENT = _build_history_reference(
    "comment",
    feeds.WORKFLOW_RUN,
    f"run_ref, {_COMMENT_COLUMNS}, analysis_run_id, severity",
)
ANALYSED_LIBRARY = Reference("association", (feeds.WORKFLOW_RUN, feeds.LIBRARY))
WORKFLOW_INDEX = JoinIndex(
    "workflow_changes",
    RUN_DEFINITION,
    WORKFLOW_STATE,
    WORKFLOW_COMMENT,
    ANALYSED_LIBRARY,
)

JOIN_INDEXES = (REGISTER_INDEX, SEQUENCING_INDEX, WORKFLOW_INDEX)
