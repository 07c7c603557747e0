"""Streaming loaders for the sequencing and workflow change feeds."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.business.workflow_state import RUN_END, RUN_START, STATE_SORT_KEY
from seqledger.functions.cells import filled
from seqledger.functions.sql import struct
from seqledger.operators.affected import AffectedRows
from seqledger.operators.picking import aggregate
from seqledger.sources.feeds import (
    SEQUENCED_LIBRARY,
    SEQUENCING_RUN,
    WORKFLOW_RUN,
    filter_source_table,
)
from seqledger.sources.schemas import WORKFLOW_CHANGES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.streaming.follower import StreamingJoinLoader, build_join_state_spec
from seqledger.vault.links import LINK_LIBRARY_SEQUENCING_RUN


class LibraryRunFollower(StreamingJoinLoader):
    """Appends each distinct (library, sequencing run) pair as soon as both sides have arrived."""

    feed = "sequencing_changes"
    link = LINK_LIBRARY_SEQUENCING_RUN
    target = SEQUENCING_RUN
    spec = TableSpec(
        "stream_library_run_link",
        Schema(link.hash_key, *link.ids),
        key=(link.hash_key,),
        bucket_by=link.hash_key,
    )
    held_spec = build_join_state_spec(spec, target, Schema("library_id"))

    def referring(self, batch_df: DataFrame) -> DataFrame:
        return filter_source_table(batch_df, "association").selectExpr(
            "sequence_ref", SEQUENCED_LIBRARY.column
        )

    def revisit(self, resolved_df: DataFrame) -> None:
        pairs_df = (
            resolved_df.where(filled("library_id")).select(*self.link.ids).distinct()
        )
        self.table.append_unseen(
            pairs_df.selectExpr(f"{self.link.hash_value} AS {self.link.hash_key}", "*")
        )


class WorkflowStatusFollower(StreamingJoinLoader):
    """Recomputes the status, start time and end time of each workflow run affected by a batch."""

    feed = "workflow_changes"
    target = WORKFLOW_RUN
    spec = TableSpec(
        "stream_workflow_status",
        Schema(
            """portal_run_id, state_changes bigint, run_status, run_start timestamp_ntz,
            run_end timestamp_ntz"""
        ),
        key=("portal_run_id",),
        bucket_by="portal_run_id",
    )
    state = WORKFLOW_CHANGES.only("change_seq, cdc_timestamp, status, state_timestamp")
    held_spec = build_join_state_spec(spec, target, state)
    # A run can have several source records. This table pre-aggregates state changes per record, so
    # a batch only needs the state changes of the records it affects.
    records_spec = TableSpec(
        "stream_workflow_status_records",
        Schema("run_ref") + spec.schema.without("run_status") + state,
        key=("portal_run_id", "run_ref"),
        bucket_by="portal_run_id",
    )

    def __init__(self, spark: SparkSession, warehouse_folder: str):
        super().__init__(spark, warehouse_folder)
        self.records = StoredTable(spark, warehouse_folder, self.records_spec)
        self.tables.append(self.records)

    def referring(self, batch_df: DataFrame) -> DataFrame:
        return filter_source_table(batch_df, "state").select(
            "run_ref", *self.state.names
        )

    def revisit(self, resolved_df: DataFrame) -> None:
        summaries_df = aggregate(
            resolved_df,
            self.records_spec.key,
            "count(*) AS state_changes",
            f"max_by({struct(self.state.names)}, {STATE_SORT_KEY}) AS latest",
            f"{RUN_START} AS run_start",
            f"{RUN_END} AS run_end",
        )
        affected_runs = AffectedRows.by(
            summaries_df.selectExpr("* EXCEPT (latest)", "latest.*"), "portal_run_id"
        )
        self.records.merge(affected_runs.rows)
        self.table.merge(
            aggregate(
                self.records.read(among=affected_runs),
                ["portal_run_id"],
                "sum(state_changes) AS state_changes",
                f"max_by(status, {STATE_SORT_KEY}) AS run_status",
                "min(run_start) AS run_start",
                "max(run_end) AS run_end",
            )
        )
