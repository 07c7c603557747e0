"""Streaming loader that tracks link pairs deleted at the source, across all three service feeds.

A pair is withdrawn while it has no active (non-deleted) junction record, so a withdrawal can later
be reversed. Each pair therefore stores a reference count, ``support``: the number of ways active
records produce it. Each batch retracts the previous contributions of the affected junction records,
adds their current ones, and applies the delta to those pairs only.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seqledger.files import checkpointed
from seqledger.functions.sql import literal
from seqledger.operators.affected import AffectedRows
from seqledger.operators.joins import prepare_for_skew_join, union_all
from seqledger.operators.picking import aggregate
from seqledger.reports.withdrawals import JUNCTION_TABLES
from seqledger.sources.feeds import unpivot_feed
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from seqledger.streaming.follower import StreamingLoader

_PAIR = ("link", "left_id", "right_id")
_RECORD = ("link", "record_ref")
_ASSOCIATION_KEY = (*_RECORD, "left_ref", "right_ref")
_OUTPUT_SCHEMA = Schema(
    *_PAIR, "first_asserted timestamp_ntz, withdrawn_at timestamp_ntz"
)
_LAST_CHANGE_SCHEMA = Schema(
    "changed_at timestamp_ntz, change_seq bigint, is_deleted boolean"
)

# State tables with all historical IDs per link endpoint and all associations per junction record. An
# association is stored even if its endpoints are unresolved, and carries its record's latest change.
_IDS_SPEC = TableSpec(
    "stream_withdrawn_links_ids", Schema("link, ref, id"), key=("link", "ref", "id")
)
_ASSOCIATIONS_SPEC = TableSpec(
    "stream_withdrawn_links_ties",
    Schema(*_ASSOCIATION_KEY, "asserted_at timestamp_ntz") + _LAST_CHANGE_SCHEMA,
    key=_ASSOCIATION_KEY,
    bucket_by="record_ref",
)

_SUPPORT = "old.support + new.support"
_LAST = "greatest(old.changed_at, new.changed_at)"
_UPDATE_EXPRS = {
    "support": _SUPPORT,
    "first_asserted": "least(old.first_asserted, new.first_asserted)",
    "changed_at": _LAST,
    "withdrawn_at": f"IF({_SUPPORT} = 0, {_LAST}, NULL)",
    "revised_by": "new.revised_by",
}


class WithdrawalFollower(StreamingLoader):
    """Maintains each pair's ``support`` count and sets ``withdrawn_at`` while it is zero.

    The landing folder has one ``NAME.parquet`` subfolder per feed. The three streams run as one
    query, so the tables have a single writer.
    """

    feeds = tuple(dict.fromkeys(junction.feed for junction in JUNCTION_TABLES.values()))
    spec = TableSpec(
        "stream_withdrawn_links",
        _OUTPUT_SCHEMA
        + Schema("support bigint, changed_at timestamp_ntz, revised_by bigint"),
        key=_PAIR,
    )

    def __init__(self, spark: SparkSession, warehouse_folder: str):
        super().__init__(spark, warehouse_folder)
        self.ids, self.ties = (
            StoredTable(spark, warehouse_folder, spec)
            for spec in (_IDS_SPEC, _ASSOCIATIONS_SPEC)
        )
        self.tables += [self.ids, self.ties]

    def withdrawn(self) -> DataFrame:
        """Return the pairs that are withdrawn as of the changes processed so far."""
        return (
            self.table.read()
            .where("withdrawn_at IS NOT NULL")
            .select(*_OUTPUT_SCHEMA.names)
        )

    def source(self, landing_folder: str, files_per_batch: int | None) -> DataFrame:
        return union_all(
            extract_link_facts(
                feed,
                self.stream(feed, f"{landing_folder}/{feed}.parquet", files_per_batch),
            )
            for feed in self.feeds
        )

    def absorb(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch of rows from ``extract_link_facts``.

        Deltas must not be applied twice. Pairs are written first and tagged with the batch's
        checksum, so replaying a partially applied batch skips them. Once the associations and IDs
        are also written, a replay produces no deltas.
        """
        observation = Observation()
        deduplicated_df = aggregate(
            batch_df,
            [*_ASSOCIATION_KEY, "ref", "id"],
            "min(changed_at) AS asserted_at",
            f"max(struct({', '.join(_LAST_CHANGE_SCHEMA.names)})) AS last",
        )
        facts_df = checkpointed(
            deduplicated_df.observe(
                observation, F.expr("bit_xor(xxhash64(*)) AS checksum")
            )
        )
        if (checksum := observation.get["checksum"]) is None:
            return
        batch_ids = AffectedRows.by(
            facts_df.where("id IS NOT NULL").select(*_IDS_SPEC.key)
        )
        new_ids_df = checkpointed(batch_ids.absent_from(self.ids.read()))
        associations_df = facts_df.where("id IS NULL").select(
            *_ASSOCIATION_KEY, "asserted_at", "last.*"
        )

        before_df = checkpointed(self._ties_touched_by(new_ids_df, associations_df))
        after_df = checkpointed(
            _deduplicate_associations(before_df.unionByName(associations_df))
        )
        self.table.merge(
            self._differences(before_df, after_df, new_ids_df).selectExpr(
                "*", f"{checksum}L AS revised_by"
            ),
            update=_UPDATE_EXPRS,
            when="old.revised_by <> new.revised_by",
        )
        self.ties.merge(after_df)
        self.ids.append(new_ids_df)

    def _ties_touched_by(
        self, new_ids_df: DataFrame, associations_df: DataFrame
    ) -> DataFrame:
        """Read the stored associations of changed records and endpoints with a new ID in one scan."""
        affected = AffectedRows.by(
            new_ids_df.select("link", "ref").union(associations_df.select(*_RECORD))
        )
        ref_expr = "explode(array(record_ref, left_ref, right_ref)) AS ref"
        return (
            affected.among(self.ties.read().selectExpr("*", ref_expr))
            .drop("ref")
            .distinct()
        )

    def _differences(
        self, before_df: DataFrame, after_df: DataFrame, new_ids_df: DataFrame
    ) -> DataFrame:
        """Compute the ``support`` delta per affected pair. New IDs have no prior count to retract."""
        endpoints = AffectedRows.by(
            after_df.selectExpr("link", "explode(array(left_ref, right_ref)) AS ref")
        )
        stored_ids_df = self.ids.read(among=endpoints).selectExpr(
            "*", "false AS is_new"
        )
        ids_df = stored_ids_df.unionByName(new_ids_df.selectExpr("*", "true AS is_new"))
        retractions_df = before_df.selectExpr("*", "-1 AS sign")
        deltas_df = after_df.selectExpr("*", "1 AS sign").unionByName(retractions_df)
        for side in ("left", "right"):
            side_ids_df = ids_df.select("link", "ref", "id", "is_new")
            side_ids_df = side_ids_df.toDF(
                "link", f"{side}_ref", f"{side}_id", f"{side}_is_new"
            )
            deltas_df = deltas_df.join(side_ids_df, ["link", f"{side}_ref"])
        return aggregate(
            deltas_df.where("sign > 0 OR NOT (left_is_new OR right_is_new)"),
            _PAIR,
            "sum(IF(is_deleted, 0, sign)) AS support",
            "min(asserted_at) AS first_asserted",
            "max(changed_at) AS changed_at",
        ).selectExpr("*", "IF(support = 0, changed_at, NULL) AS withdrawn_at")


def extract_link_facts(feed: str, changes_df: DataFrame) -> DataFrame:
    """Unpivot a feed into rows that either map a ``ref`` to an ``id`` or associate two refs.

    Endpoint refs are prefixed with their side. An ID stored on the junction row is its own ref.
    """
    projections, null_expr = [], "string(NULL)"
    for link, junction in JUNCTION_TABLES.items():
        if junction.feed != feed:
            continue
        association_exprs = [literal(link), "'record:' || record_id"]
        for side, endpoint in (("left", junction.left), ("right", junction.right)):
            is_inline = endpoint.source_table == junction.source_table
            association_exprs.append(
                f"coalesce('{side}:' || {endpoint.value if is_inline else endpoint.ref}, '')"
            )
            ref_expr = f"'{side}:' || {endpoint.value if is_inline else 'record_id'}"
            projections.append(
                (
                    endpoint.source_table,
                    [literal(link), *[null_expr] * 3, ref_expr, endpoint.value],
                )
            )
        projections.append(
            (junction.source_table, [*association_exprs, null_expr, null_expr])
        )
    cdc_exprs = (
        "cdc_timestamp AS changed_at",
        "change_seq",
        "op <=> 'D' AS is_deleted",
    )
    facts_df = unpivot_feed(
        changes_df, projections, (*_ASSOCIATION_KEY, "ref", "id"), *cdc_exprs
    )
    return facts_df.where("record_ref IS NOT NULL OR (ref IS NOT NULL AND id <> '')")


def _deduplicate_associations(df: DataFrame) -> DataFrame:
    """Return one row per association, with its earliest timestamp and its record's latest change."""
    earliest_df = aggregate(df, _ASSOCIATION_KEY, "min(asserted_at) AS asserted_at")
    latest_df = aggregate(
        df, _RECORD, f"max(struct({', '.join(_LAST_CHANGE_SCHEMA.names)})) AS last"
    )
    return earliest_df.join(prepare_for_skew_join(latest_df), list(_RECORD)).select(
        *earliest_df.columns, "last.*"
    )
