"""Entity resolution for IDs that are linked directly or transitively."""

from pyspark.sql import DataFrame

from seqledger.files import written
from seqledger.functions.cells import filled
from seqledger.operators.graph import connected_components, resolve_roots
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate


def cluster_subjects(links_df: DataFrame) -> DataFrame:
    """Cluster internal subjects that share external IDs, using the smallest member as cluster ID.

    ``links_df`` holds distinct ``internal_subject_id`` and ``external_subject_id`` pairs. Each
    external ID is represented by its smallest internal subject ID, the *anchor*, so a widely shared
    placeholder ID adds one edge per subject rather than one per pair of subjects.
    """
    links_df = written(
        links_df.selectExpr("internal_subject_id AS node", "external_subject_id"),
        "ties",
    )
    anchors_df = aggregate(links_df, ["external_subject_id"], "min(node) AS anchor")
    edges_df = links_df.join(prepare_for_skew_join(anchors_df), "external_subject_id")
    components_df = connected_components(
        edges_df.selectExpr("node AS a", "anchor AS b")
    )
    subjects_df = aggregate(
        edges_df, ["node"], "count_if(node = anchor) AS anchored_ids"
    )
    members_df = subjects_df.join(components_df, "node", "left").selectExpr(
        "node AS internal_subject_id",
        "coalesce(component, node) AS cluster_id",
        "anchored_ids",
    )
    cluster_sizes_df = aggregate(
        members_df,
        ["cluster_id"],
        "count(*) AS internal_count",
        "sum(anchored_ids) AS external_count",
    )
    return members_df.join(
        prepare_for_skew_join(cluster_sizes_df), "cluster_id"
    ).select("internal_subject_id", "cluster_id", "internal_count", "external_count")


def resolve_run_aliases(aliases_df: DataFrame) -> DataFrame:
    """Resolve each alias to its root run via the smallest base ID per hop. Cycles have no root."""
    alias_col = "alias_portal_run_id"
    base_col = "base_portal_run_id"
    valid_df = aliases_df.where(
        f"{filled(alias_col, base_col)} AND {alias_col} <> {base_col}"
    )
    edges_df = aggregate(
        valid_df, [f"{alias_col} AS node"], f"min({base_col}) AS target"
    )
    return resolve_roots(edges_df).selectExpr(
        f"node AS {alias_col}",
        "root AS root_portal_run_id",
        "CAST(hops AS int) AS hops",
        "root IS NULL AS cyclic",
    )
