"""Compute connected components and resolve pointer chains in a logarithmic number of iterations.

Each iteration is written to the cluster's checkpoint directory. This truncates the query plan and
limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame

from seqledger.files import written
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to the smallest node in its ``component``.

    The smallest nodes themselves are omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step
    increases the edge count, and both need only the minimum of a node's neighbours.
    """
    links_df = edges_df.where("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    links_df = written(links_df.distinct(), "components")
    while not _has_converged(links_df):
        links_df = written(_small_star(_large_star(links_df)), "components")
    return links_df.selectExpr("high AS node", "low AS component")


def resolve_roots(pointers_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and distance in ``hops``, given unique ``(node, target)`` rows.

    A root is a target with no outgoing pointer. Both columns are null for nodes in or leading into
    a cycle. Each iteration doubles the distance covered and resolves at least one node while any
    acyclic chain is unresolved, so an iteration with no progress means only cyclic chains remain.
    """
    non_roots_df = pointers_df.selectExpr("node AS target", "true AS goes_on")
    chains_df = pointers_df.join(
        prepare_for_skew_join(non_roots_df), "target", "left"
    ).selectExpr("node", "target", "1L AS hops", "goes_on IS NULL AS finished")
    chains_df = written(chains_df, "pointers")
    previous_count = None
    unresolved_count = chains_df.where("NOT finished").count()
    while unresolved_count not in (0, previous_count):
        chains_df = written(_jump_pointers(chains_df), "pointers")
        previous_count = unresolved_count
        unresolved_count = chains_df.where("NOT finished").count()
    return chains_df.selectExpr(
        "node", "IF(finished, target, NULL) AS root", "IF(finished, hops, NULL) AS hops"
    )


def _large_star(links_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = aggregate(links_df, ["high"], "min(low) AS smallest").toDF(
        "low", "smallest"
    )
    return links_df.join(
        prepare_for_skew_join(min_neighbours_df), "low", "left"
    ).selectExpr("high", "coalesce(smallest, low) AS low")


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = aggregate(links_df, ["high"], "min(low) AS smallest")
    return (
        links_df.join(prepare_for_skew_join(min_neighbours_df), "high")
        .selectExpr("IF(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _has_converged(links_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = links_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    degrees_df = aggregate(
        endpoints_df, ["node"], "count(*) AS degree", "bool_or(is_high) AS is_high"
    )
    return degrees_df.where("is_high AND degree > 1").isEmpty()


def _jump_pointers(chains_df: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its target's target and sum the hop counts."""
    successors_df = chains_df.toDF(
        "target", "next_target", "next_hops", "next_finished"
    )
    extended_df = (
        chains_df.where("NOT finished")
        .join(successors_df, "target")
        .selectExpr(
            "node",
            "next_target AS target",
            "hops + next_hops AS hops",
            "next_finished AS finished",
        )
    )
    return chains_df.where("finished").unionByName(extended_df)
