"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

Documents with identical shingle sets are deduplicated into one *set*, identified by its smallest
``doc_id``. Sets with the same size and prefix form a *group*. Pairs of groups that share a prefix
token are filtered by size, position, bitmap and prefix overlap. The remaining candidates are
expanded to their member sets and verified against the texts. See Bouros, Ge and Mamoulis,
"Spatio-textual similarity joins" (2012).

The number of edges in a near-duplicate cluster grows quadratically with its size, but only a few
are needed to connect it. Connected components are therefore computed in two passes. The first
checks only the best candidates of each group. The full join then skips pairs that are already
connected.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.corpus import to_exact_fraction, select_texts
from seqledger.llm.shingle_sets import (
    BITMAP_WORDS,
    HASH_BITS,
    compute_signatures,
    verified,
)
from seqledger.llm.workspace import Materializer, broadcast_if_small, stored, workspace
from seqledger.operators.graph import connected_components
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate

# Approximate block size for comparing entries that share a token.
_BLOCK_SIZE = 512
_BITMAP_COLUMNS = [f"bits{word}" for word in range(BITMAP_WORDS)]


class SimilarPairs(NamedTuple):
    """All edges ``(a, b)`` between distinct sets, and the ``doc_id`` to ``set_id`` mapping."""

    links: DataFrame
    membership: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per ``doc_id``: the count of other documents in its own or adjacent sets."""
        member_counts = aggregate(self.membership, ["set_id"], "count(*) AS n_members")
        neighbor_counts = (
            self.links.selectExpr("stack(2, a, b, b, a) AS (set_id, other)")
            .join(
                prepare_for_skew_join(member_counts.toDF("other", "n_members")), "other"
            )
            .select("set_id", "n_members")
            .unionByName(member_counts)
        )
        degrees = aggregate(
            neighbor_counts, ["set_id"], "sum(n_members) - 1 AS n_links"
        )
        return self.membership.join(prepare_for_skew_join(degrees), "set_id").select(
            "doc_id", "n_links"
        )


def near_duplicate_classes(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id``.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set is its distinct
    n-grams of ``width`` words, or a single shingle of all its words if it has fewer. Two documents
    share an edge if their Jaccard similarity is at least ``threshold``, and ``component_id`` is the
    smallest id in the connected component. Shingles are compared by their 64-bit hashes.

    Texts may be of any length. A null or empty text has no shingles and matches nothing. Ids
    follow the rules of ``seqledger.llm.corpus``.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        group_join = _GroupJoin(
            select_texts(docs), width, to_exact_fraction(threshold), store
        )
        sets = store(
            _merge_components(
                group_join.sets, group_join.verify(group_join.promising_pairs())
            )
        )
        candidates = group_join.pairs_across_components(sets)
        verified_pairs = candidates.join(group_join.verify(candidates), ["a", "b"])
        sets = _merge_components(
            sets, verified_pairs.selectExpr("component_a AS a", "component_b AS b")
        )
        clusters = group_join.membership.join(
            sets.select("set_id", "component"), "set_id", "left"
        )
        return stored(
            clusters.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            ),
            "classes",
        )


def find_similar_pairs(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarPairs:
    """Return all edges as defined by ``near_duplicate_classes``, with the smaller id first.

    Edges connect sets and are not expanded to the duplicate documents within each set.
    """
    with workspace(docs.sparkSession, "jaccard") as store:
        group_join = _GroupJoin(
            select_texts(docs), width, to_exact_fraction(threshold), store
        )
        edges = group_join.verify(group_join.pairs_across_components(group_join.sets))
        return SimilarPairs(
            stored(
                edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b"), "links"
            ),
            stored(group_join.membership.select("doc_id", "set_id"), "membership"),
        )


class _GroupJoin:
    """Materialized intermediate tables and processing steps for one grouped prefix join."""

    def __init__(
        self, texts: DataFrame, width: int, threshold: Fraction, store: Materializer
    ):
        self.texts = texts
        self.width = width
        self.threshold = threshold
        self.store = store
        signatures = store(compute_signatures(texts, width, threshold, store))
        set_ids = aggregate(
            signatures.where("size > 0"), ["set_key"], "min(doc_id) AS set_id"
        )
        group_ids = aggregate(signatures, ["group_key"], "min(doc_id) AS group_id")
        self.membership = store(
            signatures.join(prepare_for_skew_join(set_ids), "set_key", "left")
            .join(prepare_for_skew_join(group_ids), "group_key")
            .selectExpr(
                "doc_id",
                "size",
                "coalesce(set_id, doc_id) AS set_id",
                "group_id",
                *(f"bitmap[{i}] AS {col}" for i, col in enumerate(_BITMAP_COLUMNS)),
            )
        )
        self.sets = self.membership.where(
            "doc_id = set_id AND size > 0"
        ).withColumnRenamed("doc_id", "component")
        self.prefixes = signatures.selectExpr("doc_id AS group_id", "size", "prefix")
        self.postings = store(self._shared_tokens())

    def promising_pairs(self) -> DataFrame:
        """Pair each set with its group's representative, and each group with its best candidate.

        A token's *hub* is the group with that token at the earliest position, and therefore with
        the fewest rarer shingles. In a near-duplicate cluster, this is the group closest to the
        original. Each group picks the hub with the most tokens among those that pass the filters.
        """
        hubs = aggregate(
            self.postings, ["token"], "min(struct(position, size, group_id)) AS hub"
        )
        pairs = (
            self.postings.alias("x")
            .join(
                prepare_for_skew_join(hubs.select("token", "hub.*")).alias("y"), "token"
            )
            .where(f"x.group_id <> y.group_id AND {self._positions_allow()}")
        )
        token_counts = aggregate(
            pairs, ["x.group_id AS a", "y.group_id AS b"], "count(*) AS n_tokens"
        )
        best_candidates = aggregate(
            token_counts, ["a"], "min_by(b, struct(-n_tokens, b)) AS b"
        )
        intra_group_pairs = self.sets.where("set_id <> group_id").selectExpr(
            "set_id AS a", "group_id AS b"
        )
        return self._with_overlapping_prefixes(best_candidates).unionByName(
            intra_group_pairs
        )

    def pairs_across_components(self, sets: DataFrame) -> DataFrame:
        """Materialize the candidate pairs ``(a, b)`` whose ``component_a`` and ``component_b`` differ.

        Sets in the same group and component are filtered together as one *cell*. Its bitmap is the
        bitwise AND of theirs, and its ``slack`` counts the bits on which they differ. Cell pairs
        are expanded to their members in blocks, to distribute large cells across tasks.
        """
        slack = " + ".join(
            f"bit_count(bit_or({col}) ^ bit_and({col}))" for col in _BITMAP_COLUMNS
        )
        common_bits = (f"bit_and({col}) AS {col}" for col in _BITMAP_COLUMNS)
        cell_keys = ["group_id", "component"]
        n_blocks = f"ceil(count(*) / {_BLOCK_SIZE}) AS n_blocks"
        cells = self.store(
            aggregate(sets, cell_keys, f"{slack} AS slack", n_blocks, *common_bits)
        )
        block_counts = cells.select(*cell_keys, "n_blocks")
        pairs = (
            self._with_overlapping_prefixes(self._cell_pairs(cells.drop("n_blocks")))
            .join(block_counts.toDF("a", "component_a", "n_a"), ["a", "component_a"])
            .join(block_counts.toDF("b", "component_b", "n_b"), ["b", "component_b"])
            .selectExpr("*", "explode(sequence(0, n_a - 1)) AS block_a")
            .selectExpr("*", "explode(sequence(0, n_b - 1)) AS block_b")
        )
        members = sets.join(block_counts, cell_keys).selectExpr(
            "*", "0 AS slack", "pmod(xxhash64(set_id), n_blocks) AS block"
        )
        join_condition = "{0}.group_id = {1} AND {0}.component = component_{1} AND {0}.block = block_{1}"
        return self.store(
            pairs.join(members.alias("x"), F.expr(join_condition.format("x", "a")))
            .join(members.alias("y"), F.expr(join_condition.format("y", "b")))
            .where(self._bitmaps_allow())
            .selectExpr("x.set_id AS a", "y.set_id AS b", "component_a", "component_b")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Materialize the document pairs ``(a, b)`` that meet the similarity threshold."""
        pairs = self.store(pairs.select("a", "b"))
        doc_ids = broadcast_if_small(pairs.selectExpr("explode(array(a, b)) AS doc_id"))
        texts = self.store(self.texts.join(doc_ids, "doc_id", "left_semi"))
        return self.store(verified(pairs, texts, self.width, self.threshold))

    def _shared_tokens(self) -> DataFrame:
        """Return ``token``, ``position``, ``group_id`` and ``size`` for tokens that can yield pairs.

        In the smaller set of a pair, the token must occur early enough to match an equal-sized set.
        Sets in a group share their entire prefix, so the first token is enough to pair them.
        """
        groups = aggregate(self.sets, ["group_id"], "count(*) AS n_sets")
        postings = self.prefixes.join(groups, "group_id").selectExpr(
            "posexplode(prefix) AS (position, token)", "group_id", "size", "n_sets"
        )
        # Most tokens are already known to occur in only one text, so drop them before the shuffle.
        postings = postings.where(f"shiftrightunsigned(token, {HASH_BITS}) > 1")
        in_index_prefix = self._overlap_suffices("size - position", "size", "size")
        inter_group = f"count(*) > 1 AND bool_or({in_index_prefix})"
        intra_group = "bool_or(n_sets > 1 AND position = 0)"
        join_tokens = aggregate(
            postings, ["token"], f"({inter_group}) OR {intra_group} AS usable"
        ).where("usable")
        return postings.drop("n_sets").join(
            prepare_for_skew_join(join_tokens), "token", "left_semi"
        )

    def _cell_pairs(self, cells: DataFrame) -> DataFrame:
        """Return cross-component cell pairs that share a token and pass position and bitmap filters.

        Cells in a token's largest component are never compared with each other. The rest are
        compared with all cells in blocks, to distribute frequent tokens across many tasks.
        """
        cell_postings = self.store(
            self.postings.join(cells.select("group_id", "component"), "group_id")
        )
        shared_tokens = aggregate(
            aggregate(cell_postings, ["token", "component"], "count(*) AS n_cells"),
            ["token"],
            "count(*) AS n_components",
            "max_by(component, struct(n_cells, component)) AS largest",
            f"ceil(sum(n_cells) / {_BLOCK_SIZE}) AS n_blocks",
        ).where("n_components > 1")
        candidates = cell_postings.join(
            prepare_for_skew_join(shared_tokens), "token"
        ).join(cells, ["group_id", "component"])
        replicated_cells = candidates.where("component <> largest").selectExpr(
            "*", "explode(sequence(0, n_blocks - 1)) AS block"
        )
        salted_cells = candidates.selectExpr(
            "*", "pmod(xxhash64(group_id, component), n_blocks) AS block"
        )
        endpoints = "struct(x.group_id, x.component), struct(y.group_id, y.component)"
        return (
            replicated_cells.alias("x")
            .join(salted_cells.alias("y"), ["token", "block"])
            .where("y.component = y.largest OR x.component < y.component")
            .where(f"{self._positions_allow()} AND {self._bitmaps_allow()}")
            .selectExpr(f"least({endpoints}) AS low", f"greatest({endpoints}) AS high")
            .select("low.*", "high.*")
            .toDF("a", "component_a", "b", "component_b")
            .distinct()
        )

    def _with_overlapping_prefixes(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs whose groups ``a`` and ``b`` could meet the threshold, given their prefixes.

        Any shared token outside the prefix intersection must come after the prefix that ends first.
        """
        # Flip the sign bit so that tokens compare as unsigned integers.
        last_x, last_y = (
            f"element_at({side}.prefix, -1) ^ shiftleft(1L, 63)" for side in "xy"
        )
        suffix_size = f"IF({last_x} <= {last_y}, x.size - size(x.prefix), y.size - size(y.prefix))"
        max_overlap = f"size(array_intersect(x.prefix, y.prefix)) + {suffix_size}"
        return (
            pairs.join(self.prefixes.alias("x"), F.expr("x.group_id = a"))
            .join(self.prefixes.alias("y"), F.expr("y.group_id = b"))
            .where(self._overlap_suffices(max_overlap))
            .selectExpr(*pairs.columns)
        )

    def _positions_allow(self) -> str:
        """Build the positional filter predicate, which also implies the size filter.

        The bound holds because two sets have no overlap before their first shared token.
        """
        return self._overlap_suffices("least(x.size - x.position, y.size - y.position)")

    def _bitmaps_allow(self) -> str:
        hamming_distance = " + ".join(
            f"bit_count(x.{col} ^ y.{col})" for col in _BITMAP_COLUMNS
        )
        min_symmetric_diff = f"{hamming_distance} - x.slack - y.slack"
        return self._overlap_suffices(
            f"(x.size + y.size - ({min_symmetric_diff})) DIV 2"
        )

    def _overlap_suffices(
        self, overlap: str, left_size: str = "x.size", right_size: str = "y.size"
    ) -> str:
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return f"({overlap}) * {numerator + denominator} >= ({left_size} + {right_size}) * {numerator}"


def _merge_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by edges ``(a, b)`` and return the relabelled sets."""
    component_mapping = connected_components(edges).toDF("component", "united")
    relabelled = sets.join(component_mapping, "component", "left")
    return relabelled.withColumn("component", F.coalesce("united", "component")).drop(
        "united"
    )
