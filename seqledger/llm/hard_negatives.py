"""Hard negative mining: find rows with a different label that score close to an anchor's positives.

Rows and anchors are hash-partitioned into blocks by id, so frequent labels or duplicate vectors
cannot cause skew. Each (anchor block, row block) pair is a *tile*, searched independently with the
exact scan in ``vertical_scan``. The top-k rows from each tile are then ranked globally. Nothing is
broadcast or collected. The first pass finds the positives, whose scores define the score windows
for the second pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqledger.llm.corpus import to_exact_fraction, deduplicate_by_id
from seqledger.llm.vertical_scan import ColumnBlock
from seqledger.llm.workspace import stored

# Upper limit on scores. Leaves int64 headroom for the bounds added during a scan.
MAX_SCORE = 2**60

_HIT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    positives: int = 5,
    negatives: int = 5,
    lowest_share: float = 0.8,
    scale: float = 256,
    block_size: int = 8192,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets with their scores.

    A row's score is its inner product with the anchor after quantizing each component ``x`` to
    ``floor(scale * x)``, so results are exact and reproducible on any cluster. Rows are ranked by
    descending score, with ties broken by ascending ``vec_id``.

    Args:
        embeddings: DataFrame with ``vec_id``, ``embedding`` and a ``label`` of any primitive type.
        is_anchor: SQL predicate that selects the anchors from ``embeddings``.
        positives: Number of top-ranked rows with the anchor's label to use as its positives,
            excluding the anchor itself.
        negatives: Number of top-ranked rows with a different label to return per positive. They
            must score between ``lowest_share`` times the positive's score and that score, inclusive.
        block_size: Approximate number of rows, and of anchors, per task. Does not affect results.

    Returns:
        ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
        ``negative_score``. A positive that scores below zero has no negatives.

    Rows with a null id, label, vector or component, or a non-finite component, are dropped. The
    rest are deduplicated by id, keeping the greatest vector. Short and empty vectors are
    zero-padded. Other columns are ignored, and empty input gives an empty result. A ``scale`` at
    which scores could overflow raises an error.
    """
    if min(positives, negatives, block_size) < 1:
        raise ValueError(
            "the numbers of positives, negatives and rows per block must be positive"
        )
    min_ratio = to_exact_fraction(lowest_share)
    valid_df = _filter_valid_embeddings(embeddings, is_anchor)
    counts = valid_df.selectExpr("count(*)", "count_if(is_anchor)").first()
    grid = _TileGrid(
        valid_df, scale, *(max(1, math.ceil(count / block_size)) for count in counts)
    )
    anchors = valid_df.where("is_anchor")

    unbounded_anchors = anchors.withColumn("windows", F.lit([-MAX_SCORE, MAX_SCORE]))
    top_positives = grid.search(
        unbounded_anchors, positives, same_label=True
    ).selectExpr(
        "anchor_id",
        "rank - 1 AS window",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    top_positives = stored(top_positives.where("positive_score >= 0"), "positives")

    scaled_score = f"CAST(positive_score AS decimal(30)) * {min_ratio.numerator}"
    min_score = (
        f"({scaled_score} + {min_ratio.denominator - 1}) div {min_ratio.denominator}"
    )
    score_window = F.expr(
        f"struct(window, array({min_score}, positive_score) AS bounds)"
    )
    score_windows = top_positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.flatten(F.sort_array(F.collect_list(score_window))["bounds"]).alias("windows")
    )
    hard_negatives = grid.search(
        anchors.join(score_windows, "vec_id"), negatives, same_label=False
    )
    return hard_negatives.join(top_positives, ["anchor_id", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _filter_valid_embeddings(embeddings: DataFrame, is_anchor: str) -> DataFrame:
    typed_df = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
        "CAST(label AS string) AS label",
        f"({is_anchor}) <=> true AS is_anchor",
    )
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return deduplicate_by_id(
        typed_df.where(f"label IS NOT NULL AND {is_finite}"), "vec_id", "embedding"
    )


@dataclass(frozen=True)
class _TileGrid:
    """The rows to search, and the number of blocks to partition rows and anchors into."""

    rows: DataFrame
    scale: float
    row_blocks: int
    anchor_blocks: int

    def search(self, anchors: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top ``limit`` rows for each anchor and score window.

        An anchor's ``windows`` column is a flattened array of (lower, upper) score bounds.
        """
        row_block, all_row_blocks = _assign_blocks(self.row_blocks, "row_block")
        anchor_block, all_anchor_blocks = _assign_blocks(
            self.anchor_blocks, "anchor_block"
        )
        replicated_df = self.rows.select("*", row_block, all_anchor_blocks).unionByName(
            anchors.select("*", all_row_blocks, anchor_block), allowMissingColumns=True
        )
        # Tiles are small but compute-heavy, so partitions must not be coalesced by byte size.
        max_partitions = int(
            anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = min(4 * self.row_blocks * self.anchor_blocks, max_partitions)
        tile_keys = ("row_block", "anchor_block")
        scale = self.scale

        def search_tile(table: pa.Table) -> pa.Table:
            hits = _search_tile(table, scale, limit, same_label)
            return pa.table(
                list(np.fromiter(hits, (np.int64, len(_HIT_COLUMNS))).T), _HIT_COLUMNS
            )

        tiles = replicated_df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        hits = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
        )
        rank_window = Window.partitionBy("anchor_id", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).where(
            f"rank <= {limit}"
        )


def _assign_blocks(n_blocks: int, col_name: str) -> tuple[Column, Column]:
    """Return a column with the row's hash-assigned block id and one that explodes to all block ids."""
    block_id = F.pmod(F.xxhash64("vec_id", F.lit(col_name)), F.lit(n_blocks)).cast(
        "int"
    )
    return block_id.alias(col_name), F.explode(
        F.sequence(F.lit(0), F.lit(n_blocks - 1))
    ).alias(col_name)


def _search_tile(
    table: pa.Table, scale: float, limit: int, same_label: bool
) -> Iterator[tuple]:
    is_candidate = table["windows"].is_null().to_numpy()
    if not is_candidate.any():
        return
    ids = table["vec_id"].to_numpy()
    vectors = _quantize(table["embedding"], scale)
    labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    block = ColumnBlock(ids[is_candidate], vectors[is_candidate])
    candidate_labels = labels[is_candidate]
    for anchor_idx in np.flatnonzero(~is_candidate):
        eligible = ((candidate_labels == labels[anchor_idx]) == same_label) & (
            block.ids != ids[anchor_idx]
        )
        score_windows = np.reshape(table["windows"][anchor_idx].as_py(), (-1, 2))
        for hit in block.search(vectors[anchor_idx], eligible, score_windows, limit):
            yield ids[anchor_idx], *hit


def _quantize(embeddings: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Quantize the embeddings into a zero-padded int64 matrix with one vector per row."""
    list_array = embeddings.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    matrix = np.floor(scale * matrix)
    if np.abs(matrix).max(initial=0) > math.sqrt(MAX_SCORE / max(1, matrix.shape[1])):
        raise ValueError(
            f"scores of these vectors could overflow at a scale of {scale}"
        )
    return matrix.astype(np.int64)
