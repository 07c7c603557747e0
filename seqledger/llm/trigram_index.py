"""An inverted index from trigrams to documents, with Boolean query evaluation.

Postings are stored as bitmaps. Each ``(trigram, block, members)`` row covers the 64 documents whose
ids differ only in the low six bits. A trigram that occurs in every document is therefore spread
across all blocks, and intersecting postings is a bitwise ``and`` within each block.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.llm.trigram_query import AND, Query, trigrams_in

BLOCK_ID_EXPR = "shiftright(doc_id, 6)"
_DOC_BIT_EXPR = "shiftleft(1L, int(doc_id & 63))"
_ALL_MEMBERS, _NO_MEMBERS = -1, 0


def postings(
    texts_df: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Index the byte trigrams of the lowercased texts, optionally restricted to ``vocabulary``."""
    lowercased_df = texts_df.selectExpr(
        "doc_id", "CAST(lower(text) AS binary) AS folded"
    )
    start_expr = "explode(sequence(1, greatest(length(folded) - 2, 1))) AS start"
    trigrams_df = lowercased_df.selectExpr("*", start_expr).selectExpr(
        "doc_id", "substring(folded, start, 3) AS trigram"
    )
    should_index = (
        F.length("trigram") == 3
        if vocabulary is None
        else _is_in_vocabulary(vocabulary)
    )
    by_block = trigrams_df.where(should_index).groupBy(
        "trigram", F.expr(BLOCK_ID_EXPR).alias("block")
    )
    return by_block.agg(F.expr(f"bit_or({_DOC_BIT_EXPR}) AS members"))


def find_candidate_blocks(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` that matches any query, with one bitmap per query in ``admitted``."""
    postings_df = index_df.where(
        _is_in_vocabulary(set().union(*map(trigrams_in, queries)))
    )
    entry = F.struct(F.col("trigram").cast("string"), "members")
    blocks_df = postings_df.groupBy("block").agg(
        F.map_from_entries(F.collect_list(entry)).alias("held")
    )
    bitmaps = F.array(
        *(_evaluate_query_bitmap(query, F.col("held")) for query in queries)
    ).cast("array<long>")
    return blocks_df.select("block", bitmaps.alias("admitted")).where(
        F.exists("admitted", lambda bitmap: bitmap != _NO_MEMBERS)
    )


def matches_query(query_index: int) -> Column:
    """Check whether a document, joined to the ``find_candidate_blocks`` output, matches a query."""
    return F.expr(f"coalesce(admitted[{query_index}] & {_DOC_BIT_EXPR}, 0) <> 0")


def _evaluate_query_bitmap(query: Query, bitmap_by_trigram: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(
            F.try_element_at(bitmap_by_trigram, F.lit(query)), F.lit(_NO_MEMBERS)
        )
    bitmaps = (_evaluate_query_bitmap(part, bitmap_by_trigram) for part in query.parts)
    if query.operator == AND:
        return reduce(
            lambda left, right: left.bitwiseAND(right), bitmaps, F.lit(_ALL_MEMBERS)
        )
    return reduce(
        lambda left, right: left.bitwiseOR(right), bitmaps, F.lit(_NO_MEMBERS)
    )


def _is_in_vocabulary(vocabulary: Collection[str]) -> Column:
    return F.col("trigram").cast("string").isin(sorted(vocabulary))
