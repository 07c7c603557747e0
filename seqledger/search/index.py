"""An inverted index over object paths, with ranked exact-term search."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.errors import WarehouseError
from seqledger.functions.sql import is_in
from seqledger.operators.picking import aggregate
from seqledger.sources.objects import ADDRESS_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

TERM_PATTERN = "[A-Za-z0-9]+"

OBJECTS = TableSpec("path_index_objects", Schema("object_id bigint", *ADDRESS_COLUMNS))
# Bucketing and sorting limit a query to its terms' buckets and a few pages of each file.
POSTINGS = TableSpec(
    "path_index_postings",
    Schema("term, object_id bigint"),
    key=("term", "object_id"),
    bucket_by="term",
    sort_by=("object_id",),
)


def tokenize_sql(text: str) -> str:
    """Build SQL that splits text into distinct lowercase ASCII alphanumeric tokens."""
    tokens = f"array_join(regexp_extract_all({text}, '{TERM_PATTERN}', 0), ' ')"
    return f"array_remove(array_distinct(split(lower({tokens}), ' ')), '')"


def tokenize_queries(queries: Sequence[str]) -> list[tuple[str, str]]:
    """Return the sorted, distinct (query, term) pairs."""
    return sorted(
        {
            (query, token.lower())
            for query in queries
            for token in re.findall(TERM_PATTERN, query)
        }
    )


class PathIndex:
    """A persisted inverted index: an object table and postings that map terms to object IDs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.objects = StoredTable(spark, folder, OBJECTS)
        self.postings = StoredTable(spark, folder, POSTINGS)

    @classmethod
    def build(cls, addresses: DataFrame, folder: str) -> PathIndex:
        """Index the distinct addresses. The folder must not already contain an index.

        Object IDs are not stable across builds, so each build needs a new folder.
        """
        index = cls(addresses.sparkSession, folder)
        if index.postings.exists():
            raise WarehouseError(f"{folder} already holds an index")
        objects_with_ids = addresses.distinct().withColumn(
            "object_id", F.monotonically_increasing_id()
        )
        index.objects.replace(objects_with_ids)
        terms_expr = f"explode({tokenize_sql('object_key')}) AS term"
        index.postings.replace(index.objects.read().selectExpr(terms_expr, "object_id"))
        return index

    def search(self, queries: Sequence[str], limit: int = 20) -> DataFrame:
        """Return the top hits per query. Each matched term adds its IDF, ln(N / doc frequency)."""
        query_terms = tokenize_queries(queries)
        query_terms_df = Schema("search_text, term").frame(self.spark, query_terms)
        term_filter = is_in("term", sorted({term for _, term in query_terms}))
        postings = self.postings.required().read().where(term_filter)
        idf_expr = f"ln({self.objects.read().count()}L / count(*)) AS weight"
        weights = aggregate(postings, ["term"], idf_expr).join(query_terms_df, "term")
        # Safe to broadcast: there is at most one weight per query term.
        hits = aggregate(
            postings.join(F.broadcast(weights), "term"),
            ["search_text", "object_id"],
            "CAST(count(*) AS int) AS matched_terms",
            "sum(weight) AS score",
        )
        return self.best(hits, limit)

    def best(self, hits: DataFrame, limit: int) -> DataFrame:
        """Return the top ``limit`` hits per query by score, breaking ties by shorter path.

        Only the top scores, including ties, are joined to the paths. Spark applies each rank limit
        within tasks first, so a query's hits are never all shuffled to a single task.
        """
        score_window = "PARTITION BY search_text ORDER BY round(score, 9) DESC"
        ranked = hits.selectExpr(
            "search_text", "score", f"row_number() OVER ({score_window}) AS place"
        )
        cutoff_expr = "min(round(score, 9)) AS cutoff"
        cutoffs = aggregate(
            ranked.where(f"place <= {limit}"), ["search_text"], cutoff_expr
        )
        rank_expr = f"row_number() OVER ({score_window}, length(object_key), bucket, object_key) AS hit_rank"
        # Safe to broadcast: there is one cutoff per query.
        return (
            hits.join(F.broadcast(cutoffs), "search_text")
            .where("score > cutoff - 1e-8")
            .join(self.objects.read(), "object_id")
            .selectExpr(
                "search_text", rank_expr, *ADDRESS_COLUMNS, "matched_terms", "score"
            )
            .where(f"hit_rank <= {limit}")
        )
