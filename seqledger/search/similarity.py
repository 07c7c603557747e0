"""Fuzzy search that tolerates typos and word variants, using vectors fitted to the indexed paths.

There are two kinds of unit vector: each path is an IDF-weighted vector of its terms, and each term
is a vector of its character bigrams. Query words are expanded to similar indexed terms, and paths
are scored by cosine similarity to the expanded query. This is the soft TF-IDF of Cohen, Ravikumar
and Fienberg, "A Comparison of String Distance Metrics for Name-Matching Tasks" (2003).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from seqledger.files import checkpointed, written
from seqledger.functions.sql import literal, is_in
from seqledger.operators.picking import aggregate
from seqledger.search.index import PathIndex, tokenize_queries
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

VOCABULARY = TableSpec("path_vocabulary", Schema("term, rarity double"))
VECTOR_LENGTHS = TableSpec(
    "path_vector_lengths", Schema("object_id bigint, vector_length double")
)

# Minimum similarity for an indexed term to match a query word.
MIN_SIMILARITY = 0.6
# Similarity is raised to this power so the closest match outweighs a rarer but less similar term.
SIMILARITY_EXPONENT = 4
# Maximum number of expanded terms to list in the filter used for bucket pruning.
MAX_PRUNING_TERMS = 10_000
# Placeholder for when the queries contain no words; it matches no term.
_EMPTY_WORD_SQL = "'', '', array('')"


class PathVectors:
    """Vectors for indexed paths, stored as postings, per-term IDF weights and per-path L2 norms."""

    def __init__(self, index: PathIndex):
        self.index = index
        self.vocabulary = StoredTable(index.spark, index.folder, VOCABULARY)
        self.lengths = StoredTable(index.spark, index.folder, VECTOR_LENGTHS)

    @classmethod
    def learn(cls, index: PathIndex) -> PathVectors:
        """Compute and store each term's IDF and each path vector's L2 norm."""
        model = cls(index)
        postings = index.postings.read()
        idf_expr = f"ln(1 + {index.objects.read().count()}L / count(*)) AS rarity"
        model.vocabulary.replace(aggregate(postings, ["term"], idf_expr))
        weighted_postings = postings.join(model.vocabulary.read(), "term")
        norm_expr = "sqrt(sum(rarity * rarity)) AS vector_length"
        model.lengths.replace(aggregate(weighted_postings, ["object_id"], norm_expr))
        return model

    def search(self, queries: Sequence[str], limit: int = 20) -> DataFrame:
        """Return the most similar paths for each query.

        Each query word contributes only its best match in a path. Cosine similarity is scaled by
        the fraction of words matched, so a short path that matches one word does not outrank a long
        path that matches them all.
        """
        norms = self.lengths.required().read()
        expanded_terms = self.spellings(queries)
        postings = self.index.postings.read()
        terms = expanded_terms.select("term").take(MAX_PRUNING_TERMS + 1)
        if len(terms) <= MAX_PRUNING_TERMS:
            postings = postings.where(
                is_in("term", sorted({term for (term,) in terms}))
            )
        matches = aggregate(
            postings.join(expanded_terms, "term"),
            ["search_text", "object_id", "word", "known_words"],
            "max(rarity * word_weight) AS product",
        )
        hits = aggregate(
            matches,
            ["search_text", "object_id"],
            "CAST(count(*) AS int) AS matched_terms",
            "sum(product) * count(*) / max(known_words) AS product",
        )
        scored = hits.join(norms, "object_id").selectExpr(
            "*", "product / vector_length AS score"
        )
        return self.index.best(scored, limit)

    def spellings(self, queries: Sequence[str]) -> DataFrame:
        """Expand each query word to similar indexed terms, each with a ``word_weight``.

        A word is weighted by the IDF of its closest term. The result is materialized so that Spark
        knows its size when choosing a strategy for the join with the postings.
        """
        similar_terms = checkpointed(
            _find_similar_terms(self.vocabulary.read(), tokenize_queries(queries))
        )
        word_key = ["search_text", "word"]
        word_idfs = aggregate(
            similar_terms,
            word_key,
            "max_by(rarity, struct(likeness, -rarity)) AS importance",
        )
        query_window = "OVER (PARTITION BY search_text)"
        normalized = word_idfs.selectExpr(
            *word_key,
            f"importance / sqrt(sum(importance * importance) {query_window}) AS importance",
            f"count(*) {query_window} AS known_words",
        )
        weight_expr = (
            f"importance * pow(likeness, {SIMILARITY_EXPONENT}) AS word_weight"
        )
        weighted = similar_terms.join(normalized, word_key).selectExpr(
            *word_key, "known_words", "term", "rarity", weight_expr
        )
        return written(weighted, "spellings")


def _find_similar_terms(
    vocabulary: DataFrame, query_words: Sequence[tuple[str, str]]
) -> DataFrame:
    """Find the terms similar to each query word in a single pass over the vocabulary.

    ``likeness`` ranges from 0 to 1. It is the greater of bigram cosine similarity, which handles
    word variants (align, alignment), and normalized Levenshtein similarity, which handles typos.
    Length-based bounds prune most terms before either is computed, and the edit distance
    calculation exits early once it exceeds the threshold.
    """
    word_rows = [
        f"{literal(query)}, '{word}', {_char_bigrams_sql(literal(word))}"
        for query, word in query_words
    ]
    word_rows = word_rows or [_EMPTY_WORD_SQL]
    stack_expr = f"stack({len(word_rows)}, {', '.join(word_rows)}) AS (search_text, word, word_pairs)"
    min_size, max_size = (
        f"{func}(size(word_pairs), size(term_pairs))" for func in ("least", "greatest")
    )
    overlap = "size(array_intersect(word_pairs, term_pairs))"
    norm_product = f"sqrt({min_size} * {max_size})"
    cosine = f"IF({min_size} / {norm_product} >= {MIN_SIMILARITY}, {overlap} / {norm_product}, 0)"
    max_length = "greatest(length(word), length(term))"
    max_edits = f"int({max_length} * (1 - {MIN_SIMILARITY}))"
    edit_distance = f"nullif(levenshtein(word, term, {max_edits}), -1)"
    edit_similarity = f"IF(abs(length(word) - length(term)) <= {max_edits}, 1 - {edit_distance} / {max_length}, 0)"
    similarity_expr = f"greatest({cosine}, {edit_similarity}) AS likeness"
    return (
        vocabulary.selectExpr("*", f"{_char_bigrams_sql('term')} AS term_pairs")
        .selectExpr("*", stack_expr)
        .selectExpr("search_text", "word", "term", "rarity", similarity_expr)
        .where(f"likeness >= {MIN_SIMILARITY}")
    )


def _char_bigrams_sql(word: str) -> str:
    return f"array_distinct(regexp_extract_all(concat('^', {word}), '(?=(..))', 1))"
