"""Corpus readers and the input-handling rules shared by all operators.

- Rows with a null id are dropped, since results cannot reference them.
- Rows with the same id are deduplicated, keeping the lexicographically greatest text.
- Null text is treated as an empty string.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import string
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger import files
from seqledger.llm.workspace import broadcast_if_small
from seqledger.session import configure_session

# Whitespace means ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def get_table_path(corpus_dir: str, table_name: str) -> str:
    """Return the path to a corpus table, which may be a Parquet file or directory."""
    return f"{corpus_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return configure_session(spark).read.parquet(
        files.escape_glob(get_table_path(corpus_dir, table_name))
    )


def has_duplicate_ids(df: DataFrame, id_col: str = "doc_id") -> bool:
    """Return whether any non-null id is duplicated. Only the id column is read."""
    return (
        not df.select(id_col)
        .dropna()
        .groupBy(id_col)
        .count()
        .where("count > 1")
        .isEmpty()
    )


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id. Only the ids are shuffled unless there are duplicates."""
    df = df.where(F.col(id_col).isNotNull())
    if not has_duplicate_ids(df, id_col):
        return df
    row_struct = F.struct("*")
    rank = F.struct(content_col, F.xxhash64(F.to_json(row_struct)))
    ranked = df.select(id_col, row_struct.alias("whole"), rank.alias("rank"))
    return (
        ranked.groupBy(id_col)
        .agg(F.max_by("whole", "rank").alias("whole"))
        .select("whole.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, with one row per document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    )


def encode_texts(texts: DataFrame) -> DataFrame:
    """Encode ``text`` as UTF-8 bytes, which Python splits and lowercases by ASCII rules only."""
    return texts.withColumn("text", F.col("text").cast("binary"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized ``excluded``, keeping all columns."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    docs = deduplicate_by_id(docs)
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction, so values exactly at the threshold meet it."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)
