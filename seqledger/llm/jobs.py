"""Predefined jobs that each apply one operator to a full table in a corpus directory.

The directory contains a ``documents`` Parquet table and, for some jobs, ``labels``, ``benchmark``
or ``pages``. Jobs whose operator removes text or generates token ids report digests of that output
so that runs can be compared.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.functions.sql import is_in
from seqledger.llm.corpus import read_table, collapse_whitespace, get_table_path
from seqledger.llm.decontamination import flag_contaminated
from seqledger.llm.exact_dedup import find_exact_duplicates_in_files
from seqledger.llm.jaccard import near_duplicate_classes
from seqledger.llm.line_dedup import drop_repeated_lines
from seqledger.llm.packing import chunk_documents, place_pieces
from seqledger.llm.pseudonyms import pseudonymize
from seqledger.llm.quality import score_quality
from seqledger.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from seqledger.llm.substring_dedup import remove_repeated_passages
from seqledger.llm.url_filter import ALLOW, BLOCK, judge_urls

PSEUDONYM_KEY_SETTING = "spark.seqledger.pseudonyms.secret"
TRIAL_KEY = "for trial runs only"

URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_log = logging.getLogger(__name__)


def compute_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with classifiers co-trained on the labels and flag whether to keep it."""
    labels = read_table(spark, corpus_dir, "labels")
    return score_quality(read_table(spark, corpus_dir, "documents"), labels)


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, corpus_dir, "documents")
    return near_duplicate_classes(docs, width=3, threshold=0.9)


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the id to keep and the size of each document's exact-duplicate group."""
    dedup_df = find_exact_duplicates_in_files(
        spark, get_table_path(corpus_dir, "documents")
    )
    return dedup_df.withColumnRenamed("digest", "text_sha256")


def pseudonymize_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pseudonymize PII in each document using the key from the Spark session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, TRIAL_KEY)
    if key == TRIAL_KEY:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return pseudonymize(read_table(spark, corpus_dir, "documents"), key)


def pack_corpus(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences and return each chunk's position."""
    chunks = chunk_documents(read_table(spark, corpus_dir, "documents"))
    packed_chunks = place_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return packed_chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def flag_benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's 5-word shingles."""
    benchmark = read_table(spark, corpus_dir, "benchmark")
    return flag_contaminated(read_table(spark, corpus_dir, "documents"), benchmark)


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Drop lines seen in an earlier document; return counts and a digest of the remaining text."""
    return drop_repeated_lines(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans; return counts and a digest of the remaining text."""
    normalized_text = F.trim(collapse_whitespace(F.col("text")))
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page according to ``URL_RULES``. Pages matching no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, corpus_dir, "pages"), rules)


def find_secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end`` and count the matches per base rule.

    Base rule spans cover the whole match, so the span for an assignment starts at the variable name.
    """

    def filter_spans_sql(*kinds: str) -> str:
        return f"filter(spans, span -> {is_in('span.kind', kinds)})"

    def format_spans_sql(spans_expr: str) -> str:
        entry_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({spans_expr}, span -> {entry_expr}), ',')"

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [*(rule._replace(whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    return find_secrets(read_table(spark, corpus_dir, "documents"), rules).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_spans_sql(kind)})) AS n_{kind}" for kind in base_kinds),
        f"sha2({format_spans_sql(filter_spans_sql(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )
