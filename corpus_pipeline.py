"""From raw documents to packed training sequences.

Each stage takes the previous stage's output and the corpus directory, which contains ``labels``
and ``benchmark``. Every stage but the last filters documents and preserves the input schema.
Null and duplicate ids, null texts and empty tables follow the rules in ``seqledger.llm.corpus``.
Stages evaluate the full text without truncation; packing splits long documents into chunks.
"""

import logging
from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.llm.corpus import read_table, exclude_documents
from seqledger.llm.decontamination import contaminations
from seqledger.llm.exact_dedup import exact_duplicates
from seqledger.llm.jaccard import near_duplicate_classes
from seqledger.llm.packing import assemble_sequences, chunk_documents, place_pieces
from seqledger.llm.quality import score_quality
from seqledger.llm.resuming import run_stages
from seqledger.llm.workspace import stored, workspace
from seqledger.session import build_session


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those classified as low quality or toxic."""
    scores_df = score_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, scores_df.where("NOT keep"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest id."""
    return exclude_documents(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    clusters_df = near_duplicate_classes(docs, width=5, threshold=0.8)
    return exclude_documents(docs, clusters_df.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return exclude_documents(
        docs, contaminations(docs, benchmark_df, width=5, threshold=0.8)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids``, checksum and sequence position."""
    return place_pieces(chunk_documents(docs)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", drop_rejected),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output.

    Each intermediate output is cleaned up as soon as the next one has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as previous_stack:
        for name, stage in filter_stages:
            with ExitStack() as current_stack:
                materialize = current_stack.enter_context(workspace(spark, name))
                docs = materialize(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return stored(last_stage(spark, docs, sf_dir), last_name)


def run_resumable(
    spark: SparkSession, corpus_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like ``run``, but persist every output in ``output_dir`` so an interrupted run can resume.

    Returns the outputs keyed by stage name. The last entry, ``sequences``, is the padded sequences.
    """
    assemble_stage = (
        "sequences",
        lambda _spark, chunks_df, _corpus_dir: assemble_sequences(chunks_df),
    )
    return run_stages(spark, [*STAGES, assemble_stage], corpus_dir, output_dir)


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--corpus", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="name it again to resume a stopped run"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("seqledger").setLevel(logging.INFO)
    for name, df in run_resumable(build_session(), args.corpus, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
