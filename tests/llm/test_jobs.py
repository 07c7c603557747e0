"""Tests for the built-in jobs and pipeline on a sample corpus, injected cases and empty tables."""

import random
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seqledger.llm import jobs, jobs_sql
from seqledger.llm.corpus import read_table, exclude_documents
from seqledger.llm.licenses import scan_licenses
from seqledger.llm.workspace import stored, workspace
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    frame,
    random_words,
    collect_by_doc_id,
)

TABLES = ("documents", "pages", "labels", "benchmark")
SQL_BY_JOB = {
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATE_CLASSES_SQL,
    jobs.exact_copies: jobs_sql.EXACT_DUPLICATES_SQL,
    jobs.repeated_lines: jobs_sql.REPEATED_LINES_SQL,
    jobs.repeated_passages: jobs_sql.REPEATED_PASSAGES_SQL,
    jobs.url_verdicts: jobs_sql.URL_VERDICTS_SQL,
}


def sample(data_dir: Path, table_name: str) -> pa.Table:
    return pq.read_table(data_dir / "sf0.01" / f"{table_name}.parquet")


def write_corpus_with_overrides(
    data_dir: Path, output_dir: Path, **overrides: list[dict]
) -> str:
    """Write the sample corpus with the given tables' rows replaced, and return its path."""
    for name in TABLES:
        table = sample(data_dir, name)
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(data_dir, tmp_path_factory) -> str:
    texts = [None, "", " \n", "A b", "a B"]
    edge_cases = [{"doc_id": -i, "text": text} for i, text in enumerate(texts, start=1)]
    return write_corpus_with_overrides(
        data_dir,
        tmp_path_factory.mktemp("corpus"),
        documents=sample(data_dir, "documents").to_pylist() + edge_cases,
        pages=[*sample(data_dir, "pages").to_pylist(), {"page_id": -1}],
    )


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory) -> str:
    return write_corpus_with_overrides(
        data_dir, tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, [])
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(SQL_BY_JOB[job])
        result_df = job(spark, corpus_dir)
        expected_types = [
            str(dtype).lower().replace("varchar", "string") for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "job",
    [
        jobs.repeated_lines,
        jobs.repeated_passages,
        jobs.url_verdicts,
        corpus_pipeline.run,
    ],
)
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_license_scan_returns_no_rows_for_empty_input(spark):
    assert (
        scan_licenses(
            frame(spark, [], "doc_id long, path string, text string")
        ).collect()
        == []
    )


def test_pseudonymization_plan_has_no_python_udf_or_shuffle(spark, empty_dir, capsys):
    result_df = jobs.pseudonymize_corpus(spark, empty_dir)
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
    assert result_df.collect() == []


def test_each_stage_drops_only_expected_documents(spark, data_dir, tmp_path):
    docs = {row["doc_id"]: row for row in sample(data_dir, "documents").to_pylist()}
    labels = sample(data_dir, "labels").to_pylist()
    rng = random.Random(12)
    high_quality = []
    low_quality = []
    for label in labels:
        doc = docs[label["doc_id"]]
        words = docs[label["doc_id"]]["text"].split(" ")
        if len(words) > 150 and not label["quality"]:
            low_quality.append(doc)
        elif len(words) > 150 and not label["toxic"]:
            # Shuffling the words preserves their frequencies but breaks near-duplicate matches.
            high_quality.append(
                {**doc, "text": " ".join(rng.sample(words, len(words)))}
            )
    benchmark_text = sample(data_dir, "benchmark")["text"][0].as_py()
    exact_duplicate = {
        **high_quality[0],
        "doc_id": 5001,
        "text": high_quality[0]["text"].replace(" ", "  ", 1),
    }
    near_duplicate = {
        **high_quality[1],
        "doc_id": 5002,
        "text": high_quality[1]["text"] + " the end.",
    }
    high_quality[2]["text"] += f" {benchmark_text}"
    drops_by_stage = [
        low_quality,
        [exact_duplicate],
        [near_duplicate],
        [high_quality[2]],
    ]
    input_dir = write_corpus_with_overrides(
        data_dir,
        tmp_path,
        documents=[
            *high_quality,
            *low_quality,
            exact_duplicate,
            near_duplicate,
            high_quality[3],
        ],
    )

    remaining_df = read_table(spark, input_dir, "documents")
    expected_dtypes = remaining_df.dtypes
    expected_ids = {row.doc_id for row in remaining_df.collect()}
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_drops in zip(
        filter_stages, drops_by_stage, strict=True
    ):
        remaining_df = stored(stage(spark, remaining_df, input_dir), name)
        expected_ids -= {dropped_doc["doc_id"] for dropped_doc in expected_drops}
        assert (remaining_df.dtypes, collect_by_doc_id(remaining_df).keys()) == (
            expected_dtypes,
            expected_ids,
        ), name
    chunks = pack(spark, remaining_df, input_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == expected_ids
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, empty_dir):
    long_text = " ".join(random_words(random.Random(13), 50_000))
    rows = [
        (1, long_text),
        (2, long_text),
        (3, f"{long_text} end"),
        (4, "short"),
        (4, "short"),
    ]
    rows += [(5, None), (6, ""), (None, "nameless")]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    remaining_df = frame(spark, [(*row, None, None, None) for row in rows], schema)
    columns, ids_by_stage = remaining_df.columns, []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        remaining_df = stored(stage(spark, remaining_df, empty_dir), name)
        assert remaining_df.columns == columns
        ids_by_stage.append(sorted(collect_by_doc_id(remaining_df)))
    assert ids_by_stage == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    assert {
        chunk.doc_id for chunk in pack(spark, remaining_df, empty_dir).collect()
    } == {1, 4}


def test_packed_chunks_fill_sequences(spark, corpus_dir):
    chunks = jobs.pack_corpus(spark, corpus_dir).toPandas()
    by_document = chunks.groupby("doc_id")
    by_sequence = chunks.groupby("sequence_id")
    assert (by_document["length"].sum() == by_document["doc_tokens"].max()).all()
    assert chunks[chunks.doc_id == -1].ids_crc32.tolist() == [zlib.crc32(bytes(4))]
    assert by_sequence["length"].sum().max() == 1024
    assert by_sequence["length"].sum().mean() > 0.99 * 1024


def test_exclude_documents_preserves_all_columns(spark):
    docs_df = frame(spark, [(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d")])
    remaining_df = exclude_documents(docs_df, frame(spark, [(2, "")]))
    extra_values = ("extra",) * len(CONFLICTING_COLUMN_NAMES)
    assert remaining_df.columns == docs_df.columns
    assert sorted(map(tuple, remaining_df.collect())) == [
        (1, "b", *extra_values),
        (3, None, *extra_values),
    ]


def test_workspace_deletes_files_on_exit(spark):
    with workspace(spark, "probe") as materialize:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
