"""Tests for resuming interrupted pipeline runs and for the CLI."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from seqledger.llm.__main__ import main
from seqledger.llm.resuming import run_stages
from tests.llm.corpora import collect_by_doc_id, write


@pytest.fixture
def corpus(tmp_path):
    corpus_dir = tmp_path / "corpus [1]"
    rows = [(1, "first\nthe same footer"), (2, "second\nthe same footer"), (3, None)]
    write(corpus_dir / "documents.parquet", rows)
    return corpus_dir


def make_drop_stage(doc_id: int, calls: list[int]):
    def stage(spark, docs_df, corpus_dir):
        calls.append(doc_id)
        return docs_df.where(F.col("doc_id") != doc_id)

    return f"without_{doc_id}", stage


def test_interrupted_run_resumes_from_failed_stage(spark, corpus, tmp_path):
    def failing_stage(spark, docs_df, corpus_dir):
        return docs_df.withColumn("text", F.raise_error("power cut").cast("string"))

    calls = []
    dirs = (str(corpus), str(tmp_path / "output [1]"))
    with pytest.raises(PySparkException, match="power cut"):
        run_stages(
            spark, [make_drop_stage(1, calls), ("without_2", failing_stage)], *dirs
        )
    stage_outputs = run_stages(
        spark, [make_drop_stage(doc_id, calls) for doc_id in (1, 2, 3)], *dirs
    )
    assert calls == [1, 2, 3]
    assert [
        sorted(collect_by_doc_id(docs_df)) for docs_df in stage_outputs.values()
    ] == [[2, 3], [3], []]


def test_stage_reruns_only_when_input_changes(spark, corpus, tmp_path):
    def run_and_get_calls(*doc_ids: int) -> list[int]:
        calls = []
        stages = [make_drop_stage(doc_id, calls) for doc_id in doc_ids]
        run_stages(spark, stages, str(corpus), str(tmp_path / "output"))
        return calls

    assert run_and_get_calls(1, 2) == [1, 2]
    assert run_and_get_calls(1, 2) == []
    assert run_and_get_calls(3, 2) == [3, 2]
    write(
        corpus / "labels.parquet" / "new.parquet", [(1, 1)], "doc_id long, quality int"
    )
    assert run_and_get_calls(1, 2) == [1, 2]


def test_cli_writes_processed_texts(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "output")
    main(["lines", "--corpus", str(corpus), "--output", output_dir], spark)
    assert collect_by_doc_id(spark.read.parquet(output_dir), "text") == {
        1: ("first\nthe same footer",),
        2: ("second",),
        3: ("",),
    }


def test_pseudonyms_are_not_written_without_a_key(spark, corpus, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "pseudonyms",
                "--corpus",
                str(corpus),
                "--output",
                str(tmp_path / "output"),
            ],
            spark,
        )
    assert "spark.seqledger.pseudonyms.secret" in capsys.readouterr().err
    assert not (tmp_path / "output").exists()
