"""Tests for filtering a table to a batch's keys, covering each strategy selected by batch size."""

import re

import pytest

from seqledger import files
from seqledger.operators import affected
from seqledger.operators.affected import AffectedRows
from seqledger.storage.schema import Schema
from tests.site import rows

SAMPLE_SCHEMA = Schema("name, size int, note")
SIZE_LIMITS_BY_STRATEGY = {
    "broadcast": (2**25, 2**28),
    "bloom filter": (0, 2**28),
    "join": (0, 0),
}


@pytest.mark.parametrize("way", SIZE_LIMITS_BY_STRATEGY)
@pytest.mark.parametrize("odd_key", [("b", None), ("b", 2)])
def test_all_strategies_return_same_rows(spark, monkeypatch, way, odd_key):
    for name, limit in zip(
        ("MAX_BROADCAST_BYTES", "MAX_FILTER_BYTES"), SIZE_LIMITS_BY_STRATEGY[way]
    ):
        monkeypatch.setattr(affected, name, limit)
    keys = [("a", 1), ("a", 1), ("a", 2), ("b", None), ("b", 2), (None, 1)]
    target_df = SAMPLE_SCHEMA.frame(spark, [(*key, "stored") for key in keys])
    incoming_rows = [(*key, "new") for key in (("a", 1), odd_key, ("c", 1), ("c", 1))]
    batch = AffectedRows.by(SAMPLE_SCHEMA.frame(spark, incoming_rows), "name", "size")
    assert rows(batch.among(target_df), "name", "size") == [("a", 1), ("a", 1), odd_key]
    assert rows(batch.absent_from(target_df, key_repeats=True)) == [("c", 1, "new")] * 2


def test_monotonic_column_lower_bound_is_pushed_down(
    spark, tmp_path, capsys, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    target_df = SAMPLE_SCHEMA.frame(spark, [("a", 1, "old"), ("b", 7, "recent")])
    target_df.write.parquet(str(tmp_path / "table"))
    batch = AffectedRows.by(
        SAMPLE_SCHEMA.frame(spark, [("b", 7, ""), ("c", 9, "")]), "name", rising="size"
    )
    unmatched_df = batch.absent_from(spark.read.parquet(str(tmp_path / "table")))
    assert rows(unmatched_df, "name") == [("c",)]
    unmatched_df.explain()
    assert "GreaterThanOrEqual(size,7)" in capsys.readouterr().out


def test_empty_batch_scans_no_files(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "table"))
    target_df = spark.read.parquet(str(tmp_path / "table"))
    assert (
        AffectedRows.by(target_df.where("id < 0")).among(target_df).inputFiles() == []
    )


@pytest.mark.parametrize("n_keys", [300, 20_000])
def test_runtime_bloom_filter_is_sized_by_batch_and_applied_before_shuffle(
    spark, tmp_path, monkeypatch, capsys, n_keys
):
    spark.range(100_000).selectExpr("md5(string(id)) AS key").write.parquet(
        str(tmp_path / "table")
    )
    batch = AffectedRows.by(
        spark.range(n_keys).selectExpr("md5(string(id * 3)) AS key")
    )
    original_checkpointed = files.checkpointed

    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpointed(df)

    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(files, "checkpointed", explain_and_checkpoint)
    assert batch.among(spark.read.parquet(str(tmp_path / "table"))).count() == n_keys
    plan = capsys.readouterr().out
    assert re.search(
        rf"bloom_filter_agg\(xxhash64\(\S+ 42\), {n_keys}, {10 * n_keys},", plan
    )
    assert re.search(r"Exchange hashpartitioning\(key.*\n.*Filter.*might_contain", plan)
    assert (
        spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.numBits", None) is None
    )
