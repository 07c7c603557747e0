"""Tests for stored tables: append, merge, replace and write failure handling."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seqledger import WarehouseError, files
from seqledger.operators import affected
from seqledger.operators.affected import AffectedRows
from seqledger.operators.upserts import build_update_mapping
from seqledger.session import configured
from seqledger.storage.layout import (
    BUCKETS_SETTING,
    TableSpec,
    choose_bucket_count,
    register_external_table,
)
from seqledger.storage.schema import Schema, SchemaDriftError
from seqledger.storage.table import StoredTable
from tests.site import day, rows, count_shuffles

SPEC = TableSpec("things", Schema("name, colour, size bigint"), key=("name",))
BUCKETED_SPEC = replace(SPEC, bucket_by="name")


@pytest.fixture(params=[SPEC, BUCKETED_SPEC], ids=["whole", "bucketed"])
def table(spark, tmp_path, request) -> StoredTable:
    return StoredTable(spark, str(tmp_path), request.param)


@pytest.fixture
def bucketed(spark, tmp_path) -> StoredTable:
    return StoredTable(spark, str(tmp_path), BUCKETED_SPEC)


@pytest.fixture
def batch(spark):
    return lambda *records: SPEC.schema.frame(spark, records)


def list_data_files(table: StoredTable) -> set[Path]:
    return set(Path(table.folder).rglob("*.parquet"))


def read_matching_rows(table: StoredTable, keys) -> list[tuple]:
    return rows(table.read(among=AffectedRows.by(keys)))


def test_unwritten_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.horizon() is None
    assert dict(table.read().dtypes) == SPEC.schema.types
    assert rows(table.read()) == []


def test_append_unseen_skips_existing_keys_without_rewriting_files(table, batch):
    table.append_unseen(batch(("a", "red", 1), (None, "red", 2)), day(1))
    files_before = list_data_files(table)
    table.append_unseen(
        batch(("a", "blue", 3), (None, "blue", 4), ("b", "blue", 5)), day(2)
    )
    assert rows(table.read()) == [(None, "red", 2), ("a", "red", 1), ("b", "blue", 5)]
    assert rows(table.read(since=day(2))) == [("b", "blue", 5)]
    assert table.horizon() == day(2)
    assert files_before < list_data_files(table)


def test_merge_overwrites_all_columns_of_matched_rows(table, batch):
    table.merge(batch(("a", "red", 1), ("b", "red", 2)))
    table.merge(batch(("b", "green", 9), ("c", "green", 3)))
    table.merge(batch(("b", None, 4)))
    assert rows(table.read()) == [("a", "red", 1), ("b", None, 4), ("c", "green", 3)]


def test_merge_preserves_declared_column_order(spark, tmp_path, batch):
    keyed_by_size = StoredTable(spark, str(tmp_path), replace(SPEC, key=("size",)))
    for colour in ("red", "green", "blue"):
        keyed_by_size.merge(batch(("a", colour, 1)))
    assert rows(keyed_by_size.read()) == [("a", "blue", 1)]


def test_merge_updates_listed_columns_and_writes_only_changed_rows(table, batch):
    table.merge(batch(("a", "red", 1), ("b", "red", None), ("c", "red", 3)), day(1))
    incoming_df = batch(("a", "blue", 1), ("b", "blue", 2), ("d", "blue", 4))
    table.merge(incoming_df, day(2), update=build_update_mapping("size"))
    expected = [("a", "red", 1), ("b", "red", 2), ("c", "red", 3), ("d", "blue", 4)]
    assert rows(table.read()) == expected
    assert rows(table.read(since=day(2)), "name") == [("b",), ("d",)]


def test_merge_can_be_conditional(table, batch):
    table.merge(batch(("a", "red", 5), ("b", "red", 5)))
    incoming_df = batch(("a", "blue", 4), ("b", "blue", 6))
    table.merge(
        incoming_df,
        update=build_update_mapping("colour", "size"),
        when="new.size > old.size",
    )
    assert rows(table.read()) == [("a", "red", 5), ("b", "blue", 6)]


@pytest.mark.parametrize(
    ("filter_bytes", "broadcast_bytes"), [(0, 2**26), (2**26, 0), (0, 0)]
)
def test_thresholds_do_not_affect_results(
    table, batch, monkeypatch, filter_bytes, broadcast_bytes
):
    monkeypatch.setattr(affected, "MAX_FILTER_BYTES", filter_bytes)
    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", broadcast_bytes)
    table.merge(batch(("a", "red", 1), ("b", "red", 2)))
    for size in (3, 4, 5):
        table.merge(
            batch(("b", "blue", size), ("c", "blue", size)),
            update=build_update_mapping("size"),
        )
    assert rows(table.read()) == [("a", "red", 1), ("b", "red", 5), ("c", "blue", 5)]
    assert read_matching_rows(table, batch(("b", None, None)).select("name")) == [
        ("b", "red", 5)
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
@pytest.mark.parametrize(
    ("write", "kept"), [("merge", "blue"), ("append_unseen", "red")]
)
def test_bucketed_batch_of_any_size_is_written_without_shuffle(
    spark, bucketed, batch, monkeypatch, configure, broadcast_bytes, write, kept
):
    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    source = replace(bucketed, spec=replace(BUCKETED_SPEC, name="source"))
    source.append(batch(("b", "blue", 2), ("c", "blue", 3)))
    bucketed.append(batch(("a", "red", 1), ("b", "red", 2)))
    assert count_shuffles(spark, lambda: getattr(bucketed, write)(source.read())) == 0
    assert rows(bucketed.read(), "name", "colour") == [
        ("a", "red"),
        ("b", kept),
        ("c", "blue"),
    ]


def test_lookup_by_updated_column_excludes_stale_rows(table, batch):
    table.merge(batch(("a", "red", 1), ("b", "red", 2)))
    table.merge(batch(("b", "blue", 2)))
    lookup_df = batch(("b", "red", None))
    assert read_matching_rows(table, lookup_df.select("colour")) == [("a", "red", 1)]
    assert read_matching_rows(table, lookup_df.select("name", "colour")) == []


def test_compaction_leaves_one_sorted_file_per_bucket_and_can_add_buckets(
    spark, bucketed, batch
):
    df = spark.range(200).selectExpr(
        "string(id) AS name", "'red' AS colour", "id AS size"
    )
    bucketed.merge(df)
    bucketed.merge(batch(("7", "blue", 7)), day(2))
    rows_before = rows(bucketed.read())
    for n_buckets in (4, 4, 9):
        with configured(spark, {BUCKETS_SETTING: str(n_buckets)}):
            bucketed.compact()
        paths = (path.removeprefix("file://") for path in bucketed.read().inputFiles())
        parts = [pq.ParquetFile(path).read()["name"].to_pylist() for path in paths]
        assert len(parts) == n_buckets and all(
            names == sorted(set(names)) for names in parts
        )
        assert (rows(bucketed.read()), bucketed.horizon()) == (rows_before, day(2))
    bucketed.compact()
    assert len(bucketed.superseded_folders()) == 3
    assert not bucketed.has_changed(since=day(3))


def test_point_lookup_prunes_to_one_bucket(spark, bucketed):
    exprs = ("string(id) AS name", "sha2(string(id), 256) AS colour", "id AS size")
    with configured(spark, {BUCKETS_SETTING: "16"}):
        bucketed.append(spark.range(2000).selectExpr(*exprs))
    bucketed.append(spark.range(2000, 32_000).selectExpr(*exprs))
    assert bucketed.read().count() == 32_000
    (bucket,) = spark.sql("SELECT pmod(hash('7'), 16)").first()
    pruned_files = [
        path for path in list_data_files(bucketed) if f"_{bucket:05d}." not in path.name
    ]
    for path in pruned_files:
        path.write_bytes(b"made-up bytes that no reader can open")
    assert len(pruned_files) == 2 * 15
    assert rows(bucketed.read().where("name = '7'"), "size") == [(7,)]


def test_bucketed_table_is_readable_without_catalog_entry(spark, bucketed, batch):
    for colour in ("red", "blue"):
        bucketed.merge(batch(("a", colour, 1)))
    spark.sql(
        f"DROP TABLE {register_external_table(spark, BUCKETED_SPEC, bucketed.folder, choose_bucket_count(spark))}"
    )
    assert rows(bucketed.read()) == [("a", "blue", 1)]


def test_enabling_bucketing_requires_key_column_and_replace(spark, bucketed, batch):
    with pytest.raises(WarehouseError, match="column of its key"):
        replace(SPEC, bucket_by="colour")
    StoredTable(spark, str(Path(bucketed.folder).parent), SPEC).append(
        batch(("a", "red", 1))
    )
    with pytest.raises(WarehouseError, match="not bucketed as declared"):
        bucketed.append(batch(("b", "red", 2)))
    bucketed.replace(batch(("b", "red", 2)))
    assert rows(bucketed.read()) == [("b", "red", 2)]


def test_schema_parses_plain_types_and_rejects_invalid_declarations():
    schema = Schema("a decimal(10, 2),\n b, c BIGINT")
    assert schema.types == {"a": "decimal(10,2)", "b": "string", "c": "bigint"}
    for declaration in ("a array<int>", "a int not null", "a,, b", "a decimal(10"):
        with pytest.raises(WarehouseError, match="plain type"):
            Schema(declaration)


def test_compaction_after_repeated_merges_retains_history(table, batch):
    for day_num in (1, 2, 3):
        table.merge(
            batch(("a", "red", day_num), (f"n{day_num}", "red", 0)), day(day_num)
        )
        table.compact(beyond=2)
    assert rows(table.read(), "name", "size") == [
        ("a", 3),
        ("n1", 0),
        ("n2", 0),
        ("n3", 0),
    ]
    assert table.horizon() == day(3)
    assert [Path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ] * 3
    history = rows(
        table.change_sets().where("name = 'a'"), "run_time", "changed_columns"
    )
    assert history == [(day(1), None), (day(2), "size"), (day(3), "size")]


def test_failed_write_leaves_table_unchanged(table, batch, spark):
    table.replace(batch(("a", "red", 1)), day(1))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "string(id) AS name",
        "IF(id = 3, raise_error('lost'), 'red') AS colour",
        "id AS size",
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, day(2))
    assert (rows(table.read()), table.horizon()) == ([("a", "red", 1)], day(1))


def test_files_without_success_marker_are_ignored(table, batch):
    table.append(batch(("a", "red", 1)), day(1))
    table.append(batch(("b", "red", 2)), day(2))
    max(Path(table.folder).glob("*/_SUCCESS")).unlink()
    assert (rows(table.read(), "name"), table.horizon()) == ([("a",)], day(1))
    table.append(batch(("b", "red", 2)), day(2))
    assert rows(table.read(), "name") == [("a",), ("b",)]


@pytest.mark.parametrize("write", ["replace", "append", "append_unseen", "merge"])
@pytest.mark.parametrize(
    ("columns", "offender"),
    [
        (["*", "'x' AS note"], "note"),
        (["name", "size"], "colour"),
        (["name", "colour", "int(size) AS size"], "size"),
        (["*", "name"], "name"),
    ],
)
def test_schema_drift_is_rejected_before_writing(
    table, batch, write, columns, offender
):
    with pytest.raises(SchemaDriftError, match=offender) as exc_info:
        getattr(table, write)(batch(("a", "red", 1)).selectExpr(*columns))
    assert exc_info.value.column == offender
    assert not Path(table.folder).exists()


def test_table_path_is_not_treated_as_glob(spark, tmp_path, table, batch):
    glob_path_table = StoredTable(
        spark, str(tmp_path / "ware house [1] {a,b}"), table.spec
    )
    for colour in ("red", "blue"):
        glob_path_table.merge(batch(("a", colour, 1)))
    assert rows(glob_path_table.read()) == [("a", "blue", 1)]


def test_stored_hashes_are_compressed(spark, table):
    exprs = ("sha2(string(id), 256) AS name", "'red' AS colour", "1L AS size")
    table.append(spark.range(20_000).selectExpr(*exprs))
    assert sum(path.stat().st_size for path in list_data_files(table)) < 20_000 * 40


def test_append_resolves_columns_by_name(table, batch):
    table.append(batch(("a", "red", 1)).select("size", "colour", "name"))
    assert rows(table.read()) == [("a", "red", 1)]


def test_schema_change_requires_replace(spark, tmp_path, table, batch):
    table.append(batch(("a", "red", 1)))
    evolved_spec = replace(table.spec, schema=SPEC.schema + Schema("note"))
    evolved_table = StoredTable(spark, str(tmp_path), evolved_spec)
    evolved_df = batch(("b", "red", 2)).selectExpr("*", "'new' AS note")
    with pytest.raises(SchemaDriftError, match="stored things: column note is missing"):
        evolved_table.append(evolved_df)
    evolved_table.replace(evolved_df)
    assert rows(evolved_table.read()) == [("b", "red", 2, "new")]


def test_writes_apply_clustering_and_sort_order(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(200).selectExpr(
        "string(id) AS name",
        "string(id % 9) AS colour",
        "nullif(id * 37 % 50, 7) AS size",
    )

    def write_and_read_parts(**layout) -> list[list[dict]]:
        target = StoredTable(
            spark, str(tmp_path / min(layout)), replace(SPEC, **layout)
        )
        target.replace(df)
        return [
            pq.read_table(path).to_pylist() for path in sorted(list_data_files(target))
        ]

    clustered = write_and_read_parts(cluster_by=("colour",), sort_by=("name",))
    assert sum(len({row["colour"] for row in part}) for part in clustered) == 9
    assert all(
        part == sorted(part, key=lambda r: (r["colour"], r["name"]))
        for part in clustered
    )
    sizes = [
        row["size"]
        for part in write_and_read_parts(descending_by=("size",))
        for row in part
    ]
    assert sizes == sorted(sizes[:-4], reverse=True) + [None] * 4


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    scratch_dir = files.create_scratch_dir(spark, "probe")
    root = (
        spark.conf.get(files.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(f"{root}/probe-")


def test_cluster_without_shared_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(files, "CHECKPOINT_SETTING", "spark.unset.dir")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(WarehouseError, match="all executors share"):
        files.create_scratch_dir(spark, "probe")
