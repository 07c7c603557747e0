"""Tests for CSV exports and date partitions. Edge-case cells and the corrupt file are synthetic."""

from datetime import datetime

import pytest

from seqledger import Load, Sources, Warehouse, select
from seqledger.operators import affected
from seqledger.sources import landing
from seqledger.sources.spreadsheets import write_exports
from seqledger.staging.sheets import ingest_csv, build_raw_sheet_spec
from seqledger.storage.schema import SchemaDriftError
from tests.site import day, object_change, rows

EDGE_CASE_CELLS = [
    *(
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        'end\\"',
        "\\N",
        "null",
        "#note",
        "007",
        "assay",
    ),
    *("\r", "\n", "a\r\nb", "\n\r", "  ", " a ", "\t", "\xa0é\U0001f9ec", "﻿a", "a\0b"),
    "long " * 20_000,
]
ALIAS_HEADER = "base_portal_run_id,alias_portal_run_id,comment_text"


def test_csv_round_trip_preserves_cell_values(site, tmp_path):
    export_times = [datetime(2024, 10, 6, 2, 30, 0, 120001), day(2)]
    populated_rows = [
        {
            "exported_at": export_time,
            "assay": cell,
            "comments": cell,
            "sheet_name": cell,
        }
        for export_time in export_times
        for cell in EDGE_CASE_CELLS
    ]
    blank_rows = [
        {"exported_at": day(2)},
        {"exported_at": day(2), "assay": "", "study": ""},
    ]
    site.add("tracking_sheet", *populated_rows, *populated_rows[:2], *blank_rows)
    sheet = site.source("tracking_sheet")
    write_exports(sheet, str(tmp_path / "exports"))
    table = site.warehouse.table(build_raw_sheet_spec("tracking_sheet"))
    for _ in range(2):
        ingest_csv(table, str(tmp_path / "exports"))
    assert rows(table.read()) == rows(sheet.replace("", None))


@pytest.mark.parametrize(
    "text",
    [
        "alias_portal_run_id,base_portal_run_id,comment_text\na,b,c\n",
        "base_portal_run_id,alias_portal_run_id\na,b\n",
        f"{ALIAS_HEADER}\na,b,c,d\n",
    ],
    ids=["swapped header", "short header", "long line"],
)
def test_csv_schema_mismatch_leaves_table_unchanged(site, tmp_path, text):
    table = site.warehouse.table(build_raw_sheet_spec("run_aliases"))
    (tmp_path / "good.csv").write_text(f"{ALIAS_HEADER}\nx,y,\n")
    (tmp_path / "bad.csv").write_text(text)
    ingest_csv(table, str(tmp_path / "good.csv"))
    with pytest.raises(Exception, match="bad.csv"):
        ingest_csv(table, str(tmp_path / "bad.csv"))
    assert rows(table.read()) == [("x", "y", None)]


def test_run_aliases_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "run_aliases.csv").write_bytes(
        f'{ALIAS_HEADER}\r\n001,002,"a, b"\r\n'.encode()
    )
    warehouse = Warehouse(str(tmp_path / "warehouse"), Sources(spark, str(tmp_path)))
    (model,) = select(["same_as_workflow_run"])
    warehouse.run([model], Load(day(1)))
    stored_df = warehouse.read(model)
    assert rows(stored_df, "base_portal_run_id", "alias_portal_run_id") == [
        ("001", "002")
    ]


def test_supplied_dataframe_must_have_declared_columns(spark, tmp_path):
    with pytest.raises(SchemaDriftError, match="run_aliases"):
        Sources(spark, str(tmp_path), given={"run_aliases": spark.range(1)})


def test_schema_validation_allows_extra_but_rejects_missing_columns(
    spark, site, tmp_path
):
    extra_column_df = site.source("run_aliases").selectExpr("*", "1 AS extra")
    extra_column_df.write.parquet(str(tmp_path / "run_aliases.parquet"))
    site.source("lims_sheet").drop("notes").write.parquet(
        str(tmp_path / "lims_sheet.parquet")
    )
    sources = Sources(spark, str(tmp_path), verify=True)
    assert "extra" not in sources.read("run_aliases").columns
    with pytest.raises(SchemaDriftError, match="column notes is missing"):
        sources.read("lims_sheet")


def test_incremental_load_prunes_earlier_date_partitions(spark, site, tmp_path):
    new_year = day(1)
    prior_day_partition = {
        "partition_0": "2024",
        "partition_1": "12",
        "partition_2": "31",
    }
    site.add(
        "object_changes",
        object_change("old", datetime(2024, 12, 30)),
        object_change("at the horizon", new_year),
        object_change("landed early", day(1, hour=1), **prior_day_partition),
        object_change("next month", datetime(2025, 2, 1)),
        object_change("undated", day(5), partition_2="32"),
    )
    folder = tmp_path / "landing"
    landing.land_changes(site.source("object_changes"), str(folder))
    warehouse = Warehouse(
        str(tmp_path / "vault"), Sources(spark, "", object_landing=str(folder))
    )
    hub = select(["hub_object"])
    warehouse.run(hub, Load(new_year))
    (pruned_file,) = folder.glob("*/*/partition_2=30/*.parquet")
    pruned_file.write_bytes(b"not Parquet")
    warehouse.run(hub, Load(datetime(2025, 3, 1)))
    inserted_df = warehouse.read(*hub).where("month(load_datetime) = 3")
    assert rows(inserted_df, "object_key") == [
        ("landed early",),
        ("next month",),
        ("undated",),
    ]


@pytest.mark.parametrize("land", [landing.land_changes, landing.land_records])
def test_redelivery_appends_only_new_records(spark, site, tmp_path, land):
    folder = str(tmp_path / "landing")
    undated = object_change("b", day(2), partition_1="1")
    site.add("object_changes", object_change("a", day(2)), undated)
    for _ in range(2):
        land(site.source("object_changes"), folder)
    site.add("object_changes", object_change("c", day(1)))
    land(site.source("object_changes"), folder)
    assert rows(landing.read_landed(spark, folder), "object_key") == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_excludes_only_already_landed_records(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", broadcast_bytes)
    known = [-(2**63), -64, -1, 0, 63, 63, 2**63 - 1]
    new = [None, -65, -2, 1, 1, 64, 127, 2**40]
    landed_df, incoming_df = (
        spark.createDataFrame([(seq,) for seq in seqs], "change_seq bigint")
        for seqs in ([None, 2, *known], known + new)
    )
    assert rows(landing.exclude_landed_records(incoming_df, landed_df)) == [
        (seq,) for seq in new
    ]


def test_landing_avoids_shuffle_when_sequence_numbers_exceed_broadcast_limit(
    spark, monkeypatch, configure, capsys
):
    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", 10_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    records = spark.range(10_000).selectExpr(
        "id AS change_seq", "md5(string(id)) AS note"
    )
    new_df = landing.exclude_landed_records(
        records, records.where("change_seq % 4 > 0")
    )
    new_df.explain()
    assert "hashpartitioning(change_seq" not in capsys.readouterr().out
    assert rows(new_df, "change_seq") == [(seq,) for seq in range(0, 10_000, 4)]


def test_landed_checksums_are_compressed(spark, tmp_path):
    records = spark.range(20_000).selectExpr(
        "id AS change_seq", "sha2(string(id), 256) AS sha256"
    )
    landing.land_records(records, str(tmp_path / "feed"))
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 20_000 * 40
    )
