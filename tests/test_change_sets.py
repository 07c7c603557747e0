"""Tests that models propagate only changed rows downstream and audit them on write."""

from datetime import datetime
from pathlib import Path

import pytest

from seqledger import Load, select
from seqledger.quality.audit import LOAD_AUDIT, LoadAudit
from seqledger.storage.table import StoredTable
from tests.site import day, job_ids, object_change, record, rows

RUNS_TABLE = "workflow_run_with_aliases"


def changes(site, model_name: str, run_time: datetime, *columns: str) -> list[tuple]:
    (model,) = select([model_name])
    changes_df = site.warehouse.table(model.table).change_sets()
    change_rows = rows(
        changes_df, "run_time", *columns, "change_type", "changed_columns"
    )
    return [row[1:] for row in change_rows if row[0] == run_time]


def read_audit_rows(site, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in rows(site.warehouse.table(LOAD_AUDIT).read())
        if row[2] in columns
    ]


def test_run_and_definition_changes_update_only_dependent_rows(site):
    def add_change(
        source_table: str, record_id: str, day_number: int, **columns
    ) -> None:
        site.add(
            "workflow_changes",
            record(source_table, record_id, day(day_number), **columns),
        )

    for name in "ab":
        add_change("definition", name, 1, workflow_version="1")
        add_change("run", name, 1, portal_run_id=name, definition_ref=name)
        site.add(
            "run_aliases",
            {"base_portal_run_id": name, "alias_portal_run_id": f"of {name}"},
        )
    site.load(RUNS_TABLE, day(1))

    add_change("comment", "c", 2, run_ref="a", comment_text="slow")
    add_change(
        "run", "b", 2, portal_run_id="b", definition_ref="b", execution_id="not shown"
    )
    site.load(RUNS_TABLE, day(2))
    expected_updates = [
        (name, "update", "load_datetime,run_comment") for name in ("a", "of a")
    ]
    assert changes(site, RUNS_TABLE, day(2), "portal_run_id") == expected_updates

    site.warehouse.compact(model.table for model in select(["workflow_*"]))
    add_change("definition", "a", 3, workflow_version="1")
    add_change("definition", "b", 3, workflow_version="2")
    site.add(
        "run_aliases", {"base_portal_run_id": "a", "alias_portal_run_id": "second of a"}
    )
    site.load(RUNS_TABLE, day(3))
    assert changes(site, RUNS_TABLE, day(3), "portal_run_id") == [
        *(
            (name, "update", "hash_diff,load_datetime,workflow_version")
            for name in ("b", "of b")
        ),
        ("second of a", "insert", None),
    ]


def test_load_without_new_input_writes_no_rows_and_only_probes_sources(spark, site):
    site.add("object_changes", object_change("L0000001.bam", day(1)))
    site.load("mart_bam", day(1))
    files_before = set(Path(site.warehouse.folder).rglob("*.parquet"))
    with job_ids(spark) as jobs:
        write_counts = site.warehouse.run(select(["mart_bam"]), Load(day(2)))
    assert len(jobs) <= 2
    assert set(Path(site.warehouse.folder).rglob("*.parquet")) == files_before
    assert all(not counts for counts in write_counts.values())
    assert site.warehouse.table(select(["mart_bam"])[0].table).horizon() == day(2)


def test_sample_change_updates_only_affected_link_and_is_idempotent(site):
    sheet = [
        {"library_id": name, "sample_id": "S1", "project_owner": "Owner"}
        for name in "AB"
    ]
    site.add("tracking_sheet", *({"exported_at": day(1), **row} for row in sheet))
    site.add("tracking_sheet", {"exported_at": day(2), **sheet[0], "sample_id": "S2"})
    for day_number in (1, 2, 2):
        site.load(
            "effsat_library_sample effsat_library_owner library_timeline",
            day(day_number),
        )
    assert changes(site, "effsat_library_owner", day(2)) == []
    assert changes(
        site, "effsat_library_sample", day(2), "library_id", "sample_id"
    ) == [
        ("A", "S1", "update", "effective_to,is_current"),
        ("A", "S2", "insert", None),
    ]
    columns = (
        "library_id",
        "valid_from",
        "valid_to",
        "sample_id",
        "owner_id",
        "project_id",
    )
    assert site.stored("library_timeline", *columns) == [
        ("A", day(1), day(2), "S1", "Owner", None),
        ("A", day(2), datetime(9999, 12, 31), "S2", "Owner", None),
        ("B", day(1), datetime(9999, 12, 31), "S1", "Owner", None),
    ]


def test_audit_counts_inserts_without_reading_change_sets(site, monkeypatch):
    monkeypatch.setattr(StoredTable, "change_sets", None)
    cases = [
        {"event_type": None},
        {"event_type": ""},
        {"event_type": "created", "op": "X"},
        {},
    ]
    site.add(
        "object_changes", *(object_change(str(case), day(1), **case) for case in cases)
    )
    for day_number in (1, 2):
        site.warehouse.run(
            select(["sat_object_history"]), Load(day(day_number)), audit=True
        )
    assert read_audit_rows(site, "event_type", "op", "size_bytes") == [
        *((day(1), "event_type", 4, 1, 2), (day(1), "op", 4, 0, 1)),
        (day(1), "size_bytes", 4, 4, None),
        *((day(2), "event_type", 0, 0, 0), (day(2), "op", 0, 0, 0)),
        (day(2), "size_bytes", 0, 0, None),
    ]


def test_audit_ignores_updates_and_is_idempotent_after_failure(site, monkeypatch):
    site.add("object_changes", object_change("a", day(1)))
    site.add("object_changes", *(object_change(name, day(2)) for name in "abc"))
    hub = select(["hub_object"])
    site.warehouse.run(hub, Load(day(1)), audit=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadAudit, "record", lambda *_: 1 / 0)
        site.warehouse.run(hub, Load(day(2)), audit=True)
    for _ in range(2):
        site.warehouse.run(hub, Load(day(2)), audit=True)
        assert read_audit_rows(site, "bucket") == [
            (day(n), "bucket", n, 0, None) for n in (1, 2)
        ]
