"""Test incremental loads: watermarks, late data, legacy sources, full refreshes and restarts."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import get_ident

import pytest

from seqledger import Load, Upstream, WarehouseError, select
from seqledger.sources import feeds
from seqledger.storage.schema import Schema
from seqledger.vault.hubs import HUB_SAMPLE
from seqledger.vault.origins import REGISTER
from seqledger.vault.satellite import CHANGE_SEQ, Satellite, last_change
from tests.site import day, object_change, record, rows, sha

END_OF_TIME = datetime(9999, 12, 31)
HUB_COLUMNS = ("library_id", "record_source", "load_datetime", "last_seen_datetime")
EFFECTIVITY_COLUMNS = ("effective_from", "effective_to", "is_current")


def make_library_record(lib_id: str, commit_time: datetime, **columns) -> dict:
    return record("library", f"id-{lib_id}", commit_time, library_id=lib_id, **columns)


def test_hub_keeps_first_source_and_updates_last_seen_time(site):
    site.add("metadata_changes", make_library_record("A", day(1)))
    site.add("tracking_sheet", {"exported_at": day(1), "library_id": " B\n"})
    site.load("hub_library", day(2))
    site.add(
        "tracking_sheet",
        *({"exported_at": day(3), "library_id": lib_id} for lib_id in "ABC"),
    )
    site.add(
        "metadata_changes",
        make_library_record("C", day(3), op="D"),
        make_library_record("", day(3)),
    )
    site.load("hub_library", day(4))
    assert site.stored("hub_library", *HUB_COLUMNS) == [
        ("A", "metadata_changes", day(2), day(4)),
        ("B", "tracking_sheet", day(2), day(2)),
        ("C", "tracking_sheet", day(4), day(4)),
    ]


def test_record_is_deferred_until_parent_arrives_and_lookback_loads_late_rows(site):
    site.add(
        "workflow_changes",
        record("run", "r1", day(1), portal_run_id="first"),
        record("state", "on time", day(2), run_ref="r1"),
        record("state", "before its run", day(2), run_ref="r2"),
    )
    site.load("sat_workflow_run_state", day(3))
    site.add(
        "workflow_changes",
        record("state", "late", day(2), run_ref="r1"),
        record("run", "r2", day(4), portal_run_id="second"),
    )
    site.load("sat_workflow_run_state", day(5))
    assert site.stored("sat_workflow_run_state", "record_id") == [
        ("before its run",),
        ("on time",),
    ]
    site.load("sat_workflow_run_state", day(6), lookback=timedelta(days=7))
    actual = site.stored("sat_workflow_run_state", "record_id")
    assert actual == [("before its run",), ("late",), ("on time",)]


def test_current_run_reflects_definition_and_states_in_any_arrival_order(site):
    def load_changes(day_num: int, *changes: tuple[str, str, dict]) -> list[tuple]:
        records = (
            record(table, record_id, day(day_num), **columns)
            for table, record_id, columns in changes
        )
        site.add("workflow_changes", *records)
        site.load("workflow_run_current", day(day_num))
        return site.stored(
            "workflow_run_current", "portal_run_id", "workflow_name", "run_status"
        )

    def make_run(run_id: str) -> tuple:
        return (
            "run",
            run_id,
            {"portal_run_id": run_id, "definition_ref": f"of {run_id}"},
        )

    def make_definition(run_id: str, workflow_name: str) -> tuple:
        return "definition", f"of {run_id}", {"workflow_name": workflow_name}

    early_state = ("state", "s", {"run_ref": "b", "status": "READY"})
    assert load_changes(1, make_definition("a", "qc"), make_run("a"), early_state) == [
        ("a", "qc", None)
    ]
    assert load_changes(2, make_definition("a", "check"), make_run("b")) == [
        ("a", "check", None)
    ]
    assert load_changes(
        3, make_definition("a", "qc"), make_definition("b", "align")
    ) == [
        ("a", "qc", None),
        ("b", "align", "READY"),
    ]


def test_junction_row_is_linked_when_last_parent_arrives_or_parent_is_renamed(site):
    junction_row = record(
        "library_project", "tie", day(1), library_ref="id-A", project_ref="p"
    )
    site.add(
        "tracking_sheet",
        {"exported_at": day(1), "library_id": "B", "project_name": "P0"},
    )
    batches = [
        [junction_row, record("project", "p", day(1), project_id="P1")],
        [make_library_record("A", day(2))],
        [record("project", "p", day(3), project_id="P2", op="U")],
    ]
    for day_num, records in enumerate(batches, start=1):
        site.add("metadata_changes", *records)
        site.load("link_library_project", day(day_num))
    assert site.stored(
        "link_library_project", "library_id", "project_id", "load_datetime"
    ) == [
        ("A", "P1", day(2)),
        ("A", "P2", day(3)),
        ("B", "P0", day(1)),
    ]


def test_mart_drops_legacy_rows_once_bucket_is_added_to_feed(site):
    path = "L0000001.bam"
    site.add(
        "legacy_objects",
        {"id": 1, "bucket": "main", "object_key": path, "size_bytes": 1},
    )
    site.add("object_changes", object_change("x", day(1), bucket="other"))
    site.load("mart_bam", day(1), legacy=True)
    assert site.stored("mart_bam", "size_bytes") == [(1,)]
    site.add("object_changes", object_change(path, day(2), size_bytes=2))
    site.load("mart_bam", day(2))
    assert site.stored("mart_bam", "size_bytes") == [(2,)]
    assert site.stored("covered_buckets") == [("main",), ("other",)]


def test_late_arriving_success_propagates_to_lims_mart(site):
    def make_sequence_record(hour: int, status: str) -> dict:
        return record(
            "sequence", "s", day(1, hour), instrument_run_id="run", status=status
        )

    association = record(
        "association", "a", day(1), sequence_ref="s", library_id="L0000001"
    )
    site.add("metadata_changes", make_library_record("L0000001", day(1)))
    site.add("sequencing_changes", make_sequence_record(8, "STARTED"), association)
    site.load("sequencing_run_days", day(2))
    site.add(
        "sequencing_changes",
        make_sequence_record(20, "SUCCEEDED"),
        make_sequence_record(4, "FAILED"),
    )
    site.load(
        "sequencing_run_days mart_lims",
        day(3),
        Upstream.DERIVE,
        lookback=timedelta(days=7),
    )
    assert site.stored("mart_lims", "sequencing_run_id", "library_id") == [
        ("run", "L0000001")
    ]


def test_period_keeps_record_source_from_its_first_load(site):
    def make_metadata_records(lib_id: str, commit_time: datetime) -> list[dict]:
        sample = record("sample", lib_id, commit_time, sample_id="S")
        return [sample, make_library_record(lib_id, commit_time, sample_ref=lib_id)]

    sheet_rows = (
        {"exported_at": day(1), "library_id": lib_id, "sample_id": "S"}
        for lib_id in "AB"
    )
    site.add("tracking_sheet", *sheet_rows)
    for day_num, lib_id in ((2, "A"), (3, "B")):
        site.add("metadata_changes", *make_metadata_records(lib_id, day(day_num)))
        site.load("effsat_library_sample", day(day_num))
    columns = ("library_id", "record_source", "load_datetime", "effective_from")
    assert site.stored("effsat_library_sample", *columns) == [
        ("A", "metadata_changes", day(2), day(1)),
        ("B", "tracking_sheet", day(2), day(1)),
    ]


def test_rows_after_run_time_are_deferred_to_next_load(site):
    site.add(
        "metadata_changes",
        make_library_record("now", day(2)),
        make_library_record("later", day(2, hour=1)),
    )
    site.load("hub_library", day(2))
    site.load("hub_library", day(3))
    actual = site.stored("hub_library", "library_id", "last_seen_datetime")
    assert actual == [("later", day(3)), ("now", day(2))]


def test_empty_model_ignores_watermark(site):
    site.load("same_as_library", day(5))
    site.add("metadata_changes", make_library_record("L0000001_topup", day(1)))
    site.load("same_as_library", day(6))
    assert site.stored("same_as_library", "base_library_id") == [("L0000001",)]


def test_model_loaded_ahead_of_upstream_catches_up(site):
    site.add("object_changes", object_change("a", day(1)), object_change("b", day(3)))
    site.load("object_by_run", day(2))
    site.load("object_by_run", day(5), Upstream.STORED)
    site.load("hub_object", day(4))
    site.load("object_by_run", day(6), Upstream.STORED)
    assert site.stored("object_by_run", "filename") == [("a",), ("b",)]


def test_invalid_loads_are_rejected(site):
    site.load("hub_object sat_object_current", day(5))
    with pytest.raises(WarehouseError, match="already loaded up to"):
        site.load("hub_object", day(4))
    with pytest.raises(WarehouseError, match="stored history"):
        site.load("sat_object_current", day(6), Upstream.DERIVE)
    with pytest.raises(WarehouseError, match="never been loaded"):
        site.load("hub_library", day(6), Upstream.STORED)
    with pytest.raises(WarehouseError, match="no model"):
        site.load("hub_of_nothing", day(6))
    with pytest.raises(WarehouseError, match="time zone"):
        Load(day(6).replace(tzinfo=UTC))


def test_legacy_sources_are_opt_in_and_preserve_existing_lineage(site):
    model_names = "object_by_run sat_object_legacy"
    site.add(
        "object_changes",
        object_change("both", day(1)),
        object_change("fed later", day(3)),
    )
    legacy_keys = enumerate(["both", "old"])
    site.add(
        "legacy_objects",
        *({"id": n, "bucket": "main", "object_key": k} for n, k in legacy_keys),
    )
    site.load(model_names, day(2))
    assert site.stored("sat_object_legacy", "s3object_hk", "size_bytes") == []
    for _ in range(2):
        site.load(model_names, day(4), legacy=True, active=False)
    site.load(model_names, day(5))
    assert site.stored("sat_object_legacy", "id") == [(0,), (1,)]
    assert site.stored("hub_object", "object_key", *HUB_COLUMNS[1:]) == [
        ("both", "object_changes", day(2), day(4)),
        ("fed later", "object_changes", day(5), day(5)),
        ("old", "legacy_objects", day(4), day(4)),
    ]
    assert site.stored("object_by_run", "filename") == [
        ("both",),
        ("fed later",),
        ("old",),
    ]


def test_full_refresh_resets_load_history_of_selected_models_only(site):
    site.add("metadata_changes", make_library_record("A", day(1)))
    site.add("tracking_sheet", {"exported_at": day(3), "library_id": "A"})
    for run_time in (day(2), day(4)):
        site.load("hub_library sat_library_changes", run_time)

    def list_unselected_model_files() -> set[Path]:
        return set(Path(site.warehouse.folder).glob("s*/*/*"))

    files_before = list_unselected_model_files()
    site.load("hub_library", day(5), Upstream.STORED, full_refresh=True)
    assert site.stored("hub_library", *HUB_COLUMNS) == [
        ("A", "tracking_sheet", day(5), day(5))
    ]
    assert list_unselected_model_files() == files_before


def test_rerun_completes_interrupted_load(site):
    model_names = "hub_object object_by_run sat_object_history"
    site.add("object_changes", object_change("a", day(1)), object_change("b", day(3)))
    site.load(model_names, day(2))

    def simulate_failure(model):
        raise OSError("power cut")

    with pytest.raises(OSError, match="power cut"):
        site.warehouse.run(
            select(model_names.split()), Load(day(4)), on_stored=simulate_failure
        )
    assert [len(site.stored(name)) for name in model_names.split()] == [2, 1, 1]
    site.load(model_names, day(4))
    for name in model_names.split():
        assert site.stored(name, "load_datetime") == [(day(2),), (day(4),)]


def test_models_load_in_dependency_order_on_calling_thread(site):
    site.add("object_changes", object_change("a", day(1)))
    loaded = []

    def track_load(model):
        loaded.append((model.table.name, get_ident()))

    models = select(["object_by_run", "hub_object"])
    site.warehouse.run(models, Load(day(2)), Upstream.STORED, on_stored=track_load)
    assert loaded == [("hub_object", get_ident()), ("object_by_run", get_ident())]


def test_identical_attributes_are_not_deduplicated_across_libraries(site):
    for day_num, lib_id in ((1, "A"), (3, "B")):
        site.add(
            "tracking_sheet",
            {"exported_at": day(day_num), "library_id": lib_id, "assay": "x"},
        )
        site.load("sat_library_tracking", day(day_num + 1))
    assert site.stored("sat_library_tracking", "library_hk") == sorted(
        [(sha("A"),), (sha("B"),)]
    )


def test_daily_satellite_loads_only_completed_days(site):
    def make_sequence_record(commit_time: datetime, status: str) -> dict:
        return record(
            "sequence", "s", commit_time, instrument_run_id="run", status=status
        )

    site.add(
        "sequencing_changes",
        make_sequence_record(day(1), "STARTED"),
        make_sequence_record(day(2, hour=8), "FAILED"),
    )
    site.load("sat_sequencing_run_daily", day(2, hour=12))
    site.add(
        "sequencing_changes",
        make_sequence_record(day(2, hour=20), "RESOLVED"),
        make_sequence_record(day(4), None),
    )
    site.load("sat_sequencing_run_daily", day(4, hour=12))
    site.load("sat_sequencing_run_daily", day(9))
    assert site.stored("sat_sequencing_run_daily", "load_datetime", "status") == [
        (day(2), "STARTED"),
        (day(3), "RESOLVED"),
        (day(5), None),
    ]


def test_new_project_closes_period_of_affected_library_only(site):
    def make_project_records(
        lib_id: str, project_id: str, commit_time: datetime
    ) -> list[dict]:
        refs = {"library_ref": f"id-{lib_id}", "project_ref": project_id}
        return [
            record("project", project_id, commit_time, project_id=project_id),
            record("library_project", lib_id + project_id, commit_time, **refs),
        ]

    site.add(
        "metadata_changes",
        make_library_record("A", day(1)),
        *make_project_records("A", "P1", day(1)),
    )
    site.add(
        "metadata_changes",
        make_library_record("B", day(1)),
        *make_project_records("B", "P1", day(1)),
    )
    site.load("effsat_library_project", day(2))
    site.add("metadata_changes", *make_project_records("A", "P2", day(3)))
    site.load("effsat_library_project", day(4))
    assert site.stored(
        "effsat_library_project", "library_id", "project_id", *EFFECTIVITY_COLUMNS
    ) == [
        ("A", "P1", day(1), day(1), 0),
        ("A", "P2", day(1), END_OF_TIME, 1),
        ("B", "P1", day(1), END_OF_TIME, 1),
    ]
    (model,) = select(["effsat_library_project"])
    rewritten_df = site.warehouse.table(model.table).read(since=day(4))
    assert {row.library_id for row in rewritten_df.collect()} == {"A"}


def test_reverting_to_previous_sample_does_not_reopen_period(site):
    for day_num, sample_id in ((1, "S1"), (2, "S2"), (3, "S1")):
        row = {
            "library_id": "A",
            "sample_id": sample_id,
            "comments": f"export {day_num}",
        }
        site.add("tracking_sheet", {"exported_at": day(day_num), **row})
        site.load("effsat_library_sample", day(day_num))
    assert site.stored("effsat_library_sample", "sample_id", *EFFECTIVITY_COLUMNS) == [
        ("S1", day(1), day(2), 0),
        ("S2", day(2), END_OF_TIME, 1),
    ]


def test_deleted_file_is_removed_from_mart_and_not_restored_by_stale_event(site):
    path = "L0000001.bam"
    site.add("object_changes", object_change(path, day(2), s3_object_id="created"))
    site.load("mart_bam", day(2))
    assert site.stored("mart_bam", "object_key") == [(path,)]
    site.add("object_changes", object_change(path, day(3), event_type="Deleted"))
    site.load("sat_object_current", day(3))
    site.add(
        "object_changes",
        object_change(path, day(4), event_time=day(1), s3_object_id="old"),
    )
    site.load("mart_bam", day(4))
    assert site.stored("mart_bam") == []
    assert site.stored("sat_object_current", *EFFECTIVITY_COLUMNS, "is_deleted") == [
        (day(1), day(2), 0, 0),
        (day(2), day(3), 0, 0),
        (day(3), END_OF_TIME, 1, 1),
    ]


def test_alias_inherits_base_run_status_until_it_has_its_own_run(site):
    def make_run_records(run_id: str, commit_time: datetime, status: str) -> list[dict]:
        return [
            record(
                "run", run_id, commit_time, portal_run_id=run_id, definition_ref="d"
            ),
            record(
                "state", run_id + status, commit_time, run_ref=run_id, status=status
            ),
        ]

    def load_and_get_alias(day_num: int, run_id: str, status: str) -> tuple:
        site.add("workflow_changes", *make_run_records(run_id, day(day_num), status))
        site.load("workflow_run_with_aliases", day(day_num))
        columns = ("portal_run_id", "record_source", "run_status")
        return site.stored("workflow_run_with_aliases", *columns)[0]

    site.add("workflow_changes", record("definition", "d", day(1)))
    site.add(
        "run_aliases", {"base_portal_run_id": "base", "alias_portal_run_id": "alias"}
    )
    assert load_and_get_alias(1, "base", "RUNNING") == (
        "alias",
        "run_aliases",
        "RUNNING",
    )
    assert load_and_get_alias(2, "base", "FAILED") == ("alias", "run_aliases", "FAILED")
    assert load_and_get_alias(3, "alias", "READY") == (
        "alias",
        "workflow_changes",
        "READY",
    )


def test_custom_satellite_loads_and_passes_data_quality_checks(site):
    satellite = Satellite(
        "sat_sample_changes",
        HUB_SAMPLE,
        REGISTER.ids(feeds.SAMPLE),
        Schema("record_id, external_sample_id, op, cdc_timestamp timestamp_ntz"),
        fold=last_change,
        carried=CHANGE_SEQ,
    )
    for day_num in (1, 2):
        change = record(
            "sample", "s", day(day_num), sample_id="S", external_sample_id=f"x{day_num}"
        )
        site.add("metadata_changes", change, change)
        site.warehouse.run([HUB_SAMPLE, satellite], Load(day(day_num)))
    actual = rows(site.warehouse.read(satellite), "sample_hk", "external_sample_id")
    assert actual == [(sha("S"), "x1"), (sha("S"), "x2")]
    assert rows(site.warehouse.test([satellite]), "passed") == [(True,)] * 5
