"""Test jobs on small synthetic datasets against hand-computed expected results.

Each job runs two loads: one at the start of 2025, which ingests the ``OLD`` rows, and one in May.
"""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest

from seqledger.business.periods import PERIOD_SCHEMA
from seqledger.jobs import (
    business,
    laboratory_reports,
    links,
    marts,
    object_reports,
    operations,
    quality,
    staging,
)
from seqledger.jobs.trial import CATCH_UP_TIME as SECOND
from seqledger.jobs.trial import GO_LIVE_TIME as FIRST
from tests.site import day, object_change, record, rows, sha

OLD = datetime(2024, 12, 1)
FOREVER = datetime(9999, 12, 31)
L1, L2, L3 = "L0000001", "L0000002", "L0000003"
RUN = "20250101aaaaaaaa"
FLOWCELL_RUN = "250213_A90002_0022_AHNQ03K1ZZ"


@pytest.fixture
def result(spark, site) -> Callable[..., list[tuple]]:
    return lambda job, *columns: rows(job(spark, str(site.source_dir)), *columns)


def make_export_record(at: datetime, **columns: str) -> dict:
    return {"exported_at": at, **columns}


def make_workflow_records(run_id: str, at: datetime, *library_ids: str) -> list[dict]:
    """Build the CDC records that associate a workflow run with the given libraries."""
    return [
        record("run", run_id, at, portal_run_id=run_id, definition_ref="d"),
        *(record("library", lib_id, at, library_id=lib_id) for lib_id in library_ids),
        *(
            record("association", lib_id, at, run_ref=run_id, library_ref=lib_id)
            for lib_id in library_ids
        ),
    ]


def expected_link_rows(*pairs: tuple) -> list[tuple]:
    """Build the expected link row for each ``(..., left_id, right_id, load_time, source)``."""
    return sorted(
        (
            *label,
            sha(sha(sha(right_id)) + sha(sha(left_id))),
            sha(right_id),
            sha(left_id),
            load_time,
            source,
        )
        for *label, left_id, right_id, load_time, source in pairs
    )


def test_tracking_sheet_staging_appends_only_new_row_versions(site, result):
    first_export = [
        make_export_record(day(1), library_id=lib_id)
        for lib_id in ("A", "A", "removed", " ", "")
    ]
    second_export = [
        make_export_record(day(2), library_id=" A\r\n", assay=assay)
        for assay in ("", "", "\tx")
    ]
    site.add(
        "tracking_sheet",
        *first_export,
        *second_export,
        make_export_record(day(3), library_id="A"),
    )
    site.add("tracking_sheet", make_export_record(day(3), sheet_name="2025"))
    assert result(
        staging.stage_tracking_sheet, "library_id", "assay", "load_datetime"
    ) == [
        ("", None, day(1)),
        ("A", None, day(1)),
        ("A", None, day(1)),
        ("A", "", day(2)),
        ("A", "\tx", day(2)),
        ("removed", None, day(1)),
    ]


def test_lims_sheet_staging_skips_backdated_and_undated_rows_after_initial_load(
    site, result
):
    sheet_rows = [
        ("2023", "2023-06-01", "007"),
        ("2023", "2023-02-30", "1234567890"),
        ("2024", "2023-06-01", "1"),
        ("2024", None, "2"),
        *[("2024", " 2023-06-02\n", "3x")] * 2,
    ]
    columns = ("sheet_name", "lims_timestamp", "run_number")
    site.add(
        "lims_sheet", *(dict(zip(columns, row)) for row in sheet_rows), {"notes": ""}
    )
    assert result(staging.stage_lims_sheet, "load_datetime", "run_number") == [
        (None, None),
        (datetime(2023, 6, 1, 11), 7),
        *[(datetime(2023, 6, 2, 11), None)] * 2,
    ]


def test_usage_report_staging_keeps_first_version_of_each_line_item(site, result):
    line_item = {"usage_id": "u", "billing_date": "2025-01-01"}
    site.add(
        "usage_report",
        *[
            make_export_record(
                day(1),
                **line_item,
                cost="-0." + "0" * 20 + "5",
                id_matches_reference="true",
            )
        ]
        * 2,
        make_export_record(day(2), **line_item, cost="9"),
        make_export_record(
            day(2), usage_id="u", cost="100000", id_matches_reference="True"
        ),
        make_export_record(day(2), usage_id=" "),
    )
    columns = (
        "load_datetime",
        "usage_hash",
        "billing_date",
        "cost",
        "id_matches_reference",
    )
    first_version = (
        day(1),
        sha(sha("u") + sha("2025-01-01")),
        date(2025, 1, 1),
        Decimal("-1e-20"),
        True,
    )
    assert result(staging.stage_usage_report, *columns) == [
        first_version,
        first_version,
        (day(2), sha(sha("u") + sha("")), None, None, None),
    ]


@pytest.fixture
def laboratory(site) -> None:
    """Add library A to both sheets and, in January, to the metadata feed with a renamed sample."""
    shared_fields = {
        "library_id": " A",
        "sample_id": "S1",
        "subject_id": "I1",
        "external_subject_id": "",
        "project_name": "P1",
        "project_owner": "O1",
    }
    site.add(
        "tracking_sheet", make_export_record(OLD, **shared_fields, experiment_id="E1")
    )
    site.add(
        "lims_sheet",
        {**shared_fields, "external_sample_id": "x1\n", "project_owner": "O2"},
    )
    site.add(
        "metadata_changes",
        record("library", "l", day(2), library_id="A", sample_ref="s", subject_ref="u"),
        record("library", "dangling", day(2), library_id="B", sample_ref="nowhere"),
        record("sample", "s", OLD, sample_id="S1", external_sample_id="x1"),
        record("sample", "s", day(9), sample_id="S2", external_sample_id="x2", op="D"),
        record("subject", "u", OLD, subject_id="X"),
        record("individual", "i", OLD, individual_id="I2"),
        record("project", "p", day(9), project_id="P2"),
        record("contact", "c", OLD, contact_id="O3"),
        record("library_project", "lp", OLD, library_ref="l", project_ref="p"),
        record("project_contact", "pc", day(2), project_ref="p", contact_ref="c"),
        record("subject_individual", "si", day(1), subject_ref="u", individual_ref="i"),
    )


EXPECTED_LAB_LINKS = {
    links.link_library_sample: [
        ("A", "S1", FIRST, "tracking_sheet"),
        ("A", "S2", SECOND, "metadata_changes"),
    ],
    links.link_library_project: [
        ("A", "P1", FIRST, "tracking_sheet"),
        ("A", "P2", FIRST, "metadata_changes"),
    ],
    links.link_project_ownership: [
        ("P1", "O1", FIRST, "tracking_sheet"),
        ("P1", "O2", FIRST, "lims_sheet"),
        ("P2", "O3", SECOND, "metadata_changes"),
    ],
    links.link_library_external_ids: [
        ("external_sample", "A", "x1", FIRST, "lims_sheet"),
        ("external_sample", "A", "x2", SECOND, "metadata_changes"),
        ("external_subject", "A", "X", SECOND, "metadata_changes"),
    ],
    links.link_library_sheet_partners: [
        ("experiment", "A", "E1", FIRST, "tracking_sheet"),
        ("internal_subject", "A", "I1", FIRST, "tracking_sheet"),
        ("owner", "A", "O1", FIRST, "tracking_sheet"),
        ("owner", "A", "O2", FIRST, "lims_sheet"),
    ],
    links.link_internal_to_external: [
        ("sample", "S1", "x1", FIRST, "lims_sheet"),
        ("sample", "S2", "x2", SECOND, "metadata_changes"),
        ("subject", "I2", "X", FIRST, "metadata_changes"),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_LAB_LINKS, ids=lambda job: job.__name__)
def test_link_keeps_first_load_time_and_its_highest_priority_source(
    laboratory, result, job
):
    assert result(job) == expected_link_rows(*EXPECTED_LAB_LINKS[job])


def test_runs_are_linked_by_their_verbatim_ids(site, result):
    site.add("lims_sheet", {"library_id": "A", "illumina_id": " F1"})
    library_runs = enumerate([("A\n", "F1"), ("A", " F1"), ("", "F2")])
    site.add(
        "legacy_library_runs",
        *(
            {"id": n, "library_id": lib_id, "instrument_run_id": run_id}
            for n, (lib_id, run_id) in library_runs
        ),
    )
    site.add("legacy_workflows", {"id": 1, "portal_run_id": "W1"})
    workflow_links = ({"id": n, "workflow_id": 1, "libraryrun_id": n} for n in (0, 9))
    site.add("legacy_workflow_links", *workflow_links)
    site.add(
        "sequencing_changes",
        record("sequence", "s", OLD, instrument_run_id="F2"),
        record(
            "association",
            "a",
            day(2),
            sequence_ref="s",
            library_id=" B",
            status="INACTIVE",
        ),
    )
    site.add("workflow_changes", *make_workflow_records("W1", day(2), "A", "B"))
    assert result(links.link_library_sequencing_run) == expected_link_rows(
        ("A", "F1", FIRST, "lims_sheet"),
        ("A", " F1", FIRST, "legacy_library_runs"),
        ("B", "F2", SECOND, "sequencing_changes"),
    )
    assert result(links.link_library_workflow_run) == expected_link_rows(
        ("A", "W1", FIRST, "legacy_workflow_links"),
        ("B", "W1", SECOND, "workflow_changes"),
    )


def test_link_is_withdrawn_when_all_its_records_are_deleted(site, result):
    changes = {
        ("gone", "A"): "ID",
        ("gone later", "A"): " IUD",
        ("deleted", "B"): "ID",
        ("entered again", "B"): "  I",
        ("restored", "C"): "IDI",
    }
    site.add("sequencing_changes", record("sequence", "s", OLD, instrument_run_id="F"))
    for (record_id, lib_id), ops in changes.items():
        refs = {"sequence_ref": "s", "library_id": lib_id}
        events = [(day(n), op) for n, op in enumerate(ops, start=1) if op != " "]
        history = (
            record("association", record_id, ts, op=op, **refs) for ts, op in events
        )
        site.add("sequencing_changes", *history)
    assert result(links.withdrawn_links) == [
        ("library_sequencing_run", "A", "F", day(1), day(4))
    ]


def test_completeness_counts_each_mart_independently(site, result):
    for lib_id in (L1, L2):
        site.add("lims_sheet", {"library_id": lib_id, "illumina_id": FLOWCELL_RUN})
    paths = (
        f"{L1}_R1.fastq.gz",
        f"{L1}_R2.fastq.ora",
        f"{L1}.bam",
        f"{L1}.bam.bai",
        f"{L2}.bam",
    )
    site.add("object_changes", *(object_change(path, OLD) for path in paths))
    site.add(
        "object_changes", object_change(paths[0], OLD, version_id="v2", size_bytes=1)
    )
    succeeded_state = record("state", "s", OLD, run_ref=RUN, status="Succeeded")
    site.add(
        "workflow_changes",
        record("definition", "d", OLD),
        *make_workflow_records(RUN, OLD, L1),
        succeeded_state,
    )
    assert result(laboratory_reports.library_completeness) == [
        (L1, 1, date(2025, 2, 13), 2, 1, 1, True),
        (L2, 1, date(2025, 2, 13), 0, 1, 0, False),
    ]


def test_coverage_and_lineage_include_unmatched_records(site, result):
    site.add(
        "tracking_sheet",
        make_export_record(OLD, library_id=L1),
        make_export_record(OLD, library_id=L3),
    )
    site.add("workflow_changes", *make_workflow_records(RUN, OLD, L1, f"{L2}_topup"))
    site.add("workflow_changes", *make_workflow_records("lone", OLD, "X"))
    paths = (
        f"out/{RUN}/{L1}.bam",
        f"out/{RUN}/report",
        f"out/{RUN}/report",
        f"in/{L1}_{L3}_{L3}",
    )
    site.add("object_changes", *(object_change(path, OLD) for path in paths))
    assert result(laboratory_reports.library_workflow_coverage) == [
        (None, L3, "library_only"),
        (RUN, L1, "linked"),
        ("lone", None, "run_only"),
    ]
    lineage = result(laboratory_reports.library_file_lineage)
    assert lineage == [(L1, 1, 1, 1), (L2, 0, 2, 0), (L3, 0, 0, 1)]


def test_source_conflicts_compare_latest_export_with_latest_cdc_record(site, result):
    site.add(
        "tracking_sheet",
        make_export_record(day(1), library_id="A", assay="stale"),
        *(
            make_export_record(day(2), library_id="A", assay=assay, quality="")
            for assay in ("new ", "New")
        ),
        make_export_record(day(2), library_id="B", assay="other"),
    )
    site.add(
        "metadata_changes",
        record("library", "a", day(2), library_id="A", assay="new", phenotype="tumor"),
        record("library", "a", day(1), library_id="A", assay="old"),
        record("library", "b", day(1), library_id="B", op="D"),
    )
    assert result(laboratory_reports.library_source_conflicts) == [
        ("A", "assay", "New", "new"),
        ("A", "phenotype", None, "tumor"),
    ]


def test_storage_and_cost_are_attributed_to_current_project(site, result):
    assignments = [(OLD, L1, "former"), (day(2), L1, "P"), (OLD, L2, "P")]
    site.add(
        "tracking_sheet",
        *(
            make_export_record(ts, library_id=lib_id, project_name=project)
            for ts, lib_id, project in assignments
        ),
    )
    sizes = {L1: 2**62, f"{L2}_{L3}": 2**62, f"{L2}.x": None, L3: 5, "loose": 7}
    for path, size in sizes.items():
        site.add("object_changes", object_change(path, OLD, size_bytes=size))
    site.add(
        "object_changes",
        object_change(f"{L1}.gone", OLD, size_bytes=1, event_type="Deleted"),
    )
    storage = result(object_reports.storage_by_project)
    assert storage == [(None, None, 2, 1, 12), ("P", None, 3, 2, 2**63)]

    site.add("workflow_changes", *make_workflow_records(RUN, OLD, L1, L2, L3))
    line_items = enumerate([(RUN, "12"), (RUN, "-3"), ("", "1"), (RUN, "free")])
    site.add(
        "usage_report",
        *(
            make_export_record(
                OLD,
                usage_id=str(n),
                billing_date="2025-01-31",
                portal_run_id=run_id,
                cost=cost,
            )
            for n, (run_id, cost) in line_items
        ),
    )
    assert result(laboratory_reports.usage_cost_by_project) == [
        (date(2025, 1, 1), None, None, pytest.approx(4), 1),
        (date(2025, 1, 1), "P", None, pytest.approx(6), 1),
    ]


@pytest.fixture
def lives(site) -> None:
    """Add object versions that are created, resized and deleted around the February 1 snapshot."""
    march = datetime(2025, 3, 1)
    site.add(
        "object_changes",
        object_change("grows", day(1), size_bytes=1),
        object_change("grows", day(1, hour=9), size_bytes=10),
        object_change("grows", march, size_bytes=20, event_time=OLD),
        object_change("goes", day(2), size_bytes=100),
        object_change("goes", march, size_bytes=100, event_type="Deleted"),
        object_change("stays", day(2)),
        object_change("stays", march, version_id="v2", size_bytes=1000),
        object_change("no version", day(3), version_id=None, size_bytes=5),
    )


def test_daily_balance_and_snapshot_use_commit_time(lives, result):
    assert result(object_reports.storage_daily_balance) == [
        ("main", date(2025, 1, 1), 1, 10),
        ("main", date(2025, 1, 2), 3, 110),
        ("main", date(2025, 3, 1), 3, 1020),
    ]
    assert result(
        object_reports.object_point_in_time, "object_key", "size_bytes", "fate"
    ) == [
        ("goes", 100, "gone"),
        ("grows", 10, "changed"),
        ("stays", None, "unchanged"),
    ]
    multi_version_objects = result(object_reports.rival_live_versions)
    assert multi_version_objects == [("main", "stays", 2, "v2", datetime(2025, 3, 1))]


def test_backfilled_periods_use_event_time(lives, result):
    columns = ("object_key", "size_bytes", *PERIOD_SCHEMA.names, "is_deleted")
    assert result(business.object_history_backfill, *columns)[:4] == [
        ("goes", 100, day(2), datetime(2025, 3, 1), 0, 0),
        ("goes", 100, datetime(2025, 3, 1), FOREVER, 1, 1),
        ("grows", 10, day(1, hour=9), FOREVER, 1, 0),
        ("grows", 20, OLD, day(1, hour=9), 0, 0),
    ]


def test_legacy_reconciliation_uses_latest_row_per_object(site, lives, result):
    legacy_objects = [
        ("stays", 1),
        ("stays", None),
        ("grows", 10),
        ("goes", 100),
        ("no version", 5),
    ]
    legacy_objects.append(("never reported", 1))
    site.add(
        "legacy_objects",
        *(
            {"id": legacy_id, "bucket": "main", "object_key": path, "size_bytes": size}
            for legacy_id, (path, size) in enumerate(legacy_objects)
        ),
        {"id": 9, "bucket": "not in the feed", "object_key": "stays"},
    )
    columns = ("legacy_id", "live_versions", "outcome")
    assert result(object_reports.legacy_object_reconciliation, *columns) == [
        (1, 2, "same"),
        (2, 1, "differs"),
        (3, 0, "gone"),
        (4, 0, "gone"),
        (5, 0, "unknown"),
    ]


def test_late_change_audit_measures_lag_from_start_of_partition_date(site, result):
    commit_times = (day(10, hour=1), day(10), day(3, hour=1), day(3))
    changes = [
        object_change("a", ts, partition_2="10", change_seq=n)
        for n, ts in enumerate(commit_times)
    ]
    site.add(
        "object_changes", *changes, changes[0], object_change("a", OLD, partition_1="1")
    )
    assert result(object_reports.late_change_audit) == [(date(2025, 1, 10), 4, 3, 2, 7)]


def test_early_reference_audit_counts_whole_days(site, result):
    states = [("r", day(2)), ("r", day(5)), ("nowhere", day(1)), (None, day(1))]
    site.add(
        "workflow_changes", *(record("run", "r", ts) for ts in (day(5, hour=9), day(8)))
    )
    site.add(
        "workflow_changes",
        *(record("state", "s", ts, run_ref=ref) for ref, ts in states),
    )
    audit = result(quality.early_reference_audit)
    assert audit == [("workflow_changes", "state", "run", 3, 1, 1, 3)]


def test_recurring_status_starts_new_period(site, result):
    events = [
        (1, "I", "A"),
        (2, "U", "A"),
        (3, "U", None),
        (3, "U", "A"),
        (4, "D", "A"),
    ]
    site.add(
        "sequencing_changes",
        *(
            record(
                "sequence",
                "s",
                day(day_num),
                instrument_run_id="F",
                op=op,
                status=status,
            )
            for day_num, op, status in events
        ),
    )
    assert result(laboratory_reports.sequencing_run_status_periods) == [
        ("F", 1, "A", 2, day(1), day(3), 0),
        ("F", 2, None, 1, day(3), day(3), 0),
        ("F", 3, "A", 1, day(3), day(4), 0),
        ("F", 4, "DELETED", 1, day(4), FOREVER, 1),
    ]


def test_transitions_use_latest_version_of_each_state(site, result):
    states = [
        ("a1", "I", "READY", 0),
        ("a2", "I", "QUEUED", 1),
        ("a2", "D", "QUEUED", 1),
        ("a3", "I", "RUNNING", 9),
        ("a3", "U", "Running", 3),
        ("b2", "I", "RUNNING", 1),
        ("b1", "I", "READY", 0),
    ]
    for record_id, op, status, hour in states:
        fields = {
            "run_ref": record_id[0],
            "op": op,
            "status": status,
            "state_timestamp": day(1, hour),
        }
        site.add("workflow_changes", record("state", record_id, OLD, **fields))
    transitions = result(laboratory_reports.workflow_state_transitions)
    assert transitions == [("READY", "RUNNING", 2, 2, 7200, 10_800)]


def test_workflow_sample_is_resolved_as_of_run_time(site, result):
    assignments = ((2, "S1"), (4, "S2"))
    site.add(
        "tracking_sheet",
        *(
            make_export_record(day(n), library_id=L1, sample_id=s)
            for n, s in assignments
        ),
    )
    for day_num in (1, 2, 4):
        site.add(
            "workflow_changes", *make_workflow_records(f"W{day_num}", day(day_num), L1)
        )
    assert result(laboratory_reports.workflow_sample_as_of) == [
        ("W1", L1, day(1), None, "S2", False),
        ("W2", L1, day(2), "S1", "S2", True),
        ("W4", L1, day(4), "S2", "S2", False),
    ]


def test_archive_coverage_requires_live_copy_with_matching_size(site, result):
    output_sizes = {"same": 1, "other": 1, "unknown": None, "deleted": 1, "": 1}
    for filename, size in output_sizes.items():
        path = f"byob-icav2/oak/analysis/qc/{RUN}/{filename}"
        site.add("object_changes", object_change(path, OLD, size_bytes=size))
    site.add(
        "object_changes",
        object_change(f"v1/{RUN}/same", OLD, size_bytes=1, bucket="archive"),
        object_change(f"v1/{RUN}/same", OLD, size_bytes=2, version_id="v2"),
        object_change(f"v1/{RUN}/other", OLD, size_bytes=2),
        object_change(f"v1/{RUN}/unknown", OLD),
        object_change(f"v1/{RUN}/deleted", OLD, size_bytes=1, event_type="Deleted"),
    )
    assert result(
        object_reports.archive_coverage, "size_bytes", "archive_copies", "outcome"
    ) == [
        (None, 1, "unconfirmed"),
        (1, 0, "missing"),
        (1, 1, "unconfirmed"),
        (1, 2, "archived"),
    ]


@pytest.fixture
def two_objects(site) -> str:
    """Add one object with a size change and a deleted second version, and one legacy-only object."""
    path = f"a/{RUN}/{L2}_{L1}.bam"
    site.add(
        "object_changes",
        object_change(path, OLD, size_bytes=5),
        object_change(path, day(2), size_bytes=7),
        object_change(
            path, day(3), size_bytes=9, version_id="v2", event_type="Deleted"
        ),
    )
    legacy_keys = enumerate([path, path, "old"])
    site.add(
        "legacy_objects",
        *({"id": n, "bucket": "main", "object_key": k} for n, k in legacy_keys),
    )
    return path


def test_catalog_counts_each_satellite_independently(two_objects, result):
    columns = (
        "library_ids history_rows last_changed version_count live_versions live_bytes"
    )
    assert result(
        marts.object_catalog, "object_key", *columns.split(), "legacy_rows"
    ) == [
        (two_objects, f"{L1},{L2}", 3, day(3), 2, 1, 7, 2),
        ("old", None, 0, None, 0, 0, 0, 1),
    ]


def test_compaction_and_restart_do_not_drop_or_duplicate_rows(two_objects, result):
    columns = ("first_key", "model", "row_count", "revised_rows")
    profile = result(operations.object_vault_compaction, *columns)
    assert [
        row[1:] for row in profile if row[0] == sha(f"s3://main/{two_objects}")
    ] == [
        ("hub_object", 1, 1),
        ("object_by_library", 2, 0),
        ("object_by_run", 1, 0),
        ("sat_object_current", 3, 1),
        ("sat_object_history", 3, 0),
        ("sat_object_legacy", 2, 0),
    ]
    assert result(operations.object_vault_resume) == [
        ("by_run", FIRST, 1),
        ("history", FIRST, 1),
        ("history", SECOND, 2),
        ("hub", FIRST, 1),
    ]


def test_lookback_loads_late_changes_only_within_30_day_window(site, result):
    late_partition = {"partition_0": "2025", "partition_1": "01", "partition_2": "05"}
    in_window = datetime(2024, 12, 3)
    out_of_window = datetime(2024, 12, 2)
    late_changes = (
        object_change(str(ts), ts, **late_partition)
        for ts in (in_window, out_of_window)
    )
    site.add("object_changes", object_change("on time", OLD), *late_changes)
    actual = result(operations.lookback_load, "cdc_timestamp", "load_datetime")
    assert actual == [(OLD, FIRST), (in_window, SECOND)]


def test_period_uses_highest_priority_source_and_first_seen_time(site, result):
    sheet_rows = ((L1, "S1"), (L2, "S2"))
    site.add(
        "tracking_sheet",
        *(
            make_export_record(OLD, library_id=lib_id, sample_id=sample_id)
            for lib_id, sample_id in sheet_rows
        ),
    )
    site.add(
        "metadata_changes",
        record("sample", "s", day(2), sample_id="S1"),
        record("library", "l", day(2), library_id=L1, sample_ref="s"),
    )
    site.add(
        "lims_sheet",
        {"library_id": L3, "sample_id": "S3", "lims_timestamp": "2024-01-05"},
        {"library_id": L3, "sample_id": "S4", "lims_timestamp": "no date"},
    )
    site.add("object_changes", object_change("a", day(3)))
    periods = result(
        business.period_lineage, "model", "record_source", "effective_from"
    )
    assert [(model, source, start.date()) for model, source, start in periods] == [
        ("object", "object_changes", date(2025, 1, 3)),
        ("sample", "lims_sheet", date(2024, 1, 5)),
        ("sample", "metadata_changes", OLD.date()),
        ("sample", "tracking_sheet", OLD.date()),
    ]


def test_marts_handle_out_of_order_events_and_bucket_added_to_feed(site, result):
    prefix = f"a/{RUN}/{L1}"
    last_load = datetime(2025, 3, 1)
    site.add(
        "object_changes",
        object_change(f"{prefix}/grown.bam", OLD, size_bytes=1),
        object_change(f"{prefix}/grown.bam", day(9), size_bytes=2),
        object_change(f"{prefix}/gone.bam", day(9), event_type="Deleted"),
        object_change(f"{prefix}/gone.bam", last_load, event_time=OLD, size_bytes=3),
        object_change(f"{prefix}/new.bam", last_load, bucket="joining", size_bytes=4),
    )
    for legacy_id, bucket in enumerate(["joining", "retired"]):
        location = {"bucket": bucket, "object_key": f"{prefix}/old.bam"}
        site.add("legacy_objects", {"id": legacy_id, "size_bytes": 5, **location})
    columns = ("mart", "bucket", "filename", "size_bytes", "key_count")
    assert result(operations.warehouse_marts_after_daily_runs, *columns) == [
        ("bam", "joining", "new.bam", 4, None),
        ("bam", "main", "grown.bam", 2, None),
        ("bam", "retired", "old.bam", 5, None),
        ("workflow_output", "retired", None, None, 1),
    ]
