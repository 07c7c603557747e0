"""Tests for the CLI, run against a small test warehouse."""

import pytest

from seqledger.cli import JOBS, main
from tests.site import day, object_change, rows


@pytest.fixture
def command(site, capsys):
    """Provide a CLI runner that expands path placeholders and returns the exit code and stdout."""
    placeholders = {
        "WAREHOUSE": f"--warehouse={site.warehouse.folder}",
        "SOURCES": f"--sources={site.source_dir}",
    }

    def run_cli(command_line: str, *extra_args: object) -> tuple[int, str]:
        args = [placeholders.get(arg, arg) for arg in command_line.split()]
        return main([*args, *map(str, extra_args)]), capsys.readouterr().out

    site.add("object_changes", object_change("oak/tumor.bam", day(1)))
    site.add(
        "legacy_objects",
        *({"id": n, "bucket": "old", "object_key": "x"} for n in (1, 2)),
    )
    return run_cli


def test_selected_models_are_loaded_tested_and_queried(command):
    selection = "hub_object sat_object_legacy"
    assert (
        command(f"run {selection} WAREHOUSE SOURCES --run-time 2025-01-02T10:00+10:00")[
            0
        ]
        == 0
    )
    assert command(f"test {selection} WAREHOUSE")[0] == 0
    command(f"run {selection} WAREHOUSE SOURCES --run-time 2025-01-03 --legacy-only")
    assert command(f"test {selection} WAREHOUSE")[0] == 1
    assert command(f"status {selection} mart_bam WAREHOUSE")[1].splitlines() == [
        "hub_object: 2025-01-02 00:00:00",
        "sat_object_legacy: no active load",
        "mart_bam: never loaded",
    ]
    command(f"run {selection} WAREHOUSE SOURCES --run-time 2025-01-04 --legacy-only")
    assert len(command("compact hub_object WAREHOUSE")[1].splitlines()) == 3
    assert (
        "legacy_objects"
        in command("sql WAREHOUSE", "SELECT record_source FROM hub_object")[1]
    )


@pytest.mark.parametrize(
    ("line", "reason"),
    [
        ("test WAREHOUSE", "has never been loaded"),
        ("search bam --index nowhere", "has never been loaded"),
        ("job mart_bam SOURCES --at 2025-01-02", "does not take --at"),
        (
            "run hub_libary WAREHOUSE SOURCES --run-time 2025-01-02",
            "no model or layer matches",
        ),
    ],
)
def test_invalid_command_fails_and_logs_reason(command, caplog, line, reason):
    assert command(line)[0] == 2
    assert reason in caplog.text


def test_paths_are_indexed_and_searched(command, tmp_path):
    command("run hub_object WAREHOUSE SOURCES --run-time 2025-01-02 --legacy")
    command("index WAREHOUSE --index", tmp_path / "index")
    assert "tumor.bam" not in command("search tumour --index", tmp_path / "index")[1]
    assert (
        "tumor.bam" in command("search tumour --loose --index", tmp_path / "index")[1]
    )


def test_object_feed_is_landed_and_loaded_from_daily_partitions(
    command, site, tmp_path
):
    landing_arg = f"--object-landing={tmp_path}/days"
    for _ in range(2):
        command("land SOURCES", landing_arg)
    command(
        "run sat_object_history WAREHOUSE --sources none --run-time 2025-01-02",
        landing_arg,
    )
    assert site.stored("sat_object_history", "version_id") == [("v1",)]


def test_arrival_based_loads_produce_audit_rows_and_change_sets(
    command, site, tmp_path
):
    deliveries = f"--deliveries={tmp_path}/deliveries"
    for date in ("2025-01-02", "2025-01-03"):
        command("deliver object_changes SOURCES", deliveries)
        command(
            f"run hub_object WAREHOUSE --sources none --audit --run-time {date}",
            deliveries,
        )
        site.add("object_changes", object_change("late.bam", day(1)))
    output = command("changes hub_object WAREHOUSE --since 2025-01-03")[1]
    assert "late.bam" in output and "tumor.bam" not in output
    assert "2025-01-03" in command("sql WAREHOUSE", "SELECT * FROM load_audit")[1]


def test_feed_is_streamed_and_target_table_is_compacted(command, site):
    landing_path = site.source_dir / "object_changes.parquet"
    command("follow stream_object_hub WAREHOUSE --landing", landing_path)
    assert "tumor.bam" in command("sql WAREHOUSE", "SELECT * FROM stream_object_hub")[1]
    site.add("object_changes", object_change("oak/tumor.bam", day(2)))
    command("follow stream_object_hub WAREHOUSE --landing", landing_path)
    assert len(command("compact stream_* WAREHOUSE")[1].splitlines()) == 2


def test_job_writes_result_to_output_path(spark, command, tmp_path):
    command("job covered_buckets SOURCES --output", tmp_path / "result")
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("main", True),
        ("old", False),
    ]


def test_job_supports_as_of_time_and_stored_warehouse(command, site):
    assert "tumor.bam" in command("job object_point_in_time SOURCES --at 2025-01-01")[1]
    assert (
        "tumor.bam"
        not in command("job object_point_in_time SOURCES --at 2024-12-31")[1]
    )
    for day_number, name in ((1, "stored"), (3, "newer")):
        pairs = (
            {"subject_id": f"{name}{n}", "external_subject_id": name} for n in (1, 2)
        )
        site.add(
            "tracking_sheet",
            *({"exported_at": day(day_number), **pair} for pair in pairs),
        )
    command(
        "run link_internal_to_external_subject WAREHOUSE SOURCES --run-time 2025-01-02"
    )
    clusters = command("job subject_identity_clusters SOURCES WAREHOUSE")[1]
    assert "stored1" in clusters and "newer1" not in clusters


def test_every_job_is_listed_with_description(command):
    descriptions = dict(line.split(": ", 1) for line in command("jobs")[1].splitlines())
    assert descriptions.keys() == JOBS.keys()
    assert all(descriptions.values())
