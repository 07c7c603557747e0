"""Tests for the legacy portal's optional tables: their satellites and source precedence."""

from datetime import date

import pytest

from seqledger import select
from seqledger.quality.checks import raise_on_failures
from tests.site import day, sha

MODELS = "sat_*_portal* hub_library hub_sequencing_run link_library_sequencing_run"


@pytest.fixture
def portal(site):
    base_row = {
        "library_id": "B",
        "lims_timestamp": date(2022, 3, 4),
        "notes": "n" * 600,
    }
    site.add(
        "legacy_lab_metadata",
        {"library_id": " A\n", "assay": "wgs\r"},
        {"library_id": "A", "assay": "wgs", "quality": ""},
        {"library_id": "B", "assay": "wgs"},
        {"library_id": "", "assay": "lost"},
    )
    site.add(
        "legacy_lims_rows",
        {**base_row, "illumina_id": "run-1", "assay": "morning"},
        {**base_row, "illumina_id": "run-2", "assay": "evening"},
        {**base_row, "illumina_id": "run-2", "assay": "evening"},
        {"library_id": "C", "illumina_id": None},
    )
    site.add(
        "legacy_sequences",
        *[{"id": 1, "instrument_run_id": "run-1", "status": "succeeded"}] * 2,
        {"id": 2, "instrument_run_id": ""},
    )
    site.add(
        "legacy_sequence_events",
        *({"id": n, "instrument_run_id": "run-3"} for n in (1, 2)),
    )
    site.add("lims_sheet", {"library_id": "A"})
    return site


def test_legacy_load_deduplicates_rows(portal):
    for run_time in (day(1), day(2)):
        portal.load(MODELS, run_time, legacy=True)
    lab_rows = portal.stored("sat_library_portal_lab", "quality", "library_hk", "assay")
    assert lab_rows == [(None, sha("B"), "wgs"), ("", sha("A"), "wgs")]
    lims_rows = portal.stored("sat_library_portal_lims", "lims_timestamp", "assay")
    assert lims_rows == [(None, None), (date(2022, 3, 4), "evening")]
    assert portal.stored("sat_library_run_portal_lims", "notes") == [("n" * 512,)] * 2
    hash_inputs = ["1", "", "", "", "", "", "", "succeeded", "", ""]
    sequences = portal.stored("sat_sequencing_run_portal", "hash_diff", "load_datetime")
    assert sequences == [(sha("".join(map(sha, hash_inputs))), day(1))]
    assert portal.stored("sat_sequencing_run_portal_events", "id") == [(1,), (2,)]
    assert portal.stored("hub_library", "library_id", "record_source") == [
        ("A", "lims_sheet"),
        ("B", "legacy_lab_metadata"),
        ("C", "legacy_lims_rows"),
    ]
    assert portal.stored(
        "hub_sequencing_run", "sequencing_run_id", "record_source"
    ) == [
        ("run-1", "legacy_sequences"),
        ("run-2", "legacy_lims_rows"),
        ("run-3", "legacy_sequence_events"),
    ]
    raise_on_failures(portal.warehouse.test(select(MODELS.split())))


def test_daily_load_leaves_legacy_satellites_empty_with_declared_schema(portal):
    legacy_selector = "sat_*_portal* sat_*_lims sat_*_legacy"
    portal.load(legacy_selector, day(1))
    for model in select(legacy_selector.split()):
        stored_df = portal.warehouse.read(model)
        assert stored_df.isEmpty()
        assert dict(stored_df.dtypes) == model.table.schema.types
