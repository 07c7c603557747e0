"""Tests for arrival-based loads and the join index that avoids rescanning old feed files."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seqledger import Deliveries, Load, WarehouseError, select
from seqledger.jobs.trial import build_preview_inputs
from seqledger.storage.table import StoredTable
from seqledger.vault import links
from seqledger.vault.references import WORKFLOW_INDEX
from tests.site import day, object_change, record, rows, write_source

STATE_TABLE = "sat_workflow_run_state"


@pytest.fixture
def deliver(spark, site, tmp_path):
    """Enable arrival-based loading and return a function that lands records as one delivery."""
    site.warehouse.deliveries = Deliveries(spark, str(tmp_path / "deliveries"))

    def land_records(*records: dict, feed: str = "workflow_changes") -> None:
        path = tmp_path / f"outgoing-{len(list(tmp_path.iterdir()))}.parquet"
        write_source(path, feed, site.numbered(records))
        site.warehouse.deliveries.land(feed, spark.read.parquet(str(path)))

    return land_records


def run(record_id: str, portal_run_id: str, committed_at: datetime = day(1)) -> dict:
    return record("run", record_id, committed_at, portal_run_id=portal_run_id)


def state(
    record_id: str, run_ref: str, committed_at: datetime = day(1), **columns
) -> dict:
    return record("state", record_id, committed_at, run_ref=run_ref, **columns)


def read_stored_states(site) -> list[tuple]:
    return site.stored(STATE_TABLE, "record_id", "portal_run_id", "load_datetime")


def waiting(site) -> list[tuple]:
    return rows(site.warehouse.table(WORKFLOW_INDEX.waiting).read(), "record_id")


def corrupt_data_files(directory: Path | str) -> None:
    """Overwrite the Parquet files with invalid bytes so that any read of them fails."""
    for path in Path(directory).rglob("*.parquet"):
        path.write_bytes(b"not to be read again")


def test_late_arriving_record_is_stored_exactly_once(site, deliver):
    late_record = state("ancient", "r", datetime(1999, 1, 1), change_seq=0)
    deliver(run("r", "R"), state("on time", "r"))
    site.load(STATE_TABLE, day(2))
    for day_number in (3, 3, 4):
        deliver(late_record, late_record)
        site.load(STATE_TABLE, day(day_number))
    assert read_stored_states(site) == [
        ("ancient", "R", day(3)),
        ("on time", "R", day(2)),
    ]


def test_load_does_not_read_old_deliveries_or_resolved_records(site, deliver):
    deliver(
        run("a", "A"), state("first", "a"), state("early", "b"), state("lost", "nobody")
    )
    site.load(STATE_TABLE, day(2))
    assert waiting(site) == [("early",), ("lost",)]
    old_delivery_dir = f"{site.warehouse.deliveries.folder}/workflow_changes/delivery=1"
    deliver(run("b", "B"), state("second", "a"), run("a", "A", day(2)))
    corrupt_data_files(old_delivery_dir)
    corrupt_data_files(site.warehouse.table(WORKFLOW_INDEX.table).folder)
    site.load(STATE_TABLE, day(3))
    assert waiting(site) == [("lost",)]
    assert read_stored_states(site) == [
        ("early", "B", day(3)),
        ("first", "A", day(2)),
        ("second", "A", day(3)),
    ]


def test_failure_before_writing_pending_records_loses_no_data(
    site, deliver, monkeypatch
):
    deliver(run("a", "A"), state("first", "a"))
    site.load(STATE_TABLE, day(2))
    deliver(state("early", "b"), state("second", "a"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace", lambda *_: 1 / 0)
        site.load(STATE_TABLE, day(3))
    deliver(run("b", "B"))
    site.load(STATE_TABLE, day(4))
    assert [name for name, _, _ in read_stored_states(site)] == [
        "early",
        "first",
        "second",
    ]


def test_restarted_load_defers_new_deliveries_to_next_load(site, deliver):
    deliver(object_change("a", day(2), size_bytes=2), feed="object_changes")
    site.load("hub_object", day(3))
    deliver(object_change("a", day(1), size_bytes=1), feed="object_changes")
    for day_number in (3, 4):
        site.load("hub_object sat_object_history", day(day_number))
    history = site.stored("sat_object_history", "size_bytes", "load_datetime")
    assert history == [(1, day(4)), (2, day(3))]
    with pytest.raises(WarehouseError, match="already been taken"):
        site.load("covered_buckets", day(2))


def test_incomplete_delivery_is_ignored_and_can_be_retried(site, deliver):
    deliveries = site.warehouse.deliveries
    change = state("s", "r", change_seq=0)
    deliver(change)
    Path(deliveries.folder, "workflow_changes/delivery=1/_SUCCESS").unlink()
    assert deliveries.last("workflow_changes") == 0
    deliver(change)
    assert rows(deliveries.read("workflow_changes"), "record_id", "delivery") == [
        ("s", 2)
    ]


def test_out_of_order_deliveries_match_full_rebuild(spark, site, deliver, odd_dir):
    feed = "metadata_changes"
    records = pq.read_table(f"{odd_dir}/{feed}.parquet").to_pylist()
    random.Random(0).shuffle(records)
    link_models = (links.LINK_PROJECT_OWNERSHIP, links.LINK_LIBRARY_SAMPLE)
    models = [
        *(link.fed_by(feed) for link in link_models),
        *select(["library_periods"]),
    ]
    for batch_index in range(3):
        deliver(*records[batch_index::3], feed=feed)
        site.warehouse.run(models, Load(day(1 + batch_index)))
    site.add(feed, *records)
    rebuilt = build_preview_inputs(spark, str(site.source_dir))
    for model in models:
        columns = model.table.schema.without("load_datetime", "first_load").names
        actual = rows(site.warehouse.read(model), *columns)
        assert actual == rows(rebuilt.read(model), *columns) != []
