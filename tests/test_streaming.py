"""Streaming loaders produce the same table regardless of arrival order, restarts and replays."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from seqledger.cli import STREAM_CONSUMERS
from seqledger.jobs.links_sql import DELETED_PAIRS_SQL
from seqledger.sources.tables import Sources
from seqledger.storage.table import StoredTable
from seqledger.streaming.objects import ObjectHubFollower, ObjectStateFollower
from seqledger.streaming.runs import LibraryRunFollower, WorkflowStatusFollower
from seqledger.streaming.samples import SampleEffectivityFollower
from seqledger.streaming.withdrawals import WithdrawalFollower
from tests.comparing import assert_matches_sql
from tests.site import day, object_change, record, rows, write_source

SINGLE_FEED_FOLLOWERS = {
    name: cls for name, cls in STREAM_CONSUMERS.items() if cls is not WithdrawalFollower
}


@pytest.mark.parametrize(
    "follower_type", SINGLE_FEED_FOLLOWERS.values(), ids=SINGLE_FEED_FOLLOWERS
)
def test_out_of_order_stream_matches_single_batch_after_crash(
    spark, odd_dir, tmp_path, follower_type
):
    batch_loader = follower_type(spark, str(tmp_path / "at_once"))
    batch_loader.absorb(Sources(spark, odd_dir).read(follower_type.feed))

    records = pq.read_table(f"{odd_dir}/{follower_type.feed}.parquet").to_pylist()
    random.Random(0).shuffle(records)
    landing_dir = tmp_path / "landing"
    warehouse_dir = str(tmp_path / "streamed")
    for part in range(3):
        write_source(
            landing_dir / f"{part}.parquet", follower_type.feed, records[part::3]
        )
    aqe_per_batch = []

    class CrashingLoader(follower_type):
        """Loader that fails once after writing its second batch, before Spark commits it."""

        def absorb(self, batch_df):
            super().absorb(batch_df)
            aqe_per_batch.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )
            if len(aqe_per_batch) == 2:
                raise OSError("power cut")

    with pytest.raises(Exception, match="power cut"):
        CrashingLoader(spark, warehouse_dir).catch_up(
            str(landing_dir), files_per_batch=1
        )
    resumed_loader = CrashingLoader(spark, warehouse_dir)
    resumed_loader.catch_up(str(landing_dir), files_per_batch=1)
    assert aqe_per_batch == ["true"] * 4
    assert rows(resumed_loader.table.read()) == rows(batch_loader.table.read()) != []


def test_states_are_buffered_until_their_run_arrives(spark, site):
    loader = WorkflowStatusFollower(spark, site.warehouse.folder)
    landing_dir = str(site.source_dir / "workflow_changes.parquet")
    ready = record(
        "state", "s1", day(1), run_ref="r", status="READY", state_timestamp=day(1)
    )
    done = record(
        "state", "s2", day(2), run_ref="r", status="SUCCEEDED", state_timestamp=day(2)
    )
    site.add("workflow_changes", {**done, "change_seq": 0})
    loader.catch_up(landing_dir)
    assert rows(loader.table.read()) == []
    run = record("run", "r", day(3), portal_run_id="run")
    site.add("workflow_changes", run, ready, {**done, "change_seq": 0})
    loader.catch_up(landing_dir)
    assert rows(loader.table.read()) == [("run", 2, "SUCCEEDED", day(1), day(2))]


@pytest.fixture
def after_batches(spark, site):
    """Return a function that runs batches through a loader in order and reads its table."""

    def process_batches(loader_cls, *batches: list[dict]):
        loader = loader_cls(spark, site.warehouse.folder)
        for batch_id, records in enumerate(batches):
            numbered = [
                {"change_seq": 10 * batch_id + n, **row}
                for n, row in enumerate(records)
            ]
            path = site.source_dir / f"{loader.spec.name}-{batch_id}.parquet"
            write_source(path, loader.feed, numbered)
            loader.absorb(spark.read.parquet(str(path)))
        return loader.table.read()

    return process_batches


def test_late_change_extends_seen_range_without_overwriting_object_state(after_batches):
    batches = (
        [object_change("a", day(3), event_type="Deleted"), object_change("b", day(1))],
        [object_change("a", day(1)), object_change("b", day(2), size_bytes=2)],
    )
    hub_df = after_batches(ObjectHubFollower, *batches)
    assert rows(hub_df, "first_seen", "last_seen") == [
        (day(1), day(2)),
        (day(1), day(3)),
    ]
    state_df = after_batches(ObjectStateFollower, *batches)
    assert rows(state_df, "size_bytes", "is_live") == [(None, False), (2, True)]


def test_library_run_pair_is_appended_once_per_instrument_run_id(after_batches):
    association = record("association", "a", day(1), sequence_ref="s", library_id=" A")
    runs = [
        record("sequence", "s", day(1), instrument_run_id=run_id)
        for run_id in ("F1", "F2")
    ]
    pairs = after_batches(LibraryRunFollower, [association, runs[0]], runs)
    assert rows(pairs, "library_id", "sequencing_run_id") == [("A", "F1"), ("A", "F2")]


def test_late_library_change_reorders_effectivity_periods(after_batches):
    def make_library_change(sample_ref: str, day_num: int) -> dict:
        return record(
            "library", "l", day(day_num), library_id="A", sample_ref=sample_ref
        )

    samples = [record("sample", name, day(1), sample_id=name) for name in ("S1", "S2")]
    first = [*samples, make_library_change("S1", 2), make_library_change("S2", 3)]
    assert rows(
        after_batches(SampleEffectivityFollower, first, [make_library_change("S2", 1)])
    ) == [
        ("A", "S1", day(2), datetime(9999, 12, 31), 1),
        ("A", "S2", day(1), day(2), 0),
    ]


def test_withdrawn_pair_can_be_reinstated_and_withdrawn_again(spark, site):
    def ingest(*records: dict) -> list[tuple]:
        site.add("metadata_changes", *records)
        loader = WithdrawalFollower(spark, site.warehouse.folder)
        loader.catch_up(str(site.source_dir))
        return rows(loader.withdrawn(), "right_id", "first_asserted", "withdrawn_at")

    def make_link(link_id: str, day_num: int, op: str, **refs) -> dict:
        return record("library_project", link_id, day(day_num), op=op, **refs)

    refs = {"library_ref": "l", "project_ref": "p"}
    library = record("library", "l", day(1), library_id="L")
    project, renamed = (
        record("project", "p", day(1), project_id=name) for name in ("P", "Q")
    )
    assert ingest(make_link("first", 3, "D"), library) == []
    assert ingest(make_link("first", 2, "I", **refs), project) == [
        ("P", day(2), day(3))
    ]
    assert ingest(make_link("again", 4, "I", **refs)) == []
    assert ingest(
        make_link("again", 5, "D", **refs), make_link("first", 1, "U", **refs), renamed
    ) == [
        ("P", day(1), day(5)),
        ("Q", day(1), day(5)),
    ]


def test_support_counts_are_idempotent_after_partial_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    for feed in WithdrawalFollower.feeds:
        records = pq.read_table(f"{odd_dir}/{feed}.parquet").to_pylist()
        random.Random(0).shuffle(records)
        for part in range(3):
            path = tmp_path / f"{feed}.parquet" / f"{part}.parquet"
            write_source(path, feed, records[part::3] + records[:50])
    # Each batch writes pairs, links and IDs. The second fails after pairs, its retry after links.
    write = StoredTable._write
    outcomes = iter([*"...", "!", ".", "!", *"...", *"..!", *"..."])

    def flaky_write(*args):
        counts = write(*args)
        if next(outcomes) == "!":
            raise OSError("power cut")
        return counts

    monkeypatch.setattr(StoredTable, "_write", flaky_write)
    loader = WithdrawalFollower(spark, str(tmp_path / "warehouse"))
    for _ in range(3):
        with pytest.raises(Exception, match="power cut"):
            loader.catch_up(str(tmp_path), files_per_batch=1)
    loader.catch_up(str(tmp_path), files_per_batch=1)
    assert_matches_sql(loader.withdrawn(), odd_dir, DELETED_PAIRS_SQL)
    assert loader.table.read().where("support < 0").isEmpty()
