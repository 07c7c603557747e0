"""Tests for mart snapshot diffs, using hand-written cases and a row-by-row reference."""

from collections import Counter, defaultdict

from seqledger.jobs import operations
from seqledger.reports.changes import MART_KEYS, changed_keys
from tests.site import rows

LISTING_SCHEMA = "name string, low int, high int, load_datetime int"


def test_detects_added_removed_and_changed_keys(spark):
    before = [("same", 1, None), ("gone", 1, 1), (None, 1, None), ("twice", 1, 1)]
    after = [("same", 1, None), ("new", 1, 1), (None, None, 1), *[("twice", 1, 1)] * 2]
    before += [("one", 1, 1), ("swapped", 1, 3), ("swapped", 2, 4)]
    after += [("one", 1, 2), ("swapped", 1, 4), ("swapped", 2, 3)]
    snapshots = (
        spark.createDataFrame([(*row, load_index) for row in records], LISTING_SCHEMA)
        for load_index, records in enumerate([before, after])
    )
    assert rows(changed_keys(*snapshots, ["name"])) == [
        (None, "changed", "low,high", 1, 1),
        ("gone", "removed", None, 1, 0),
        ("new", "added", None, 0, 1),
        ("one", "changed", "high", 1, 1),
        ("swapped", "changed", "", 2, 2),
        ("twice", "changed", "low,high", 1, 2),
    ]


def test_only_changed_keys_are_compared_column_by_column(spark, tmp_path):
    data = {
        "before": [("same", 1, 1, 0)],
        "after": [("same", 1, 1, 1), ("new", 1, 1, 1)],
    }
    for name, records in data.items():
        spark.createDataFrame(records, LISTING_SCHEMA).write.parquet(
            str(tmp_path / name)
        )
    diff_df = changed_keys(
        *(spark.read.parquet(str(tmp_path / name)) for name in data), ["name"]
    )
    assert rows(diff_df) == [("new", "added", None, 0, 1)]
    assert diff_df.inputFiles() == []


def test_mart_changes_job_returns_exactly_the_changed_keys(spark, odd_dir, monkeypatch):
    expected = []

    def changed_keys_spy(before_df, after_df, key_columns):
        old, new = row_counts = defaultdict(Counter), defaultdict(Counter)
        for counts_by_key, snapshot_df in zip(row_counts, (before_df, after_df)):
            for row in snapshot_df.drop("load_datetime").collect():
                counts_by_key[tuple(row[name] for name in key_columns)][row] += 1
        expected.append({key for key in {*old, *new} if old[key] != new[key]})
        return changed_keys(before_df, after_df, key_columns)

    monkeypatch.setattr(operations, "changed_keys", changed_keys_spy)
    actual = operations.mart_changes_between_loads(spark, odd_dir).collect()
    assert expected == [
        {
            tuple(row[name] for name in key_columns)
            for row in actual
            if f"mart_{row.mart}" == mart
        }
        for mart, key_columns in MART_KEYS.items()
    ]
    assert {row.change for row in actual} == {"added", "changed", "removed"}
