"""Tests for how each type of data quality check counts violations."""

import logging
import re

import pytest

from seqledger.quality import checks, source_checks
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable
from tests.site import day, object_change, rows

CHILD_SPEC = TableSpec("child", Schema("name, owner int"))
PARENT_SPEC = TableSpec("parent", Schema("id int"))
ROWS_BY_TABLE = {
    CHILD_SPEC: [("a", 1), ("a", 2), ("a", 2), (None, None), (None, None), ("", 1)],
    PARENT_SPEC: [(1,), (1,), (None,)],
}
DECLARED_CHECKS = [
    *checks.not_null(CHILD_SPEC, "name"),
    checks.unique(CHILD_SPEC, "name"),
    checks.unique(CHILD_SPEC, "name", "owner"),
    checks.relationship(CHILD_SPEC, "owner", PARENT_SPEC, "id"),
    checks.relationship(PARENT_SPEC, "id", CHILD_SPEC, "owner"),
    checks.accepted_values(CHILD_SPEC, "name", ["a"]),
]


@pytest.fixture
def read(spark):
    return lambda table: table.schema.frame(spark, ROWS_BY_TABLE[table])


def test_violations_list_offending_values(read):
    violations = checks.violations(DECLARED_CHECKS, read).collect()
    assert {(name, tuple(value), count) for name, value, count in violations} == {
        ("not_null(name)", (None,), 2),
        ("unique(name)", ("a",), 3),
        ("unique(name, owner)", ("a", "2"), 2),
        ("unique(name, owner)", (None, None), 2),
        ("relationship(owner)", ("2",), 2),
        ("accepted_values(name)", ("",), 1),
    }


def test_run_checks_returns_one_result_per_check(spark, read):
    results_df = checks.run_checks(spark, DECLARED_CHECKS, read)
    assert rows(results_df, "check_name", "checked_rows", "failures", "passed") == [
        ("accepted_values(name)", 6, 1, False),
        ("not_null(name)", 6, 2, False),
        ("relationship(id)", 3, 0, True),
        ("relationship(owner)", 6, 2, False),
        ("unique(name)", 6, 1, False),
        ("unique(name, owner)", 6, 2, False),
    ]
    with pytest.raises(
        checks.ChecksFailedError, match=r"child: not_null\(name\) has 2 failures in 6"
    ):
        checks.raise_on_failures(results_df)
    checks.raise_on_failures(results_df.where("model = 'parent'"))


def test_passing_checks_skip_value_aggregation_and_joins(spark, capsys):
    dfs = {
        CHILD_SPEC: spark.range(50).selectExpr(
            "sha2(string(id), 256) AS name", "int(id % 5) AS owner"
        ),
        PARENT_SPEC: spark.range(9).selectExpr("int(id) AS id"),
    }
    results_df = checks.run_checks(spark, DECLARED_CHECKS[:4], dfs.get)
    results_df.explain()
    assert not re.search("sha2|Join", capsys.readouterr().out)
    assert rows(results_df, "checked_rows", "failures", "passed") == [(50, 0, True)] * 4


def test_fingerprint_and_marker_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(checks, "_CHILD_MARKS", 1)
    pairs = TableSpec("pairs", Schema("one int, other int"))
    # The fingerprint hash skips nulls, so the first two rows collide.
    rows_by_table = {**ROWS_BY_TABLE, pairs: [(1, None), (None, 1), (1, 2)]}
    declared_checks = [
        checks.unique(pairs, "one", "other"),
        *(
            checks.relationship(pairs, name, PARENT_SPEC, "id")
            for name in pairs.schema.names
        ),
    ]
    dfs = {
        table: table.schema.frame(spark, records)
        for table, records in rows_by_table.items()
    }
    assert rows(
        checks.run_checks(spark, declared_checks, dfs.get), "check_name", "failures"
    ) == [
        ("relationship(one)", 0),
        ("relationship(other)", 1),
        ("unique(one, other)", 0),
    ]


def test_not_null_checks_use_predicate_pushdown(spark, read, tmp_path, capsys):
    table = StoredTable(spark, str(tmp_path), CHILD_SPEC)
    table.append(read(CHILD_SPEC))
    df = checks.violations(
        checks.not_null(CHILD_SPEC, "name", "owner"), lambda spec: table.read()
    )
    df.explain()
    assert "Or(IsNull(name),IsNull(owner))" in capsys.readouterr().out
    assert rows(df, "row_count") == [(2,), (2,)]


def test_key_checks_on_bucketed_tables_avoid_shuffle(spark, tmp_path, capsys):
    hub = TableSpec("hub", Schema("id"), ("id",), bucket_by="id")
    child = TableSpec(
        "child", CHILD_SPEC.schema, CHILD_SPEC.schema.names, bucket_by="name"
    )
    tables = {spec: StoredTable(spark, str(tmp_path), spec) for spec in (hub, child)}
    for spec, records in (
        (hub, [("",), ("",), (None,)]),
        (child, ROWS_BY_TABLE[CHILD_SPEC]),
    ):
        tables[spec].append(spec.schema.frame(spark, records))
    declared_checks = [
        checks.unique(child, "name"),
        checks.unique(child, "name", "owner"),
        checks.relationship(child, "name", hub, "id"),
    ]
    df = checks.violations(declared_checks, lambda spec: tables[spec].read())
    df.explain()
    assert not re.search("Exchange (hash|range)", capsys.readouterr().out)
    assert {(name, tuple(value), count) for name, value, count in df.collect()} == {
        ("unique(name)", ("a",), 3),
        ("unique(name, owner)", ("a", "2"), 2),
        ("unique(name, owner)", (None, None), 2),
        ("relationship(name)", ("a",), 3),
    }


def test_source_audit_reports_passes_and_failures(site, caplog):
    site.add("object_changes", object_change("a", day(1), op="X"))
    with caplog.at_level(logging.INFO, "seqledger"):
        audit = source_checks.audit(site.warehouse.sources, source_checks.VALUE_CHECKS)
    assert audit.passed == {name: name != "op" for name in source_checks.VALUE_CHECKS}
    assert {"op fails for 1 values", "event_type passes"} <= set(caplog.messages)
