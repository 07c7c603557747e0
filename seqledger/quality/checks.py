"""Not-null, uniqueness, referential integrity and accepted-value checks.

Regardless of the number of checks, each table is scanned once for all of its checks, and once more
if it is a parent table. Candidate values from all checks are counted in one aggregation before the
join to parent keys, so neither a failing check nor a skewed value slows down the rest.

Checks on bucketing keys are the exception. They scan only the columns they need and run within
each bucket, which avoids shuffling the keys of the largest tables.

When only summary results are needed, a cheaper prescreen confirms that most checks pass, and
violations are counted only for the rest.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqledger.errors import WarehouseError
from seqledger.functions.sql import literal, is_in, struct
from seqledger.operators.joins import union_all
from seqledger.operators.picking import aggregate
from seqledger.storage.schema import Schema

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIP = "relationship"
ACCEPTED = "accepted_values"
_ROW_COUNT = "row_count"
# Each key's bitmask has one bit for the parent and one per child. Extra children reuse child bits.
_PARENT_MARK, _CHILD_MARKS = 1, 62

CHECK_RESULTS_SCHEMA = Schema(
    "model, kind, check_name, checked_rows bigint, failures bigint, passed boolean"
)


class TableRef(Protocol):
    """A reference to a table, or a subset of one, that the caller can read."""

    name: str


TableReader = Callable[[TableRef], DataFrame]
# Probes per table. A probe pairs a SQL predicate with the struct to emit for each matching row.
ProbesByTable = Mapping[TableRef, Sequence[tuple[str, str]]]


class ChecksFailedError(WarehouseError):
    """Raised when at least one data quality check fails."""


@dataclass(frozen=True)
class Check:
    """A check on one or more columns, applied to rows matching the SQL predicate ``suspect``."""

    table: TableRef
    kind: str
    columns: tuple[str, ...]
    suspect: str
    parent: tuple[TableRef, str] | None = None
    title: str | None = None

    @property
    def name(self) -> str:
        return self.title or f"{self.kind}({', '.join(self.columns)})"

    def called(self, title: str) -> Check:
        return replace(self, title=title)


def not_null(table: TableRef, *columns: str) -> tuple[Check, ...]:
    """Build a not-null check for each column."""
    return tuple(Check(table, NOT_NULL, (name,), f"{name} IS NULL") for name in columns)


def unique(table: TableRef, *columns: str) -> Check:
    """Build a uniqueness check. Single columns ignore nulls; composite keys treat them as equal."""
    predicate = f"{columns[0]} IS NOT NULL" if len(columns) == 1 else "true"
    return Check(table, UNIQUE, columns, predicate)


def relationship(
    table: TableRef, column: str, parent: TableRef, key: str | None = None
) -> Check:
    """Build a check that non-null values exist in the parent's ``key`` (default: ``column``)."""
    return Check(
        table, RELATIONSHIP, (column,), f"{column} IS NOT NULL", (parent, key or column)
    )


def accepted_values(table: TableRef, column: str, values: Sequence[str]) -> Check:
    """Build a check that every non-null value exactly matches one of ``values``."""
    return Check(table, ACCEPTED, (column,), f"NOT {is_in(column, values)}")


def violations(checks: Sequence[Check], read: TableReader) -> DataFrame:
    """Return one row per check and violating ``value`` (a string array), with its ``row_count``."""
    name_sql = _value_for_check_sql(check.name for check in checks)
    violations_df = _find_violations(checks, range(len(checks)), read)
    return violations_df.selectExpr(f"{name_sql} AS check_name", "value", "row_count")


def run_checks(
    spark: SparkSession, checks: Sequence[Check], read: TableReader
) -> DataFrame:
    """Return one row per check. Failures count duplicated values for ``unique``, otherwise rows."""
    if not checks:
        return CHECK_RESULTS_SCHEMA.frame(spark)
    tables = dict.fromkeys(check.table for check in checks)
    passed_numbers = _prescreen_passing_checks(checks, read)
    checks = [*checks, *(Check(table, _ROW_COUNT, (), "true") for table in tables)]
    remaining_numbers = [
        number for number in range(len(checks)) if number not in passed_numbers
    ]
    kind_sql = _value_for_check_sql(check.kind for check in checks)
    failures_df = _find_violations(checks, remaining_numbers, read).selectExpr(
        "number", f"IF({kind_sql} = '{UNIQUE}', 1, row_count) AS failures"
    )
    zero_counts_df = spark.range(0, len(checks), numPartitions=1).selectExpr(
        "int(id)", "0L"
    )
    totals_df = aggregate(
        failures_df.union(zero_counts_df), ["number"], "sum(failures) AS failures"
    )
    labeled_df = totals_df.selectExpr(
        f"{_value_for_check_sql(check.table.name for check in checks)} AS model",
        f"{kind_sql} AS kind",
        f"{_value_for_check_sql(check.name for check in checks)} AS check_name",
        "failures",
    )
    row_count_sql = (
        f"max(IF(kind = '{_ROW_COUNT}', failures, 0)) OVER (PARTITION BY model)"
    )
    results_df = labeled_df.selectExpr(
        "*", f"{row_count_sql} AS checked_rows", "failures = 0 AS passed"
    )
    return results_df.where(f"kind <> '{_ROW_COUNT}'").selectExpr(
        *CHECK_RESULTS_SCHEMA.names
    )


def report_failures(results: DataFrame) -> list[str]:
    """Log and return one message per failed check."""
    messages = sorted(
        f"{row.model}: {row.check_name} has {row.failures} failures in {row.checked_rows} rows"
        for row in results.where("NOT passed").collect()
    )
    for message in messages:
        log.warning("%s", message)
    return messages


def raise_on_failures(results: DataFrame) -> None:
    """Raise ``ChecksFailedError`` listing all failed checks, if there are any."""
    if messages := report_failures(results):
        raise ChecksFailedError("; ".join(messages))


def _prescreen_passing_checks(checks: Sequence[Check], read: TableReader) -> set[int]:
    """Return the indices of checks guaranteed to pass, using one scan per table and no joins.

    Distinct hashes imply distinct values, so unique keys are shuffled as 8-byte hashes. A collision
    only makes that check fall back to a full count. Foreign keys are compared by their full value.
    """
    eligible_checks = {
        n: check for n, check in enumerate(checks) if not _is_bucket_aligned(check)
    }
    if not eligible_checks:
        return set()
    probes = defaultdict(list)
    group_by_parent = {}
    child_counts = Counter()
    check_masks = {}

    def add_probe(check: Check, group: int, mask: int) -> None:
        casts = ", ".join(f"CAST({name} AS string)" for name in check.columns)
        fields = (
            f"{group} AS number",
            f"{f'xxhash64({casts})' if check.kind == UNIQUE else '0L'} AS fingerprint",
            f"{casts if check.parent else 'string(NULL)'} AS key",
            f"{mask}L AS mark",
        )
        probes[check.table].append((check.suspect, struct(fields)))

    for number, check in eligible_checks.items():
        group = (
            group_by_parent.setdefault(check.parent, number) if check.parent else number
        )
        check_masks[number] = (group, 2 << (child_counts[group] % _CHILD_MARKS))
        add_probe(check, *check_masks[number])
        if check.parent and not child_counts[group]:
            add_probe(relationship(*check.parent, *check.parent), group, _PARENT_MARK)
        child_counts[group] += 1
    agg_exprs = ("count(*) AS row_count", "bit_or(mark) AS mark")
    counts_df = aggregate(
        _probed(probes, read), ["number", "fingerprint", "key"], *agg_exprs
    )
    candidates_df = counts_df.where(
        f"row_count > {_max_allowed_rows_sql(checks)} AND (mark & {_PARENT_MARK}) = 0"
    )
    failure_masks = dict(aggregate(candidates_df, ["number"], "bit_or(mark)").collect())
    return {
        number
        for number, (group, mask) in check_masks.items()
        if not failure_masks.get(group, 0) & mask
    }


def _find_violations(
    checks: Sequence[Check], numbers: Sequence[int], read: TableReader
) -> DataFrame:
    """Return violating values and row counts for the selected checks, keyed by check ``number``."""
    violation_dfs = []
    probes = defaultdict(list)
    parents = []
    for number in numbers:
        check = checks[number]
        fields = (
            f"{number} AS number",
            f"{_to_string_array_sql(check.columns)} AS value",
        )
        if _is_bucket_aligned(check):
            violation_dfs.append(
                _find_bucketed_violations(check, read).selectExpr(*fields, "row_count")
            )
        else:
            probes[check.table].append((check.suspect, struct(fields)))
            if check.parent and check.parent not in parents:
                parents.append(check.parent)
    if probes:
        violation_dfs.append(_find_probe_violations(probes, parents, checks, read))
    return union_all(violation_dfs)


def _is_bucket_aligned(check: Check) -> bool:
    """Return whether the rows a check compares are guaranteed to be in matching buckets."""

    def is_bucketed(table: TableRef, *columns: str) -> bool:
        return getattr(table, "bucket_by", None) in columns

    is_eligible = is_bucketed(*check.parent) if check.parent else check.kind == UNIQUE
    return is_eligible and is_bucketed(check.table, *check.columns)


def _find_bucketed_violations(check: Check, read: TableReader) -> DataFrame:
    candidates_df = read(check.table).where(check.suspect).select(*check.columns)
    if check.parent:
        parent, key = check.parent
        parent_keys_df = read(parent).select(key).toDF(*check.columns)
        candidates_df = candidates_df.join(
            parent_keys_df.hint("merge"), list(check.columns), "left_anti"
        )
    counts_df = aggregate(candidates_df, check.columns, "count(*) AS row_count")
    return counts_df if check.parent else counts_df.where("row_count > 1")


def _probed(probes: ProbesByTable, read: TableReader) -> DataFrame:
    """Evaluate each table's probes and return one row per probe and matching input row."""

    def scan_table(table: TableRef) -> DataFrame:
        probe_exprs = (
            f"IF({predicate}, {fields}, NULL)" for predicate, fields in probes[table]
        )
        # The predicate is pushed down, so the scan can use statistics to skip files with no nulls.
        candidates_df = read(table).where(
            " OR ".join(f"({predicate})" for predicate, _ in probes[table])
        )
        return candidates_df.selectExpr(f"array({', '.join(probe_exprs)}) AS probes")

    return (
        union_all(map(scan_table, probes))
        .selectExpr("inline(probes)")
        .where("number IS NOT NULL")
    )


def _find_probe_violations(
    probes: ProbesByTable,
    parents: Sequence[tuple[TableRef, str]],
    checks: Sequence[Check],
    read: TableReader,
) -> DataFrame:
    counts_df = aggregate(
        _probed(probes, read), ["number", "value"], "count(*) AS row_count"
    )
    candidates_df = counts_df.where(f"row_count > {_max_allowed_rows_sql(checks)}")
    if not parents:
        return candidates_df
    parent_keys_df = union_all(
        read(table).selectExpr(f"{index} AS parent", f"CAST({key} AS string) AS key")
        for index, (table, key) in enumerate(parents)
    )
    parent_indices = {parent: index for index, parent in enumerate(parents)}
    parent_index_sql = _value_for_check_sql(
        parent_indices.get(check.parent, -1) for check in checks
    )
    join_condition = F.expr(
        f"parent = {parent_index_sql} AND key = array_join(value, ' ')"
    )
    return candidates_df.join(parent_keys_df.distinct(), join_condition, "left_anti")


def _max_allowed_rows_sql(checks: Sequence[Check]) -> str:
    """Build SQL for the maximum number of candidate rows allowed to share a value."""
    return _value_for_check_sql(int(check.kind == UNIQUE) for check in checks)


def _value_for_check_sql(values: Iterable[object]) -> str:
    """Build SQL that indexes into ``values`` by each row's check ``number``."""
    return f"array({', '.join(map(literal, values))})[number]"


def _to_string_array_sql(columns: Sequence[str]) -> str:
    casts = ", ".join(f"CAST({name} AS string)" for name in columns)
    return f"CAST(array({casts}) AS array<string>)"
