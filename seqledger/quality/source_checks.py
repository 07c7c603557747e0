"""Checks on raw sources that catch data quality issues the loaders would silently tolerate."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from seqledger.files import written
from seqledger.functions.sql import literal
from seqledger.operators.joins import union_all
from seqledger.quality.checks import (
    Check,
    accepted_values,
    not_null,
    relationship,
    unique,
    violations,
)
from seqledger.sources.feeds import OPERATIONS, RUN_STATUSES, filter_source_table
from seqledger.sources.objects import EVENT_TYPES
from seqledger.sources.spreadsheets import get_latest_export
from seqledger.sources.tables import Sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawSource:
    """A reference to a source table, one table within a feed, or a sheet's latest export."""

    source: str
    source_table: str | None = None
    newest_only: bool = False

    @property
    def name(self) -> str:
        return (
            f"{self.source}.{self.source_table}" if self.source_table else self.source
        )

    def read(self, sources: Sources) -> DataFrame:
        df = sources.read(self.source)
        if self.newest_only:
            return get_latest_export(df)
        return filter_source_table(df, self.source_table) if self.source_table else df


def _build_foreign_key_check(feed: str, child: str, parent: str) -> Check:
    return relationship(
        RawSource(feed, child), f"{parent}_ref", RawSource(feed, parent), "record_id"
    )


_RAW_OBJECT_CHANGES = RawSource("object_changes")
_RAW_WORKFLOW_RUNS = RawSource("workflow_changes", "run")
_BOOLEANS = ("true", "false")

KEY_CHECKS = (
    *not_null(_RAW_OBJECT_CHANGES, "bucket", "object_key", "version_id"),
    *not_null(RawSource("legacy_objects"), "object_key"),
    *not_null(RawSource("tracking_sheet"), "library_id"),
    *not_null(RawSource("metadata_changes", "library"), "library_id"),
    *not_null(RawSource("sequencing_changes", "sequence"), "instrument_run_id"),
    *not_null(_RAW_WORKFLOW_RUNS, "portal_run_id"),
)
UNIQUE_CHECKS = {
    "object_change": unique(_RAW_OBJECT_CHANGES, "change_seq"),
    "legacy_run": unique(RawSource("legacy_workflows"), "portal_run_id"),
    "legacy_object": unique(RawSource("legacy_objects"), "bucket", "object_key"),
    "sheet_library": unique(
        RawSource("tracking_sheet", newest_only=True), "library_id", "sheet_name"
    ),
}
RELATIONSHIP_CHECKS = {
    "library_sample": _build_foreign_key_check("metadata_changes", "library", "sample"),
    "sequence_state": _build_foreign_key_check(
        "sequencing_changes", "state", "sequence"
    ),
    "run_state": _build_foreign_key_check("workflow_changes", "state", "run"),
    "run_library": _build_foreign_key_check(
        "workflow_changes", "association", "library"
    ),
    "legacy_lane": relationship(
        RawSource("legacy_workflow_links"),
        "libraryrun_id",
        RawSource("legacy_library_runs"),
        "id",
    ),
    "alias_base": relationship(
        RawSource("run_aliases"),
        "base_portal_run_id",
        _RAW_WORKFLOW_RUNS,
        "portal_run_id",
    ),
}
VALUE_CHECKS = {
    "op": accepted_values(_RAW_OBJECT_CHANGES, "op", OPERATIONS),
    "event_type": accepted_values(_RAW_OBJECT_CHANGES, "event_type", EVENT_TYPES),
    "current_flag": accepted_values(_RAW_OBJECT_CHANGES, "is_current_state", _BOOLEANS),
    "run_status": accepted_values(
        RawSource("workflow_changes", "state"), "status", RUN_STATUSES
    ),
    "reference_flag": accepted_values(
        RawSource("usage_report"), "id_matches_reference", _BOOLEANS
    ),
}


class SourceAudit(NamedTuple):
    """The pass/fail status of each named check and the violating values of the failed ones."""

    passed: dict[str, bool]
    violations: DataFrame


def audit(sources: Sources, checks: dict[str, Check]) -> SourceAudit:
    """Run the named checks and log each result."""
    named_checks = [check.called(name) for name, check in checks.items()]
    violations_df = written(
        violations(named_checks, lambda table: table.read(sources)), "violations"
    )
    violation_counts = dict(violations_df.groupBy("check_name").count().collect())
    for name in checks:
        if name in violation_counts:
            log.warning("%s fails for %d values", name, violation_counts[name])
        else:
            log.info("%s passes", name)
    return SourceAudit(
        {name: name not in violation_counts for name in checks}, violations_df
    )


def count_blank_values(sources: Sources, checks: Sequence[Check]) -> DataFrame:
    """Count nulls and empty strings for each not-null check. Only nulls fail the check."""

    def build_counts_sql(check: Check) -> str:
        (column,) = check.columns
        return (
            f"struct({literal(f'{check.table.name}.{column}')} AS check_name,"
            f" count(*) AS checked_rows, count_if({check.suspect}) AS null_rows,"
            f" count_if({column} = '') AS empty_rows)"
        )

    def scan_table(table: RawSource) -> DataFrame:
        counts_sql = ", ".join(
            build_counts_sql(check) for check in checks if check.table == table
        )
        return table.read(sources).selectExpr(f"inline(array({counts_sql}))")

    tables = dict.fromkeys(check.table for check in checks)
    return union_all(map(scan_table, tables)).selectExpr("*", "null_rows = 0 AS passed")
