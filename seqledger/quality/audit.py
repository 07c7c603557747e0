"""Load audits: counts of inserted rows, nulls and values outside the accepted list.

Metrics are observed during the write, so auditing needs no second scan. Audits only report
problems and never drop rows.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import replace

from seqledger.functions.sql import literal
from seqledger.operators.upserts import INSERT
from seqledger.quality.checks import ACCEPTED, Check, accepted_values
from seqledger.sources.feeds import OPERATIONS, RUN_STATUSES
from seqledger.sources.objects import EVENT_TYPES
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

LOAD_AUDIT = TableSpec(
    "load_audit",
    Schema(
        """model, run_time timestamp_ntz, column_name, inserted_rows bigint, null_rows bigint,
        unlisted_rows bigint"""
    ),
    key=("model", "run_time", "column_name"),
)

# Accepted values, keyed by "column" (any table) or "table.column". Model checks may define more.
ACCEPTED_VALUES = {
    "op": OPERATIONS,
    "event_type": EVENT_TYPES,
    "sat_workflow_run_state.status": RUN_STATUSES,
}

_IS_INSERTED = f"change_type = '{INSERT}'"


class LoadAudit:
    """Audit for a single table load. Write through ``table``, then ``record`` the metrics."""

    def __init__(self, table: StoredTable, checks: Sequence[Check]):
        spec = table.spec
        default_checks = [
            accepted_values(spec, name, values)
            for name in spec.schema.names
            if (
                values := ACCEPTED_VALUES.get(
                    f"{spec.name}.{name}", ACCEPTED_VALUES.get(name)
                )
            )
        ]
        model_checks = [check for check in checks if check.kind == ACCEPTED]
        self._is_unlisted = {
            check.columns[0]: check.suspect for check in default_checks + model_checks
        }
        predicates = {
            "inserted_rows": "true",
            **{f"null_{name}": f"{name} IS NULL" for name in spec.schema.names},
            **{
                f"unlisted_{name}": predicate
                for name, predicate in self._is_unlisted.items()
            },
        }
        metric_exprs = [
            f"count_if({_IS_INSERTED} AND {predicates[name]}) AS {name}"
            for name in predicates
        ]
        self.table = replace(table, measures=metric_exprs)
        self._is_repeat = table.was_loaded_at(table.run_time)

    def record(self, metrics: Counter, audit_table: StoredTable) -> None:
        """Write one audit row per column.

        A previous attempt may have failed after writing data but before recording its audit, so a
        rerun recomputes the metrics from the load's stored change sets instead of using ``metrics``.
        """
        table = self.table
        if self._is_repeat:
            changes_df = table.change_sets().where(
                f"run_time = {literal(table.run_time)}"
            )
            metrics = changes_df.selectExpr(*table.measures).first()
        audit_rows = [
            (
                *(table.spec.name, table.run_time, name),
                *(metrics["inserted_rows"], metrics[f"null_{name}"]),
                metrics[f"unlisted_{name}"] if name in self._is_unlisted else None,
            )
            for name in table.spec.schema.names
        ]
        write = audit_table.merge if self._is_repeat else audit_table.append
        write(
            audit_table.spec.schema.frame(audit_table.spark, audit_rows).coalesce(1),
            table.run_time,
        )
