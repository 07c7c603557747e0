"""Skew-tolerant window functions over each key's ordered rows.

A regular window sends all rows for a key to one task. Here the rows are first range-partitioned into
ordered *segments* of roughly equal size, which spreads a skewed key across many segments regardless
of its timestamp distribution. The window then runs within each segment, and any state it needs from
the key's other segments comes from one summary row per segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.files import checkpointed
from seqledger.functions.sql import struct
from seqledger.operators.picking import aggregate

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Each window method adds a column; ``rows`` returns the result."""

    placed: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Build a timeline. ``key_columns`` must be non-null and ``order_by`` unique within a key.

        Range boundaries are sampled, so the result is checkpointed to ensure that all readers and
        retried tasks see the same partitioning.
        """
        partitioned_df = df.repartitionByRange(*key_columns, *order_by)
        segmented_df = checkpointed(
            partitioned_df.selectExpr("*", "spark_partition_id() AS segment")
        )
        return cls(segmented_df, tuple(key_columns), tuple(order_by))

    @property
    def rows(self) -> DataFrame:
        return self.placed.drop("segment")

    def following(self, expr: str, alias: str) -> Timeline:
        """Add the next row's ``expr``, or null on a key's last row. ``expr`` must be non-null."""
        return self._add(
            f"coalesce(lead({expr}) OVER ({self._inside}), beyond) AS {alias}",
            summary=f"min_by({expr}, {struct(self.order)})",
            beyond=f"lead(summary) OVER ({self._across})",
        )

    def last_before(self, expr: str, alias: str) -> Timeline:
        """Add the last non-null value of ``expr`` among the key's preceding rows."""
        segment_expr = (
            f"last({expr}, true) OVER ({self._inside} {_PRECEDING_ROWS_FRAME})"
        )
        return self._add(
            f"coalesce({segment_expr}, beyond) AS {alias}",
            summary=f"max_by({expr}, {struct(self.order)}) FILTER (WHERE {expr} IS NOT NULL)",
            beyond=f"last(summary, true) OVER ({self._across} {_PRECEDING_ROWS_FRAME})",
        )

    def latest(self, columns: Sequence[str], alias: str) -> Timeline:
        """Forward-fill the columns in a single pass and add them as a struct."""

        def build_struct(template: str) -> str:
            return struct(
                f"{template.format(column)} AS {column}" for column in columns
            )

        fill_expr = build_struct(
            f"coalesce(last({{0}}, true) OVER ({self._inside}), beyond.{{0}})"
        )
        summary_expr = build_struct(
            f"max_by({{0}}, {struct(self.order)}) FILTER (WHERE {{0}} IS NOT NULL)"
        )
        preceding_expr = build_struct(
            f"last(summary.{{0}}, true) OVER ({self._across} {_PRECEDING_ROWS_FRAME})"
        )
        return self._add(
            f"{fill_expr} AS {alias}",
            summary=summary_expr,
            beyond=f"IF(row_number() OVER ({self._across}) > 1, {preceding_expr}, NULL)",
        )

    def count_before(self, condition: str, alias: str) -> Timeline:
        """Add a running count of the key's preceding rows that meet the condition."""
        segment_expr = (
            f"count_if({condition}) OVER ({self._inside} {_PRECEDING_ROWS_FRAME})"
        )
        return self._add(
            f"{segment_expr} + coalesce(beyond, 0) AS {alias}",
            summary=f"count_if({condition})",
            beyond=f"sum(summary) OVER ({self._across} {_PRECEDING_ROWS_FRAME})",
        )

    @property
    def _inside(self) -> str:
        return f"PARTITION BY {', '.join(self.key)}, segment ORDER BY {', '.join(self.order)}"

    @property
    def _across(self) -> str:
        return f"PARTITION BY {', '.join(self.key)} ORDER BY segment"

    def _add(self, column_expr: str, summary: str, beyond: str) -> Timeline:
        """Add a column that can reference ``beyond``, a window over each segment's ``summary``."""
        segment_key = [*self.key, "segment"]
        boundary_values_df = (
            aggregate(self.placed, segment_key, f"{summary} AS summary")
            .selectExpr(*segment_key, f"{beyond} AS beyond")
            .where("beyond IS NOT NULL")
        )
        # Safe to broadcast: only one key can span each boundary, so there are fewer rows than segments.
        joined_df = self.placed.join(
            F.broadcast(boundary_values_df), segment_key, "left"
        )
        return replace(
            self, placed=joined_df.selectExpr("*", column_expr).drop("beyond")
        )
