"""Locate source tables and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from seqledger import files
from seqledger.session import configure_session
from seqledger.sources import landing
from seqledger.sources.schemas import REQUIRED_SOURCES, SOURCE_SCHEMAS
from seqledger.sources.spreadsheets import read_sheet


class Sources:
    """Reads source tables from a folder, preferring ``NAME.parquet`` over ``NAME.csv``.

    ``given`` supplies tables from elsewhere, such as a metastore. ``object_landing`` is the path to
    the object feed's daily partitions (see ``landing``), which lets loads prune unneeded days.
    ``verify`` rejects a Parquet table that lacks a declared column, which would be read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        given: Mapping[str, DataFrame] | None = None,
        object_landing: str | None = None,
        verify: bool = False,
    ):
        self.spark = configure_session(spark)
        self.folder = folder
        self._given = dict(given or {})
        self._object_landing = object_landing
        self._verify = verify
        self._opened = dict(self._given)
        self._probed: dict[tuple[str, str], bool] = {}
        for name, df in self._given.items():
            SOURCE_SCHEMAS[name].require(df, name)

    def reopened(self) -> Sources:
        """Return a new instance that also picks up files added since the sources were first read."""
        return Sources(
            self.spark, self.folder, self._given, self._object_landing, self._verify
        )

    def has(self, name: str) -> bool:
        """Return whether a table is required or exists. A missing required table fails on read."""
        return name in REQUIRED_SOURCES or self.is_there(name)

    def is_there(self, name: str) -> bool:
        """Return whether a table, required or optional, currently exists."""
        if name in self._given:
            return True
        if name == "object_changes" and self._object_landing:
            return files.exists(self.spark, self._object_landing)
        return self._holds(f"{name}.parquet") or self._holds(f"{name}.csv")

    def read(self, name: str, changed_after: datetime | None = None) -> DataFrame:
        """Read a table. If ``changed_after`` is set, rows at or before that time may be pruned."""
        if name == "object_changes" and self._object_landing:
            return landing.filter_changes_after(self._table(name), changed_after)
        return self._table(name)

    def has_rows(
        self, name: str, condition: str, changed_after: datetime | None = None
    ) -> bool:
        """Return whether any row matches the condition. Cached per table and condition."""
        if (name, condition) not in self._probed:
            matching_df = self.read(name, changed_after).where(condition)
            self._probed[name, condition] = not matching_df.isEmpty()
        return self._probed[name, condition]

    def _table(self, name: str) -> DataFrame:
        """Return the table's memoized DataFrame, so all readers share the same file listing."""
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def _open(self, name: str) -> DataFrame:
        if name == "object_changes" and self._object_landing:
            return landing.read_landed(self.spark, self._object_landing)
        schema = SOURCE_SCHEMAS[name]
        if not self._holds(f"{name}.parquet") and self._holds(f"{name}.csv"):
            return read_sheet(self.spark, f"{self.folder}/{name}.csv", schema)
        path = f"{self.folder}/{name}.parquet"
        if self._verify:
            inferred_df = self.spark.read.parquet(path)
            schema.require(
                inferred_df.drop(*set(inferred_df.columns).difference(schema.names)),
                name,
            )
        return self.spark.read.schema(schema.ddl).parquet(path)

    def _holds(self, file_name: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{file_name}")
