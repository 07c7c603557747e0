"""Table schema definitions and schema drift validation."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seqledger.errors import WarehouseError
from seqledger.functions.sql import literal

_SEPARATOR_PATTERN = re.compile(r",(?![^()]*\))")
_COLUMN_PATTERN = re.compile(
    r"\s*([A-Za-z_]\w*)(?:\s+(\w+\s*(?:\(\s*\d+\s*,\s*\d+\s*\))?))?\s*"
)


class SchemaDriftError(WarehouseError):
    """Columns or types differ from the declared schema; ``column`` is the first mismatch."""

    def __init__(
        self,
        subject: str,
        column: str,
        expected_type: str | None,
        actual_type: str | None,
    ):
        super().__init__(
            f"{subject}: column {column} is {actual_type or 'missing'}, "
            f"but declared {expected_type or 'nowhere'}"
        )
        self.column = column


class Schema:
    """Column names and primitive types, written as ``"id bigint, name"``; string is the default."""

    def __init__(self, *declarations: str):
        self.types = dict(
            _parse_column(column)
            for declaration in declarations
            if declaration
            for column in _SEPARATOR_PATTERN.split(declaration)
        )

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def checksum(self) -> str:
        """A checksum of the column names and types, independent of column order."""
        return f"{zlib.crc32(repr(sorted(self.types.items())).encode()):08x}"

    def __add__(self, other: Schema) -> Schema:
        return Schema(self.ddl, other.ddl)

    def only(self, names: str) -> Schema:
        """Return a schema of the comma-separated columns in the given order, keeping their types."""
        return Schema(*(f"{name} {self.types[name]}" for name in Schema(names).names))

    def without(self, *names: str) -> Schema:
        return self.only(", ".join(name for name in self.types if name not in names))

    def require(self, df: DataFrame, subject: str) -> None:
        """Raise ``SchemaDriftError`` unless ``df`` matches this schema, ignoring column order."""
        actual_types: dict[str, str] = {}
        for name, data_type in df.dtypes:
            actual_types[name] = "repeated" if name in actual_types else data_type
        for name in (*self.types, *actual_types):
            if self.types.get(name) != actual_types.get(name):
                raise SchemaDriftError(
                    subject, name, self.types.get(name), actual_types.get(name)
                )

    def frame(
        self, spark: SparkSession, rows: Sequence[Sequence[object]] = ()
    ) -> DataFrame:
        """Create a DataFrame with this schema from a few literal rows; empty by default."""
        values = rows or [[None] * len(self.types)]
        casts = ", ".join(
            f"CAST(col{position} AS {data_type}) AS {name}"
            for position, (name, data_type) in enumerate(self.types.items(), start=1)
        )
        values_sql = ", ".join(f"({', '.join(map(literal, row))})" for row in values)
        return spark.sql(
            f"SELECT {casts} FROM VALUES {values_sql} WHERE {literal(bool(rows))}"
        )


def _parse_column(column: str) -> tuple[str, str]:
    match = _COLUMN_PATTERN.fullmatch(column)
    if match is None:
        raise WarehouseError(
            f"{column.strip()!r} is not a column name with a plain type"
        )
    name, data_type = match.groups("string")
    return name, "".join(data_type.lower().split())
