"""Helpers for building SQL literals and expression fragments."""

from collections.abc import Iterable
from datetime import date, datetime

# Escape characters that would terminate a string literal or trigger ${variable} substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: object) -> str:
    """Format a string, number, boolean, date, naive datetime or None as a SQL literal."""
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "NULL" if value is None else str(value)


def alias_if_needed(value: str, name: str) -> str:
    """Return a select expression, omitting the alias if it matches the column name.

    The optimizer propagates constraints for every alias, so twenty redundant aliases alongside
    a hash over the same columns would generate a million constraints.
    """
    return name if value == name else f"{value} AS {name}"


def regex_literal(pattern: str) -> str:
    """Format a regex as a raw SQL string literal. The pattern must not contain quotes."""
    return f"r'{pattern}'"


def is_in(value: str, choices: Iterable[str | int]) -> str:
    """Return an ``IN`` predicate, or ``false`` if there are no choices."""
    in_list = ", ".join(map(literal, choices))
    return f"{value} IN ({in_list})" if in_list else "false"


def struct(fields: Iterable[str]) -> str:
    """Combine fields into a struct. Structs compare field by field; nulls are equal and sort first."""
    return f"struct({', '.join(fields)})"


def nulls_last_sort_keys(*values: str) -> tuple[str, ...]:
    """Return sort keys that order the values with nulls last."""
    return tuple(
        sort_key for value in values for sort_key in (f"{value} IS NULL", value)
    )


def descending_int_key(integer: str) -> str:
    """Return a descending integer sort key using bitwise NOT, since negation can overflow."""
    return f"~{integer}"


def to_flag(condition: str) -> str:
    """Cast a condition to the vault's flag format: 1, 0 or null."""
    return f"CAST({condition} AS smallint)"
