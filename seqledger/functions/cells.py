"""Clean and cast strings from manual entry or loosely typed feeds.

Conversions never raise: values that do not exactly match the expected format become null.
"""

from collections.abc import Iterable

from seqledger.functions.sql import regex_literal

# Accepted boolean strings in the file feed (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "1", "on")
FALSE_VALUES = ("false", "f", "no", "n", "0", "off")

# Patterns that a cell must fully match before it is cast.
INTEGER_PATTERN = "[0-9]{1,9}"
DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def clean(cell: str) -> str:
    """Remove all CR and LF characters and trim spaces. Tabs and nulls are preserved."""
    return f"trim(replace(replace({cell}, chr(13)), chr(10)))"


def clean_columns(*columns: str) -> list[str]:
    """Return select expressions that clean the columns and keep their names."""
    return [f"{clean(column)} AS {column}" for column in columns]


def filled(*cells: str) -> str:
    """Return a predicate that checks that all cells are non-null and non-empty."""
    return " AND ".join(f"{cell} <> ''" for cell in cells)


def any_non_empty(cells: Iterable[str]) -> str:
    """Return a predicate that checks that at least one cell is non-null and non-empty."""
    return "(" + " OR ".join(map(filled, cells)) + ")"


def matches_pattern(cell: str, pattern: str) -> str:
    """Return a predicate that checks that the entire cell matches the regex."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"{cell} RLIKE {regex_literal(anchored_pattern)}"


def strict_integer(cell: str) -> str:
    """Parse one to nine ASCII digits as an integer."""
    return _cast_if_matches(cell, INTEGER_PATTERN, "int")


def parse_decimal(cell: str, decimal_type: str) -> str:
    """Parse a plain decimal number, rounding half away from zero; null on overflow."""
    return _cast_if_matches(cell, DECIMAL_PATTERN, decimal_type)


def strict_date(cell: str) -> str:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return _cast_if_matches(cell, DATE_PATTERN, "date")


def strict_boolean(cell: str) -> str:
    """Parse exactly ``true`` or ``false`` as a boolean."""
    return f"CASE {cell} WHEN 'true' THEN true WHEN 'false' THEN false END"


def lenient_boolean(cell: str) -> str:
    """Parse any of ``TRUE_VALUES`` or ``FALSE_VALUES`` as a boolean, ignoring case."""
    is_true, is_false = (
        matches_pattern(cell, "(?i)" + "|".join(values))
        for values in (TRUE_VALUES, FALSE_VALUES)
    )
    return f"coalesce({strict_boolean(cell)}, CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END)"


def _cast_if_matches(cell: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN {matches_pattern(cell, pattern)} THEN try_cast({cell} AS {data_type}) END"
