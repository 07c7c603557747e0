"""TIMESTAMP_NTZ arithmetic and expressions for end-dating validity periods."""

from datetime import datetime

from seqledger.functions.sql import to_flag, literal

# Sentinel end date for open validity periods.
END_OF_TIME = literal(datetime(9999, 12, 31))


def seconds_between(start: str, end: str) -> str:
    """Compute the exact seconds from start to end as a decimal with six places."""
    return f"CAST({end} - {start} AS decimal(20, 6))"


def descending_timestamp_key(timestamp: str) -> str:
    """Return a sort key that orders timestamps latest first."""
    return f"{END_OF_TIME} - {timestamp}"


def period_end_columns(is_last: str, next_start: str) -> list[str]:
    """Build ``effective_to`` and ``is_current`` for a period that ends when the next one starts."""
    return [
        f"IF({is_last}, {END_OF_TIME}, {next_start}) AS effective_to",
        f"{to_flag(is_last)} AS is_current",
    ]
