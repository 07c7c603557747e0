"""Exceptions raised by warehouse operations."""


class WarehouseError(Exception):
    """Raised when a warehouse request cannot be fulfilled. The message gives the reason."""
