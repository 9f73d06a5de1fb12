"""Exceptions raised by warehouse jobs."""


class WarehouseError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(WarehouseError):
    """Raised when a required folder, table or column is missing."""


class RejectedDataError(WarehouseError):
    """Raised when a strict load encounters unparseable data. Staging and core tables are left unchanged."""
