"""Exceptions for user-correctable problems, as opposed to bugs or cluster failures."""


class SalecastError(Exception):
    """Base class for all errors explicitly raised by this package."""


class SetupError(SalecastError, RuntimeError):
    """A required setting or directory is missing."""


class SchemaError(SalecastError, ValueError):
    """A required input column is missing or duplicated."""


class DateError(SalecastError, ValueError):
    """A date is malformed or outside the range that can be scored."""


class HistoryError(SalecastError, ValueError):
    """The trade history is too short for the requested operation."""


class ModelNotFoundError(SalecastError, LookupError):
    """The model directory contains no published model."""
