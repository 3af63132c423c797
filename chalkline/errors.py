"""Exceptions raised explicitly by jobs, so callers can distinguish them from Spark failures."""


class ChalklineError(Exception):
    """Base class for all Chalkline exceptions."""


class SchemaError(ChalklineError):
    """Raised when an input is missing or does not have the expected columns."""


class DataQualityError(ChalklineError):
    """Raised when data fails a quality check that must pass before it is published."""


class OutputError(ChalklineError):
    """Raised when an output cannot be written."""
