"""Exceptions raised by reelmood jobs."""


class ReelmoodError(Exception):
    """Base class for all errors explicitly raised by this package."""


class KeyViolationError(ReelmoodError):
    """Raised when rows written to a keyed table have a null or duplicate key."""


class InsufficientDataError(ReelmoodError):
    """Raised when there are too few examples to split or train on."""


class ModelUnavailableError(ReelmoodError):
    """Raised when a model name, stage or version does not resolve to a usable network."""


class TableNotFoundError(ReelmoodError):
    """Raised when reading a table that has not been written yet."""


class ConcurrentWriteError(ReelmoodError):
    """Raised when another job modifies a table during a write."""
