"""Exceptions that abort a job."""


class DataError(Exception):
    """A non-retryable error caused by the data or its location."""


class SourceFileError(DataError):
    """A source file is missing, empty or lacks a column."""


class KeyCheckError(DataError):
    """A table is empty or has duplicate or null keys."""


class IncompleteInputError(DataError):
    """The upstream job that writes this input has not finished."""


class NamespaceConflictError(DataError):
    """A warehouse's namespace already contains another warehouse's tables."""
