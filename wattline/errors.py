"""Exceptions that abort a job before it writes any output."""


class MissingInputError(FileNotFoundError):
    """A required input table or directory does not exist."""


class InvalidInputError(ValueError):
    """An argument, setting or table schema is invalid."""


class WorkspaceBusyError(RuntimeError):
    """Another job is writing to the same workspace. The rejected job can be retried."""
