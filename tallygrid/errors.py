"""Errors that callers of the jobs are expected to handle."""


class SourceError(ValueError):
    """An input cannot be read, lacks a required column or contains an invalid number."""


class SchemaError(ValueError):
    """Column names, order or types do not match the table's declared schema."""


class PublishError(RuntimeError):
    """A build was not published. The table is unchanged."""


class TableBusyError(PublishError):
    """Publishing timed out while waiting for other writers."""


class ConcurrentUpdateError(PublishError):
    """The table changed between reading it and publishing an update derived from it."""


class BuildMismatchError(RuntimeError):
    """Two builds of the same report produced different results."""
