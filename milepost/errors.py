"""Exceptions that abort a job before it publishes any output."""


class MilepostError(Exception):
    """Base class for errors raised by this library."""


class SourceError(MilepostError):
    """A source is missing, lacks a required column, or has no usable data."""


class TableError(MilepostError):
    """A published table cannot be read or modified as requested."""


class WorkspaceError(MilepostError):
    """The session is not configured with a directory shared by all executors."""
