"""Exceptions that abort a job before it publishes any output."""


class OrderMeshError(Exception):
    """Base class for errors raised by this library."""


class ConfigurationError(OrderMeshError):
    """A required Spark session setting is missing."""


class SchemaMismatchError(OrderMeshError):
    """Column names or types do not match the table's declared schema."""


class ConstraintError(OrderMeshError):
    """Rows violate a constraint and cannot be written."""


class AmbiguousNameError(OrderMeshError):
    """A name matches multiple stored rows and cannot be resolved to a single id."""


class ConcurrentWriteError(OrderMeshError):
    """Another writer committed a batch while this one was being written."""
