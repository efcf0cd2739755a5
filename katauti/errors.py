"""Exceptions raised for invalid job inputs or configuration."""


class AuditError(Exception):
    """Base class for the errors that this library raises explicitly."""


class MissingInputError(AuditError):
    """A required file, table or database is missing or unreachable."""


class SchemaError(AuditError):
    """An input is missing a column, has an incompatible column type, or cannot be decoded."""
