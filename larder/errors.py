"""Validation errors raised before a job starts."""


class SchemaError(ValueError):
    """A table is missing a declared column, or the column's type would require a lossy cast."""


class DefinitionError(ValueError):
    """A view, service, feature or stage is unknown, ambiguous or used in an invalid context."""
