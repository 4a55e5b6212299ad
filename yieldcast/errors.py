"""Exceptions raised for invalid job inputs."""


class SchemaError(ValueError):
    """A required column is missing or has an incompatible type."""


class DataError(ValueError):
    """A table's schema is valid, but its data does not support the requested operation."""
