"""Exceptions for errors the user can fix by correcting a job's inputs."""


class InputError(ValueError):
    """Raised when an argument, setting or input table is invalid."""


class MissingColumnsError(InputError):
    """Raised when an input is missing columns declared in its schema."""


class MissingTableError(InputError):
    """Raised when a required table is missing or only partially written."""


class StaleTableError(InputError):
    """Raised when a required table's inputs have changed since it was built."""
