"""Custom exceptions raised by the library."""


class DataCheckError(ValueError):
    """Raised when data fails a validation check required for a job to continue."""
