"""Custom exceptions raised by jobs."""


class DataError(ValueError):
    """Raised when the input data or an upstream job's artifact cannot produce a correct result."""
