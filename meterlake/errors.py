"""Exceptions that abort a job before it modifies a table."""


class RejectedInputError(RuntimeError):
    """Raised in strict mode for responses or rows that would otherwise be quarantined."""


class UnreadableFilesError(RuntimeError):
    """Raised when a scan that must read every stored row encounters invalid Parquet files."""
