"""Errors that callers are expected to handle."""


class InputError(ValueError):
    """Raised when a job's input or parameters are invalid for the requested operation."""


class NotFoundError(LookupError):
    """Raised when a stored table, or a job in it, does not exist."""


def error_message(error: BaseException) -> str:
    """Return the first line of an exception, omitting Spark's query plan and stack trace."""
    lines = str(error).strip().splitlines()
    return lines[0] if lines else type(error).__name__
