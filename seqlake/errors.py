"""Integrity checks for job output."""


class IntegrityError(RuntimeError):
    """Raised when a job's output violates an invariant and should not be used."""


def ensure(condition: bool, message: str) -> None:
    """Raise `IntegrityError` with ``message`` if ``condition`` is false."""
    if not condition:
        raise IntegrityError(message)
