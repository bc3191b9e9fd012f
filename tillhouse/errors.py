"""Custom exceptions raised by the library."""


class VerificationError(RuntimeError):
    """A newly written table failed verification and was not published."""


class MalformedFileError(ValueError):
    """The landed file at ``path`` does not match the CSV format expected for its table."""

    def __init__(self, path: str, reason: str) -> None:
        super().__init__(f"{path} {reason}.")
        self.path = path


class LateDataError(RuntimeError):
    """Master data arrived out of order: a newer dimension version exists for the same key."""
