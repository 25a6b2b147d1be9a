"""Exceptions that a caller can act on, as opposed to internal errors in Spark or this package."""

from collections.abc import Sequence


class TxnSieveError(ValueError):
    """Base class for errors caused by invalid input or settings."""


class NoDataError(TxnSieveError):
    """Raised when a folder has no data files, or a table has no rows or usable columns."""


class SettingError(TxnSieveError):
    """Raised when a setting is malformed or references something that does not exist."""


class SchemaMismatchError(TxnSieveError):
    """Raised when an upload cannot be merged into an existing table without data loss."""


class MissingRolesError(TxnSieveError):
    """Raised when a required role cannot be mapped to a column."""

    def __init__(self, missing: Sequence[str]):
        self.missing = tuple(missing)
        super().__init__(
            f"no column found for {', '.join(missing)}; name one with a role override"
        )
