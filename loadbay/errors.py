"""Exceptions raised when a load is rejected or fails validation."""


class LoadError(Exception):
    """Base class for all errors raised by this package."""


class NonRetryableError(LoadError):
    """The request is invalid, so retrying will not help."""


class SetupError(NonRetryableError):
    """A setting is missing or an argument is invalid."""


class SchemaMismatchError(NonRetryableError):
    """The source schema is incompatible with the target schema."""


class TargetExistsError(NonRetryableError):
    """The target exists and the save mode is ``error``."""


class BadFilesError(NonRetryableError):
    """A strict (all-or-nothing) CSV load found at least one invalid file."""

    def __init__(self, n_files: int, n_bad_files: int):
        super().__init__(
            f"{n_bad_files} of {n_files} files are bad, so none was loaded"
        )
        self.n_files = n_files
        self.n_bad_files = n_bad_files


class CheckFailedError(LoadError):
    """The written data does not match the source."""


class TargetBusyError(LoadError):
    """The target is locked by another writer. A later retry may succeed."""


class StaleWriterError(NonRetryableError):
    """The writer was presumed dead and lost its lock, so the data it read may be stale."""
