"""Exceptions that abort a job."""


class ScreenforgeError(Exception):
    """Base class for all errors raised by this package."""


class MissingColumnsError(ScreenforgeError, KeyError):
    """Required columns are missing; ``missing`` maps each table to all of its missing columns."""

    def __init__(self, missing: dict[str, list[str]]):
        super().__init__(missing)
        self.missing = missing

    def __str__(self) -> str:
        return "; ".join(
            f"{table} lacks {', '.join(columns)}"
            for table, columns in self.missing.items()
        )


class NoExperimentsError(ScreenforgeError, ValueError):
    """No listed dataset has a usable experiment, so the benchmark cannot be built."""


class OutputExistsError(ScreenforgeError, FileExistsError):
    """The output already exists and ``overwrite`` is not set."""


class MalformedFileError(ScreenforgeError, ValueError):
    """A benchmark file does not have the expected layout."""


class TooLargeError(ScreenforgeError, ValueError):
    """A table expected to be small, such as the list of datasets, exceeds its size limit."""


class NotConvergedError(ScreenforgeError, ArithmeticError):
    """An iterative method did not converge within the maximum number of iterations."""
