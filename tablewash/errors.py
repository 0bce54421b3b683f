"""Exceptions that abort a job."""


class TablewashError(Exception):
    """Base class for errors raised by this library."""


class ConversionError(TablewashError):
    """A value cannot be cast to its column's type in strict mode."""


class MissingInputError(TablewashError):
    """An input path contains no files."""


class RejectedFileError(TablewashError):
    """An input file is hidden, empty or malformed, and skipping files is not allowed."""


class SchemaMismatchError(TablewashError):
    """The columns or types of the incoming rows do not match the target table's schema."""


class LoadError(TablewashError):
    """A target cannot be written, or does not contain the rows that were written to it."""


class TooManyColumnsError(TablewashError):
    """The data would produce a table with too many columns."""


class NotConvergedError(TablewashError):
    """An iterative job reached its iteration limit without converging."""
