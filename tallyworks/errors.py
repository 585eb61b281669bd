"""Exceptions that abort a job. In every case, previously written data is left unchanged."""


class InvalidRequestError(Exception):
    """Base class for errors caused by an invalid request or invalid input."""


class UnexpectedFilesError(InvalidRequestError):
    """An output path contains files that are not a previous output of the same kind."""


class MalformedRecordError(InvalidRequestError):
    """A strict load encountered a line that does not match the schema."""


class HeaderMismatchError(InvalidRequestError):
    """Input files for the same table have different columns."""


class MergeKeyConflictError(InvalidRequestError):
    """The merge keys do not determine which row takes precedence."""


class OutOfOrderBatchError(InvalidRequestError):
    """A correction batch arrived after a higher-numbered batch was already merged."""


class VersionSupersededError(InvalidRequestError):
    """A version cannot be rolled back because later versions depend on it."""


class VersionNotFoundError(InvalidRequestError):
    """The requested table version does not exist."""


class InvalidNameError(InvalidRequestError):
    """The table or query name is invalid."""
