"""Exceptions raised when a job's input is missing or invalid."""


class MissingInputError(LookupError):
    """A required table, snapshot or model does not exist."""


class ColumnMismatchError(ValueError):
    """A table is missing a required column, or has a column that is not in the target schema."""


class MalformedFileError(ValueError):
    """A file is truncated or is not in the expected format."""


class TrainingDataError(ValueError):
    """The training data is insufficient or unsuitable for the requested model."""
