"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """A required table or saved model was not found at the given path."""


class EmptyInputError(ValueError):
    """The input exists but contains no usable data."""


class MalformedInputError(ValueError):
    """A file cannot be parsed because its row boundaries are ambiguous."""


class SummaryTooLargeError(ValueError):
    """A summary that must fit in a single process, such as a model's categories, exceeds its size limit."""
