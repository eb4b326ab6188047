"""Exceptions raised by Tallyhouse jobs."""


class TallyhouseError(Exception):
    """Base class for all Tallyhouse exceptions."""


class MissingFeedError(TallyhouseError, FileNotFoundError):
    """A feed's file or folder is missing from the raw folder."""


class DataQualityError(TallyhouseError):
    """The data failed a quality check required for publishing."""


class SchemaMismatchError(TallyhouseError):
    """Columns are ambiguous or don't match the target table's schema."""


class UnknownVersionError(TallyhouseError):
    """A table, or the requested version of it, was never published."""


class StageTimeoutError(TallyhouseError):
    """A stage attempt exceeded its timeout."""


class RunFailedError(TallyhouseError):
    """The run was aborted because a stage exhausted its retries."""
