"""Data validation errors. These are deterministic, so rerunning a job on the same input fails the same way."""


class DataCheckError(Exception):
    """Base class for data validation failures. ``status`` is the value recorded in the run log."""

    status = "failed"


class UnusableFeedError(DataCheckError):
    """A feed is missing or too small to be a complete download."""

    status = "download_failed"


class MalformedFeedError(DataCheckError):
    """A feed contains lines that cannot be parsed into the expected fields."""

    status = "read_failed"


class CleaningError(DataCheckError):
    """An airport id cannot be parsed, or no rows remain after cleaning."""

    status = "transform_failed"


class MergeError(DataCheckError):
    """A merge input is missing or empty, or no route matched both of its airports."""

    status = "merge_failed"


class ReportError(DataCheckError):
    """The report's source table is missing or empty."""

    status = "report_failed"


class VerificationError(Exception):
    """The stored data does not match what was written. This is not a data quality issue, so a retry may succeed."""
