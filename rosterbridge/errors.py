"""Failures that an operator can act on, as opposed to bugs."""


class JobError(Exception):
    """A job cannot continue; the message explains what to fix."""


class UnknownTermError(JobError):
    """A registrar term code has no active term in the LMS."""


class SnapshotError(JobError):
    """A snapshot that a job needs is missing or cannot be read."""


class MissingTableError(JobError):
    """A required stored table does not exist."""


class ConcurrentRunError(JobError):
    """Another run published to the same location first."""
