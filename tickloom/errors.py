"""Exceptions raised by jobs."""


class JobError(RuntimeError):
    """Base class for expected job failures that an operator can act on."""


class NoInputFilesError(JobError):
    """A run has no input files. Even failed calls are landed, so the path or run time is wrong."""


class RunOutOfOrderError(JobError):
    """A run was started on tables that a later run has already updated."""


class DataQualityError(JobError):
    """A fact table was not published because it failed its data quality checks."""


class NoIndicatorRowsError(JobError):
    """Alerts were requested for coins that have no rows in the fact table."""


class ConvergenceError(JobError):
    """An iterative algorithm did not converge to the required tolerance."""
