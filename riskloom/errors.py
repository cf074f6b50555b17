"""Exceptions raised for expected job failures."""

from collections.abc import Mapping


class RiskloomError(Exception):
    """Base class for job failures that the user can fix."""


class MissingInputError(RiskloomError):
    """A required input table, layer or model does not exist."""


class SchemaError(RiskloomError):
    """An input has a missing, duplicate or incorrectly typed column."""


class OutputConflictError(RiskloomError):
    """A write would overwrite data that is not a previous output of the job."""


class TooLargeError(RiskloomError):
    """An object that must fit in a single process, such as a model, exceeds its size limit."""


class QualityError(RiskloomError):
    """Data quality validation failed. ``failures`` maps each failed check to its violation count."""

    def __init__(self, subject: str, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{name} ({count})" for name, count in self.failures.items()
        )
        super().__init__(f"{subject} failed these checks: {details}")
