"""Exceptions raised by tallyworks jobs."""


class TallyError(ValueError):
    """Base class for errors caused by invalid input or settings."""


class MissingColumnsError(TallyError):
    """A table is missing required columns."""


class NoDataError(TallyError):
    """The input has too few rows or elections to compute a result."""


class TooManyValuesError(TallyError):
    """A column expected to have low cardinality, such as party, has too many distinct values."""


class IntegrityError(TallyError):
    """A change would violate, or has violated, the warehouse's key constraints."""


class TrainingDataError(TallyError):
    """The data cannot be used to train a classifier or cannot be split as requested."""


class ConvergenceError(TallyError):
    """An iterative fit did not converge within its iteration limit."""
