"""Exceptions raised for invalid job input."""


class StrayflowError(ValueError):
    """Base class for invalid-input errors. The message explains how to fix the input."""


class InputShapeError(StrayflowError):
    """The input columns do not match the connection table schema."""


class UnscorableRowsError(StrayflowError):
    """Raised in strict mode when a row cannot be encoded as a feature vector."""


class EmptySampleError(StrayflowError):
    """No scores are available to calibrate a threshold."""


class InvalidModelError(StrayflowError):
    """A saved detector is missing, incomplete or inconsistent."""


class TooManyRowsError(StrayflowError):
    """A table that must fit in memory, such as a vocabulary, exceeds its size limit."""
