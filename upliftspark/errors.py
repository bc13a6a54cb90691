"""Errors that tell an operator what to fix before rerunning a job."""


class InputError(ValueError):
    """An input is missing, lacks a required column, or is invalid for the requested operation."""


class ModelError(ValueError):
    """A model cannot be loaded or is incompatible with the table being scored."""
