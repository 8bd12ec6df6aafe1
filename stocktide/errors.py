"""The exception raised for invalid job input."""


class InputError(ValueError):
    """An input is missing, lacks a required column or belongs to another run, or a setting is out of range."""
