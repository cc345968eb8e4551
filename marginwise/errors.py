"""Exceptions for invalid or missing input that the user can correct."""

from __future__ import annotations

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job's input is invalid."""


class MissingInputError(InputError):
    """Raised when required tables, columns or files are missing; ``names`` is the sorted list."""

    def __init__(self, message: str, names: Iterable[str]) -> None:
        self.names = sorted(names)
        super().__init__(f"{message}: {', '.join(self.names)}")


class ExtractError(InputError):
    """Raised when a CSV extract cannot be loaded."""
