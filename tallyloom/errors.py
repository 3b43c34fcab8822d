"""Exceptions raised by jobs. Each message identifies what to fix."""

from __future__ import annotations

from collections.abc import Sequence


class TallyloomError(Exception):
    """Base class for all errors raised deliberately by the library."""


class MissingSourceError(TallyloomError, FileNotFoundError):
    """An input or stored table was not found at the expected location."""

    def __init__(self, name: str, location: str):
        super().__init__(f"{name} was not found at {location}")
        self.name = name
        self.location = location


class MissingColumnsError(TallyloomError):
    """A table is missing required columns."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(f"{source} lacks the required columns: {', '.join(columns)}")
        self.source = source
        self.columns = tuple(columns)


class DataCheckError(TallyloomError):
    """The data violates a constraint that downstream steps rely on."""


class SelectionError(TallyloomError):
    """A requested filter is not supported by the job's table."""


class ModelError(TallyloomError):
    """A model cannot be fitted to the given data."""
