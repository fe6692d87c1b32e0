"""Exceptions that callers can handle."""

from __future__ import annotations

from collections.abc import Sequence


class TallyhouseError(Exception):
    """Base class for this package's exceptions."""


class ExportError(TallyhouseError):
    """A CSV export cannot be read."""


class LoadRejectedError(TallyhouseError):
    """An export failed schema validation, so nothing was loaded."""

    def __init__(self, violations: Sequence[str]) -> None:
        super().__init__("export refused: " + "; ".join(violations))
        self.violations = list(violations)


class WarehouseError(TallyhouseError):
    """A warehouse table is missing, already exists, or was modified by a concurrent writer."""


class ProductError(TallyhouseError):
    """A product name is unknown, or the product has no purchase history."""
