"""Intermediate tables, and values bound within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.sources.staging import stored

__all__ = ["let", "stored"]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]
