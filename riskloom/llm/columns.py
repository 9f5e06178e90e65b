"""Helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it several times, inside functions of array elements too."""
    return F.transform(F.array(value), use)[0]
