"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    A lambda that refers to an outer expression computes it anew for every
    element; one that refers to a variable does not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
