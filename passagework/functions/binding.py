"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass `value` to `body`, evaluating it once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def expand_struct(struct: Column) -> Column:
    """Expand `struct` into top-level columns that downstream filters can use without recomputing it."""
    return F.inline(F.array(struct))
