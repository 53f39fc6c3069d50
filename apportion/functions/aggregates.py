"""Aggregate expressions with the two missing-value rules the models use.

Spark's ``sum`` skips nulls and returns null for an all-null group, which
matches neither rule the planning sheets rely on:

* ``sum0``: skip missing values; an all-missing (or empty) group gives 0.
* ``sum_strict``: one missing value makes the group's sum missing.

All of them are declarative aggregates, so Spark computes them with
partial (map-side) aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum0(c: str | Column) -> Column:
    """Sum skipping nulls; 0.0 when every value is null or the group is empty."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def sum_strict(c: str | Column) -> Column:
    """Sum that is null as soon as one value in the group is null."""
    col = _col(c)
    return F.when(F.count(col) == F.count(F.lit(1)), F.sum(col))


def total_strict(c: str | Column) -> Column:
    """Whole-table strict sum: 0.0 for no rows, null if any value is null."""
    col = _col(c)
    return (
        F.when(F.count(F.lit(1)) == 0, F.lit(0.0))
        .when(F.count(col) == F.count(F.lit(1)), F.sum(col))
    )


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))
