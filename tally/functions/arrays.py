"""Expressions over array columns, evaluated per row with Spark's higher-order functions.

A NULL array gives NULL throughout; an empty array gives the neutral result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Verdicts of the repeated-value check, spelled as the reports print them.
CONTAINS_DUPLICATES = "Contains duplicates"
NO_DUPLICATES = "No duplicates"


def keep_odd(xs: Column) -> Column:
    """Elements not divisible by 2, in order (``-3`` is kept: Spark's ``%`` keeps the sign)."""
    return F.filter(xs, lambda x: x % 2 != 0)


def last_element(xs: Column) -> Column:
    """The final element, NULL for an empty or NULL array."""
    return F.try_element_at(xs, F.lit(-1))


def is_empty(xs: Column) -> Column:
    """True for ``[]``, false for a non-empty array, NULL for a NULL array."""
    return F.when(xs.isNotNull(), F.size(xs) == 0)


def _sum_where(xs: Column, keep) -> Column:
    return F.aggregate(F.filter(xs, keep), F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def sum_negative(xs: Column) -> Column:
    """Sum of the elements below 0 (0 when there are none)."""
    return _sum_where(xs, lambda x: x < 0)


def sum_positive(xs: Column) -> Column:
    """Sum of the elements above 0 (0 when there are none)."""
    return _sum_where(xs, lambda x: x > 0)


def duplicates_verdict(xs: Column) -> Column:
    """Whether some value occurs more than once in the array."""
    return F.when(xs.isNull(), F.lit(None).cast("string")).when(
        F.size(xs) != F.size(F.array_distinct(xs)), F.lit(CONTAINS_DUPLICATES)
    ).otherwise(F.lit(NO_DUPLICATES))
