"""Number rules: exact decimal rounding, numbers stored as text, and range labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the inclusive range check; the first keeps its trailing space as the reports spell it.
IN_RANGE = "Number is in the range "
OUTSIDE_RANGE = "Number is outside the range"


def text_to_number(text: Column, scale: int = 15) -> Column:
    """Numeric text as an exact decimal; blank or malformed text gives NULL (never an error)."""
    return F.trim(text).try_cast(f"decimal(30,{scale})")


def text_to_double(text: Column) -> Column:
    """Numeric text as the nearest double; blank or malformed text, and what isn't finite, gives NULL."""
    number = F.trim(text).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Banker's rounding of an exact decimal (``bround``), so no binary fraction decides a tie."""
    return F.bround(value, digits)


def round_half_up(value: Column, digits: int = 0) -> Column:
    """Rounding half away from zero of an exact decimal (SQL ``ROUND`` on decimals)."""
    return F.round(value, digits)


def range_label(n: Column, low: float = 10, high: float = 50) -> Column:
    """``IN_RANGE`` when ``low <= n <= high``, else ``OUTSIDE_RANGE``; NULL stays NULL."""
    return F.when(n.isNull(), F.lit(None).cast("string")).when(
        n.between(low, high), F.lit(IN_RANGE)
    ).otherwise(F.lit(OUTSIDE_RANGE))
