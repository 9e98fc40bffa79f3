"""Small helpers shared by the report modules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(date_col: Column, year: int | Column) -> Column:
    """``year(date_col) = year`` written as a half-open date range, which reaches the Parquet scan."""
    if isinstance(year, int):
        start, end = F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year + 1, 1, 1))
    else:
        start, end = F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year + 1, F.lit(1), F.lit(1))
    return (date_col >= start) & (date_col < end)


def names_of(person, id_col: str = "business_entity_id"):
    """The person columns a report joins to: the id and the stored first and last names."""
    return person.select(F.col("business_entity_id").alias(id_col), "first_name", "last_name")


def latest_entries(history: Column, day: Column, date_field: str, value_field: str) -> Column:
    """Of a dated list, the entries in force on ``day``: those of the latest date up to it.

    Entries lacking their date or value are left out.  Without an entry by then the list is empty.
    """
    past = F.filter(history, lambda e: (e[date_field] <= day) & e[value_field].isNotNull())
    latest = F.array_max(F.transform(past, lambda e: e[date_field]))
    return F.filter(past, lambda e: e[date_field] == latest)
