"""Incremental jobs over files that keep arriving (Structured Streaming)."""

from tally.streaming.territory_sales import start_territory_daily_sales, territory_daily_sales
from tally.streaming.totals import (
    compact_totals,
    current_totals,
    product_quantity_totals,
    salesperson_sales_totals,
    start_product_quantity_totals,
    start_salesperson_sales_totals,
)

__all__ = [
    "compact_totals",
    "current_totals",
    "product_quantity_totals",
    "salesperson_sales_totals",
    "start_product_quantity_totals",
    "start_salesperson_sales_totals",
    "start_territory_daily_sales",
    "territory_daily_sales",
]
