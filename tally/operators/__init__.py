"""Reusable relational patterns shared by the jobs in ``tally.plans``."""

from tally.operators.deliveries import apply_changes, delivery_changes
from tally.operators.ordered import (
    approx_quantiles,
    beyond_whiskers,
    box_whiskers,
    exact_quantiles,
    range_blocks,
    row_numbers,
    running_totals,
)
from tally.operators.relational import (
    above_global_mean,
    above_group_mean,
    delete_by_key,
    keep_lowest_per_key,
    not_in,
    rows_at_group_max,
    rows_at_nth_distinct,
    top_k,
    update_from_join,
)

__all__ = [
    "above_global_mean",
    "above_group_mean",
    "apply_changes",
    "approx_quantiles",
    "beyond_whiskers",
    "box_whiskers",
    "delete_by_key",
    "delivery_changes",
    "exact_quantiles",
    "keep_lowest_per_key",
    "not_in",
    "range_blocks",
    "row_numbers",
    "rows_at_group_max",
    "rows_at_nth_distinct",
    "running_totals",
    "top_k",
    "update_from_join",
]
