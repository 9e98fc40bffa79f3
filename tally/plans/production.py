"""Manufacturing reports: work orders, their routing steps and their quantity adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.arrays import (
    duplicates_verdict,
    is_empty,
    keep_odd,
    last_element,
    sum_negative,
    sum_positive,
)

WORK_ORDER_COLUMNS = [
    "work_order_id", "product_id", "order_qty", "stocked_qty", "scrapped_qty",
    "start_date", "end_date", "due_date", "scrap_reason", "modified_at",
]


def routing_steps(work_order: DataFrame) -> DataFrame:
    """One row per routing entry, carrying the product of the work order that holds it."""
    return work_order.select("product_id", F.explode("routing").alias("_r")).select(
        "product_id", F.col("_r.actual_start_date").alias("actual_start_date")
    )


def work_orders_with_matching_routing(work_order: DataFrame) -> DataFrame:
    """Work orders for which some routing step (of any work order) has the same product and a
    start date equal to the order's start date; work-order ids are not compared."""
    steps = (
        routing_steps(work_order)
        .where(F.col("actual_start_date").isNotNull())
        .select("product_id", F.col("actual_start_date").alias("start_date"))
        .distinct()
    )
    return work_order.select(*WORK_ORDER_COLUMNS).join(steps, ["product_id", "start_date"], "left_semi").select(
        *WORK_ORDER_COLUMNS
    )


def adjustments_keep_odd(work_order: DataFrame) -> DataFrame:
    """Per work order, the odd quantity adjustments in their original order (0 is even)."""
    return work_order.select("work_order_id", keep_odd(F.col("qty_adjustments")).alias("odd_adjustments"))


def adjustments_last_element(work_order: DataFrame) -> DataFrame:
    """Per work order, the last quantity adjustment and whether the list is empty."""
    xs = F.col("qty_adjustments")
    return work_order.select("work_order_id", last_element(xs).alias("last_adjustment"), is_empty(xs).alias("is_empty"))


def adjustments_sum_negative(work_order: DataFrame) -> DataFrame:
    """Per work order, the sum of the negative quantity adjustments."""
    return work_order.select("work_order_id", sum_negative(F.col("qty_adjustments")).alias("negative_sum"))


def adjustments_sum_positive(work_order: DataFrame) -> DataFrame:
    """Per work order, the sum of the positive quantity adjustments (a sum, not a count)."""
    return work_order.select("work_order_id", sum_positive(F.col("qty_adjustments")).alias("positive_sum"))


def adjustments_have_duplicates(work_order: DataFrame) -> DataFrame:
    """Per work order, whether some quantity adjustment value repeats."""
    return work_order.select("work_order_id", duplicates_verdict(F.col("qty_adjustments")).alias("verdict"))
