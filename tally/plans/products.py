"""Product reports: prices, catalogue structure, sales volume and coverage of the catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.relational import (
    above_global_mean,
    above_group_mean,
    exact,
    not_in,
    rows_at_group_max,
    rows_at_nth_distinct,
    top_k,
)
from tally.plans.common import in_year


def products_above_avg_price(product: DataFrame) -> DataFrame:
    """Products listed above the mean list price of the whole catalogue (zero prices included)."""
    return above_global_mean(product, "list_price").select("product_id", "name", "list_price")


def products_never_ordered(product: DataFrame, lines: DataFrame) -> DataFrame:
    """Products whose id is ``NOT IN`` the product ids of the order lines."""
    return not_in(product, "product_id", lines, "product_id").select("product_id", "name")


def top_reorder_point_per_subcategory(product: DataFrame) -> DataFrame:
    """Per subcategory, the products with the highest reorder point, ties kept; by subcategory."""
    best = rows_at_group_max(product, ["subcategory_id"], "reorder_point")
    return best.select(
        "product_id", F.col("name").alias("product_name"), "reorder_point", "subcategory_id"
    ).orderBy("subcategory_id")


def models_with_many_products(product: DataFrame, more_than: int = 5) -> DataFrame:
    """Models with more than ``more_than`` products; the NULL model takes no part."""
    return (
        product.where(F.col("model_id").isNotNull())
        .groupBy("model_id")
        .agg(F.max("model_name").alias("name"), F.count(F.lit(1)).alias("product_count"))
        .where(F.col("product_count") > more_than)
    )


def _category_counts(product: DataFrame) -> DataFrame:
    return (
        product.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.max("category_name").alias("name"), F.count(F.lit(1)).alias("product_count"))
    )


def top_categories_by_product_count(product: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories with most products, ties broken by the lower category id."""
    return top_k(_category_counts(product), k, [F.col("product_count").desc(), F.col("category_id")])


def categories_above_avg_product_count(product: DataFrame) -> DataFrame:
    """Categories holding more products than the mean over non-empty categories; largest first."""
    counts = _category_counts(product)
    return above_global_mean(counts, "product_count").orderBy(F.col("product_count").desc())


def products_above_category_avg_cost(product: DataFrame) -> DataFrame:
    """Products costing more than the mean standard cost of their category."""
    costed = product.where(F.col("category_id").isNotNull())
    return above_group_mean(costed, ["category_id"], "standard_cost", mean_name="average_cost").select(
        "product_id", "name", "standard_cost", "average_cost", "category_id"
    )


def second_priciest_per_subcategory(product: DataFrame, n: int = 2) -> DataFrame:
    """Products at the ``n``-th highest distinct list price of their subcategory."""
    return rows_at_nth_distinct(product, ["subcategory_id"], "list_price", n).select(
        "product_id", "name", "subcategory_id", "list_price"
    )


def expensive_products_unsold_last_year(
    product: DataFrame, orders: DataFrame, lines: DataFrame, as_of: dt.date | None = None
) -> DataFrame:
    """Products above the mean list price with no sale in the calendar year before ``as_of``."""
    year = as_of.year - 1 if as_of else F.year(F.current_date()) - 1
    sold = _lines_with_orders(lines, orders, "order_date").where(in_year(F.col("order_date"), year))
    pricey = above_global_mean(product, "list_price")
    return not_in(pricey, "product_id", sold, "product_id").select(
        "product_id", "name", "list_price"
    ).orderBy(F.col("list_price").desc())


def top_products_by_quantity(lines: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product ids with the largest quantity sold (ties: lower id), then their names."""
    totals = lines.groupBy("product_id").agg(F.sum("order_qty").cast("bigint").alias("total_sold"))
    best = top_k(totals, k, [F.col("total_sold").desc(), F.col("product_id")])
    return best.join(product.select("product_id", "name"), "product_id").select(
        "product_id", "name", "total_sold"
    )


def lines_above_product_avg_quantity(lines: DataFrame) -> DataFrame:
    """Order lines ordering more than the mean quantity of their product (copies included)."""
    return above_group_mean(lines, ["product_id"], "order_qty", mean_name="avg_order_qty").select(
        "order_id", "line_id", "product_id", "order_qty", "avg_order_qty"
    )


def products_by_review_count(review: DataFrame, product: DataFrame) -> DataFrame:
    """Every reviewed product with its number of reviews, most reviewed first."""
    counts = review.groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))
    return (
        counts.join(product.select("product_id", "name"), "product_id")
        .select("product_id", "name", "review_count")
        .orderBy(F.col("review_count").desc())
    )


# Order-header columns the product reports read next to each order line.
SOLD_LINE_COLUMNS = ["order_id", "product_id", "customer_id", "salesperson_id", "order_date"]


def sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines with the header columns the reports need; lines without a header drop out.

    Several reports join lines to headers; a batch computes this once and passes it as ``lines``.
    """
    return lines.select("order_id", "product_id").join(
        orders.select("order_id", "customer_id", "salesperson_id", "order_date"), "order_id"
    )


def _lines_with_orders(lines: DataFrame, orders: DataFrame, *order_cols: str) -> DataFrame:
    """Lines with the given header columns: joined here, or taken as they are from ``sold_lines``."""
    if all(c in lines.columns for c in order_cols):
        return lines.select("order_id", "product_id", *order_cols)
    return lines.select("order_id", "product_id").join(orders.select("order_id", *order_cols), "order_id")


def products_with_most_customers(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Products bought by the largest number of distinct customers, all ties.

    NULL product ids are dropped before the counts, so the counts feeding the maximum and the rows
    joined to ``product`` are the same plan and Spark computes the large join once, not twice.
    """
    pairs = (
        _lines_with_orders(lines, orders, "customer_id")
        .where(F.col("product_id").isNotNull())
        .select("product_id", "customer_id")
        .distinct()
    )
    counts = pairs.groupBy("product_id").agg(F.count("customer_id").alias("customer_count"))
    top = counts.select(F.max("customer_count")).scalar()
    return (
        counts.where(F.col("customer_count") == top)
        .join(product.select("product_id", "name"), "product_id")
        .select("product_id", "name", "customer_count")
    )


def products_ordered_every_month(
    lines: DataFrame, orders: DataFrame, product: DataFrame, year: int = 2012
) -> DataFrame:
    """Products sold in all twelve months of ``year``."""
    months = (
        _lines_with_orders(lines, orders, "order_date")
        .where(in_year(F.col("order_date"), year))
        .select("product_id", F.month("order_date").alias("m"))
        .distinct()
    )
    full = months.groupBy("product_id").agg(F.count("m").alias("_months")).where(F.col("_months") == 12)
    return product.select("product_id", "name").join(full.select("product_id"), "product_id", "left_semi")


def products_sold_every_year(lines: DataFrame, orders: DataFrame, product: DataFrame) -> DataFrame:
    """Products sold in at least as many distinct years as they were on sale; by product id.

    An open selling period ends at the latest order date of all orders.
    """
    years = (
        _lines_with_orders(lines, orders, "order_date")
        .select("product_id", F.year("order_date").alias("y"))
        .distinct()
        .groupBy("product_id")
        .agg(F.count("y").alias("number_of_years"))
    )
    last_order = orders.select(F.max("order_date")).scalar()
    available = (
        F.year(F.coalesce(F.col("sell_end_date"), last_order)) - F.year("sell_start_date") + 1
    ).cast("int")
    return (
        product.select("product_id", F.col("name").alias("product_name"), available.alias("available_for_years"))
        .join(years, "product_id")
        .where(F.col("number_of_years") >= F.col("available_for_years"))
        .select("product_id", "product_name", "number_of_years", "available_for_years")
        .orderBy("product_id")
    )


def products_ordered_in_bulk(lines: DataFrame, product: DataFrame, min_qty: int = 20) -> DataFrame:
    """Products with at least one order line of ``min_qty`` or more."""
    bulk = lines.where(F.col("order_qty") >= min_qty).select("product_id").distinct()
    return product.select("product_id", "name").join(bulk, "product_id", "left_semi")


def products_at_subcategory_min_price(product: DataFrame, subcategory_id: int = 12) -> DataFrame:
    """Products anywhere priced at the lowest list price of subcategory ``subcategory_id``."""
    lowest = product.where(F.col("subcategory_id") == subcategory_id).select(F.min("list_price")).scalar()
    return product.where(F.col("list_price") == lowest).select("product_id", "name", "list_price")


def products_sold_below_cost(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Sold products whose standard cost exceeds their unweighted mean unit price; by product id."""
    prices = lines.groupBy("product_id").agg(F.sum("unit_price").alias("_t"), F.count("unit_price").alias("_n"))
    return (
        product.select("product_id", "name", "standard_cost", "list_price")
        .join(prices, "product_id")
        .where(exact(F.col("standard_cost")) * F.col("_n") > F.col("_t"))
        .withColumn("avg_selling_price", F.col("_t").cast("double") / F.col("_n"))
        .select("product_id", "name", "standard_cost", "list_price", "avg_selling_price")
        .orderBy("product_id")
    )


def products_sold_under_threshold(lines: DataFrame, product: DataFrame, threshold: float = 100) -> DataFrame:
    """Products listed at or above ``threshold`` with a line whose price minus discount is below it.

    The discount is subtracted as a plain number, as the report has always done.
    """
    cheap = lines.where(F.col("unit_price") - F.col("unit_price_discount") < threshold).select("product_id").distinct()
    return (
        product.where(F.col("list_price") >= threshold)
        .select("product_id", "name", "list_price")
        .join(cheap, "product_id", "left_semi")
    )




def lines_sold_below_cost(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Order lines (each line id once) whose unit price is below the product's standard cost.

    ``shortfall`` is the cost minus the unit price, per unit.
    """
    unique = lines.dropDuplicates(["line_id"]).select("line_id", "order_id", "product_id", "unit_price")
    return (
        unique.join(product.select("product_id", "standard_cost"), "product_id")
        .where(F.col("unit_price") < F.col("standard_cost"))
        .select(
            "line_id",
            "order_id",
            "product_id",
            "unit_price",
            "standard_cost",
            (F.col("standard_cost") - F.col("unit_price")).cast("decimal(19,4)").alias("shortfall"),
        )
    )


def product_stock_by_location(product: DataFrame) -> DataFrame:
    """Stock per product and location; ``only_zero`` marks products whose known quantities are all 0."""
    known = F.filter("stock.quantity", lambda q: q.isNotNull())
    only_zero = (F.size(known) > 0) & F.forall(known, lambda q: q == 0)
    entries = product.select("product_id", "name", only_zero.alias("only_zero"), F.explode("stock").alias("entry"))
    return (
        entries.groupBy("product_id", "name", "only_zero", F.col("entry.location_id").alias("location_id"))
        .agg(F.sum("entry.quantity").alias("quantity"))
        .select("product_id", "name", "location_id", "quantity", "only_zero")
    )


def reorder_plan(product: DataFrame, vendor: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Products at or below their reorder point, what is on order, and the cheapest active vendor.

    Products without a stock list and those no longer sold on ``as_of`` (today, if not given) are left
    out.  Vendors are compared by price, then lead time, then id; unknown values come last.
    """
    quantities = F.transform("stock", lambda s: F.coalesce(s["quantity"], F.lit(0)).cast("bigint"))
    on_hand = F.aggregate(quantities, F.lit(0).cast("bigint"), lambda total, q: total + q)
    low = (
        product.where(F.size("stock") > 0)
        .where(F.col("sell_end_date").isNull() | (F.col("sell_end_date") >= (F.lit(as_of) if as_of else F.current_date())))
        .select("product_id", "name", "reorder_point", on_hand.alias("on_hand"))
        .where(F.col("on_hand") <= F.col("reorder_point"))
    )
    offers = vendor.select("vendor_id", F.col("name").alias("vendor_name"), "active", F.inline("supplies"))
    rank = F.struct(
        F.col("standard_price").isNull(), "standard_price", F.col("average_lead_time").isNull(), "average_lead_time",
        "vendor_id", "vendor_name",
    )
    supply = offers.groupBy("product_id").agg(
        F.sum("on_order_qty").alias("on_order"), F.min(F.when(F.col("active"), rank)).alias("best")
    )
    return low.join(supply, "product_id", "left").select(
        "product_id",
        "name",
        "reorder_point",
        "on_hand",
        F.coalesce("on_order", F.lit(0)).cast("bigint").alias("on_order"),
        *[F.col(f"best.{c}").alias(c) for c in ("vendor_id", "vendor_name", "standard_price", "average_lead_time")],
    )
