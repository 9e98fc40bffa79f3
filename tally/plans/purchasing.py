"""Purchasing reports over vendors and the products each vendor supplies.

A vendor row carries its supplies as a list; exploding it gives one (vendor, product) pair per
entry, the relational bridge table.  Counts that only need one vendor's list are computed per row
with array functions and need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.relational import rows_at_group_max


def vendor_supplies(vendor: DataFrame) -> DataFrame:
    """One row per supplies entry: ``vendor_id, vendor_name, product_id`` (repeats kept)."""
    return vendor.select(
        "vendor_id", F.col("name").alias("vendor_name"), F.explode("supplies").alias("_s")
    ).select("vendor_id", "vendor_name", F.col("_s.product_id").alias("product_id"))


def sold_out_products(product: DataFrame) -> DataFrame:
    """Products whose stock entries exist and whose quantities add up to 0 (SQL ``SUM`` rules)."""
    known = F.filter("stock", lambda s: s["quantity"].isNotNull())
    total = F.aggregate(known, F.lit(0).cast("bigint"), lambda acc, s: acc + s["quantity"])
    return product.where((F.size(known) > 0) & (total == 0)).select("product_id")


def vendors_of_sold_out_products(product: DataFrame, vendor: DataFrame) -> DataFrame:
    """One row per supplies entry naming a sold-out product (no de-duplication)."""
    return vendor_supplies(vendor).join(sold_out_products(product), "product_id").select(
        "vendor_id", "vendor_name", "product_id"
    )


def vendors_by_distinct_products(vendor: DataFrame) -> DataFrame:
    """Vendors with a non-empty supplies list and their number of distinct products, most first."""
    ids = F.filter(F.col("supplies.product_id"), lambda x: x.isNotNull())
    return (
        vendor.where(F.size("supplies") > 0)
        .select("vendor_id", "name", F.size(F.array_distinct(ids)).cast("bigint").alias("num_products"))
        .orderBy(F.col("num_products").desc())
    )


def priciest_product_per_vendor(vendor: DataFrame, product: DataFrame) -> DataFrame:
    """Per vendor, the supplied products at the highest non-zero list price, ties kept."""
    priced = product.where(F.col("list_price") != 0).select("product_id", "name", "list_price")
    pairs = vendor_supplies(vendor).join(priced, "product_id")
    best = rows_at_group_max(pairs, ["vendor_id"], "list_price")
    return best.select(
        "product_id", "name", "list_price", "vendor_id", F.lit(1).cast("int").alias("ranked_products")
    ).orderBy(F.col("list_price").desc())
