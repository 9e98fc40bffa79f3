"""The nested extracts as flat tables, for tools and queries that expect one row per list entry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Flat tables holding an extract's rows: the extract, and its lists, which get tables of their own.
OWNERS = {
    "product": ("product", ["stock"]),
    "vendor": ("purchasing_vendor", ["supplies"]),
    "territory": ("territory", []),
    "person": ("person", []),
    "employee": ("employee", ["department_history", "pay_history", "quota_history"]),
    "customer": ("customer_account", []),
    "product_review": ("product_review", []),
    "work_order": ("work_order", ["routing"]),
}
# Flat tables holding list entries: the extract, its id and the list.
ENTRIES = {
    "inventory": ("product", "product_id", "stock"),
    "product_vendor": ("purchasing_vendor", "vendor_id", "supplies"),
    "department_history": ("employee", "business_entity_id", "department_history"),
    "pay_history": ("employee", "business_entity_id", "pay_history"),
    "quota_history": ("employee", "business_entity_id", "quota_history"),
    "work_order_routing": ("work_order", "work_order_id", "routing"),
}


def list_entries(owner: DataFrame, key: str, column: str) -> DataFrame:
    """One row per entry of a list, with the owner's ``key``; NULL entries give none."""
    entry = F.explode(column).alias("_entry")
    return owner.select(key, entry).where(F.col("_entry").isNotNull()).select(key, "_entry.*")


def names_by_id(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per non-NULL ``key``; where an id is spelled in several ways, one row's values stay."""
    known = rows.where(F.col(key).isNotNull())
    return known.groupBy(key).agg(F.max(F.struct(*columns)).alias("_row")).select(key, "_row.*")


def flat_tables(extracts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All flat tables by name, from the extracts by name."""
    product = extracts["product"]
    flat = {name: extracts[source].drop(*lists) for name, (source, lists) in OWNERS.items()}
    flat |= {name: list_entries(extracts[source], key, column) for name, (source, key, column) in ENTRIES.items()}
    bill_to = [F.col(f"bill_to.{f}").alias(f"bill_to_{f}") for f in extracts["sales_order"].schema["bill_to"].dataType.names]
    return flat | {
        "order_header": extracts["sales_order"].select("*", *bill_to).drop("bill_to"),
        "order_detail": extracts["sales_order_line"].distinct(),
        "subcategory": names_by_id(product, "subcategory_id", "subcategory_name", "category_id"),
        "category": names_by_id(product, "category_id", "category_name"),
        "product_model": names_by_id(product, "model_id", "model_name"),
        "department": names_by_id(flat["department_history"], "department_id", "department_name", "group_name"),
    }
