"""What changed between two deliveries of a table, so that kept tables take over only the changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows added, removed or changed between two deliveries, with their new values.

    Returns the key, ``change`` (``added``, ``removed`` or ``changed``), ``changed_columns`` in the
    table's order, and ``row``, the new delivery's row (NULL where it was removed).  Both deliveries hold
    the same columns and each key once, never NULL.  Values compare exactly, NULL equals NULL, and a
    struct counts as one column.  Equal rows give none.
    """
    columns = new.columns
    if set(old.columns) != set(columns):
        raise ValueError(f"the deliveries differ in their columns: {sorted(set(old.columns) ^ set(columns))}")

    def whole(delivery: DataFrame, name: str) -> DataFrame:
        return delivery.select(F.col(key).alias("_key"), F.struct(*columns).alias(name))

    before, after = F.col("_old"), F.col("_new")
    differing = F.filter(
        F.array(*[F.when(~before[c].eqNullSafe(after[c]), F.lit(c)) for c in columns]), lambda c: c.isNotNull()
    )
    change = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    return (
        whole(old, "_old")
        .join(whole(new, "_new"), "_key", "full")
        .where(~before.eqNullSafe(after))
        .select(
            F.col("_key").alias(key),
            change.alias("change"),
            F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
            after.alias("row"),
        )
    )


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with the changes taken over.  Doing so again changes nothing more."""
    untouched = table.join(changes.select(key), key, "left_anti").select(*table.columns)
    return untouched.unionByName(changes.where(F.col("change") != "removed").select("row.*"))
