"""Relational patterns: membership, comparison with a mean, group extremes, ranks and top-k.

Design rules followed throughout:

* A one-value subquery stays a scalar subquery in the plan (``DataFrame.scalar()``), so nothing is
  collected to the driver and Catalyst evaluates it once.
* A per-group statistic is computed with a partial (map-side) aggregate and joined back, instead of
  a window over the whole group: a window sends every row of a group to one task, which fails when
  one group holds a large share of the table.  The join side is one row per group, joined by
  ``join_group_values`` so that adaptive execution can split the partition of a frequent key.
* Comparisons with a mean are exact: ``value * n > total`` on decimals, never a rounded average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact(value: Column) -> Column:
    """A number as a wide decimal, so products with a count cannot overflow or round."""
    return value.cast("decimal(38,4)")


def not_in(left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key is ``NOT IN`` the keys of ``right``, with SQL's three-valued logic.

    An empty ``right`` keeps every row (NULL keys too); a NULL among the ``right`` keys keeps none;
    otherwise rows with a non-NULL key matching no ``right`` key are kept.  The right side is reduced
    once to its distinct keys, NULL included; the anti join and the scalar subquery with the two NULL
    facts both read that result.  The join is null-safe so that no filter makes its copy differ.
    """
    keys = right.select(F.col(right_key).alias("_k")).distinct()
    facts = keys.select(
        F.struct(F.count(F.lit(1)).alias("keys"), F.count_if(F.col("_k").isNull()).alias("nulls"))
    ).scalar()
    kept = left.join(keys, left[left_key].eqNullSafe(keys["_k"]), "left_anti")
    return kept.where((facts["nulls"] == 0) & (F.col(left_key).isNotNull() | (facts["keys"] == 0)))


def join_group_values(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which holds one row per key; the key columns appear once.

    When ``groups`` is an aggregate on the join keys, an ordinary join reuses the aggregate's
    partitioning, and adaptive execution then cannot split the partition of a frequent key.  The
    null-safe comparison with renamed keys gives both sides a shuffle of their own, so it can.  NULL
    keys match each other.
    """
    renamed = groups
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_group_{k}")
    condition = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return rows.join(renamed, condition, how).drop(*[f"_group_{k}" for k in keys])


def global_sum_count(df: DataFrame, value: str | Column) -> tuple[Column, Column]:
    """Scalar-subquery columns for the total and the non-NULL count of ``value`` over ``df``."""
    stats = df.select(F.struct(F.sum(_col(value)).alias("t"), F.count(_col(value)).alias("n"))).scalar()
    return stats["t"], stats["n"]


def above_global_mean(df: DataFrame, value: str, strict_below: bool = False) -> DataFrame:
    """Rows whose ``value`` is strictly above (or below) the mean of ``value`` over ``df``.

    Exact: ``value * n > total``.  NULL values never qualify, as in SQL.
    """
    total, n = global_sum_count(df, value)
    lhs = exact(F.col(value)) * n
    return df.where(lhs < total if strict_below else lhs > total)


def group_sum_count(df: DataFrame, keys: Sequence[str], value: str, prefix: str = "_") -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{prefix}total"), F.count(value).alias(f"{prefix}n")
    )


def above_group_mean(df: DataFrame, keys: Sequence[str], value: str, mean_name: str | None = None) -> DataFrame:
    """Rows whose ``value`` is strictly above the mean of ``value`` within their group.

    The group totals are a partial aggregate joined back on the keys (NULL keys form no group).
    With ``mean_name`` the group mean is attached as a double, ``total / n``.
    """
    known = df.dropna(subset=[value, *keys])
    joined = join_group_values(known, group_sum_count(known, keys, value, "_g"), keys)
    out = joined.where(exact(F.col(value)) * F.col("_gn") > F.col("_gtotal"))
    if mean_name:
        out = out.withColumn(mean_name, F.col("_gtotal").cast("double") / F.col("_gn"))
    return out.drop("_gtotal", "_gn")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows equal to their group's maximum ``value``, ties kept; NULL keys and values drop out."""
    clean = df.where(F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    best = clean.groupBy(*keys).agg(F.max(value).alias("_best"))
    return join_group_values(clean, best, keys).where(F.col(value) == F.col("_best")).drop("_best")


def rows_at_nth_distinct(df: DataFrame, keys: Sequence[str], value: str, n: int) -> DataFrame:
    """Rows whose ``value`` has dense rank ``n`` (highest first) within their group.

    Ranks are taken over the distinct (group, value) pairs, which are first reduced by an aggregate;
    the rank filter becomes a window group limit that also runs before the shuffle, so each task
    sends at most ``n`` values per group.  The winning values are joined back to the rows.
    """
    clean = df.where(F.col(value).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    values = clean.select(*keys, value).distinct()
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    chosen = values.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") == n).drop("_rank")
    return clean.join(chosen, [*keys, value], "left_semi")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (add a unique key to ``order`` for a stable answer)."""
    return df.orderBy(*order).limit(k)


def keep_lowest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (unique across the table).

    The per-key minimum is a partial aggregate, so a key with many copies is reduced before the
    shuffle; the rows are then kept by a semi join on the unique ``order_col``, which spreads evenly
    whatever the key distribution.
    """
    first = df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)
    return df.join(first, order_col, "left_semi")


def delete_by_key(df: DataFrame, key: str, doomed: DataFrame, doomed_key: str | None = None) -> DataFrame:
    """``DELETE FROM df WHERE key IN (doomed)`` as a new DataFrame: an anti join on the key.

    Rows with a NULL key are kept, as ``IN`` never matches NULL.
    """
    keys = doomed.select(F.col(doomed_key or key).alias("_doomed")).where(F.col("_doomed").isNotNull()).distinct()
    return df.join(keys, df[key] == keys["_doomed"], "left_anti")


def update_from_join(
    df: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: dict[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """``UPDATE df JOIN source USING (on) SET col = expr WHERE cond`` as a new DataFrame.

    ``source`` must hold at most one row per key (reduce it first, e.g. with an aggregate), so every
    row of ``df`` is changed at most once and the row count never changes.  ``assignments`` and
    ``where`` may use the columns of both sides; unmatched rows keep their values.
    """
    marked = source.withColumn("_matched", F.lit(True))
    joined = join_group_values(df, marked.dropna(subset=list(on)), on, "left")
    cond = F.col("_matched").isNotNull()
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    for name, expr in assignments.items():
        joined = joined.withColumn(f"_new_{name}", F.when(cond, expr).otherwise(F.col(name)))
    return joined.select(*[F.col(f"_new_{c}").alias(c) if c in assignments else F.col(c) for c in df.columns])
