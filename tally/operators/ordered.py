"""Order-dependent results computed without sending a whole group to one task.

``running_totals`` numbers rows (or accumulates weights) in order within groups.  A plain window
``PARTITION BY key ORDER BY x`` puts every row of a key into one task; when one key holds a third of
the table that task holds a third of the data.  Here the rows are range-partitioned on
``(keys, order)`` instead, which cuts a large group into several sorted partitions:

1. inside each range partition, a window over ``(partition, key)`` gives the local running total
   (each such block is at most one partition big);
2. the per-block totals (one row per partition and key, a small table) give, by a window over the
   key, the sum of all earlier blocks of the same key and the key's grand total;
3. the offsets are joined back on ``(partition, key)``.

Range bounds are sampled each time a range exchange is planned, so two branches over the same
``repartitionByRange`` can disagree on which partition holds a row.  The partitioned rows are
therefore checkpointed (reliably, to the shared checkpoint folder) and both branches read that one
copy; a lost executor re-reads the checkpoint instead of re-partitioning differently.

Exact quantiles build on it: values are first reduced to distinct ``(group, value, count)`` rows,
accumulated in order, and each requested rank is picked by a conditional aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values
from tally.sources.snapshots import shared_folder


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """``df`` range-partitioned on ``(keys, order)`` with its partition number in ``_pid``.

    Range bounds are sampled from the data, so a key holding a large share of the rows spans
    several partitions.  The result is checkpointed at once (written to the shared folder), so every
    later use reads the same partitions from the files.
    """
    n_parts = partitions or _partitions(df)
    shared_folder(df.sparkSession)  # the checkpoint below needs the shared folder
    return (
        df.repartitionByRange(n_parts, *[F.col(k) for k in keys], *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Attach ``_before``, ``_upto`` and ``_group_total`` to every row.

    ``_upto`` is the sum of ``weight`` (1 per row by default) over the rows of the same group up to
    and including this one in ``order``; ``_before`` excludes the row itself; ``_group_total`` is the
    group's whole sum.  ``order`` must be a total order within a group for ``_upto`` to be a row
    number.  NULL keys form a group of their own.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    ranged = range_blocks(df.withColumn("_w", w), keys, order_cols, partitions)
    local = ranged.withColumn(
        "_local",
        F.sum("_w").over(
            Window.partitionBy("_pid", *keys)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    by_key = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    blocks = (
        ranged.groupBy("_pid", *keys)
        .agg(F.sum("_w").alias("_block"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_block").over(by_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("long"),
            ),
        )
        .withColumn("_group_total", F.sum("_block").over(by_key))
        .drop("_block")
        .withColumnRenamed("_pid", "_bpid")
    )
    for k in keys:
        blocks = blocks.withColumnRenamed(k, f"_b_{k}")
    cond = [F.col("_pid") == F.col("_bpid")] + [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    joined = local.join(blocks, cond)
    return (
        joined.withColumn("_upto", F.col("_offset") + F.col("_local"))
        .withColumn("_before", F.col("_upto") - F.col("_w"))
        .drop("_pid", "_bpid", "_local", "_offset", "_w", *[f"_b_{k}" for k in keys])
    )


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "row_num") -> DataFrame:
    """``ROW_NUMBER() OVER (PARTITION BY keys ORDER BY order)`` without a per-group task."""
    numbered = running_totals(df, keys, order)
    return numbered.withColumn(name, F.col("_upto").cast("int")).drop("_before", "_upto", "_group_total")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group, plus ``n``.

    Quantile ``p`` is the value at 0-based position ``p * (n - 1)`` of the sorted non-NULL values,
    interpolated between the two neighbouring ranks (``numpy``'s default, ``pandas.quantile``);
    ``p = 0.5`` of an even count is the mean of the two middle values.  Groups without values give
    no row (without keys: one row of NULLs).  Memory per task is bounded by a range partition, not by
    a group or its distinct values.
    """
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = running_totals(counted, keys, [F.col(value)], weight="_cnt")
    n = F.col("_group_total")
    aggs = [F.max("_group_total").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (n - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            covers = (F.col("_before") <= rank) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(covers, F.col(value))).alias(f"_{side}{i}"))
    stats = ranked.groupBy(*keys).agg(*aggs)
    out = [*[F.col(k) for k in keys], F.col("n")]
    for i, (p, name) in enumerate(zip(probs, names)):
        lo, hi = F.col(f"_lo{i}").cast("double"), F.col(f"_hi{i}").cast("double")
        if p == 0.5:
            q = (lo + hi) / 2
        else:
            pos = F.lit(float(p)) * (F.col("n") - 1)
            q = lo + (hi - lo) * (pos - F.floor(pos))
        out.append(q.alias(name))
    return stats.select(*out)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with one mergeable sketch per group and task.

    Each result is a value of the group whose rank is within ``n / accuracy`` of the exact rank.
    """
    clean = df.where(F.col(value).isNotNull())
    stats = clean.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(F.col(value), F.array(*[F.lit(float(p)) for p in probs]), accuracy).alias("_q"),
    )
    return stats.select(*keys, "n", *[F.col("_q")[i].cast("double").alias(nm) for i, nm in enumerate(names)])


def box_whiskers(df: DataFrame, keys: Sequence[str], value: str, quartiles: DataFrame) -> DataFrame:
    """Add box-plot whiskers to per-group quartiles (columns ``q1``, ``q3``).

    ``whisker_low`` is the smallest value at or above ``q1 - 1.5 * IQR`` but never above ``q1``;
    ``whisker_high`` is the largest value at or below ``q3 + 1.5 * IQR`` but never below ``q3``.
    The fences are joined to the rows (one row per group) and reduced by a partial aggregate.
    """
    fences = quartiles.select(
        *keys,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high_fence"),
    )
    v = F.col(value)
    reach = (
        df.where(v.isNotNull())
        .select(*keys, value).distinct()
        .join(fences, list(keys))
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("_low_fence"), v)).alias("_wl"),
            F.max(F.when(v <= F.col("_high_fence"), v)).alias("_wh"),
        )
    )
    return (
        quartiles.join(reach, list(keys))
        .withColumn("whisker_low", F.least(F.col("_wl").cast("double"), F.col("q1")))
        .withColumn("whisker_high", F.greatest(F.col("_wh").cast("double"), F.col("q3")))
        .drop("_wl", "_wh")
    )


def beyond_whiskers(df: DataFrame, keys: Sequence[str], value: str, box: DataFrame) -> DataFrame:
    """Rows whose ``value`` lies strictly outside their group's whiskers."""
    fences = box.select(*keys, "whisker_low", "whisker_high")
    v = F.col(value)
    return (
        join_group_values(df.dropna(subset=list(keys)), fences, keys)
        .where((v < F.col("whisker_low")) | (v > F.col("whisker_high")))
        .drop("whisker_low", "whisker_high")
    )
