"""The salary trend with a resampled confidence band, which assumes nothing about how salaries scatter.

A resample draws as many answers as there are, with replacement.  Nobody stores the resamples: an
answer only matters by how often each of them drew it, and a least-squares line only needs five sums.
Equal answers are counted once and dealt by a hash of their values into buckets.  Each bucket draws its
own share of every resample and returns that share's sums.

The draws are seeded by bucket, never by task, and the sums are added in bucket order.  So the same
answers give the same band, however their rows are ordered or divided.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.sources.snapshots import shared_folder

VALUES_PER_BUCKET = 5_000
CELLS_AT_ONCE = 2_000_000
SEED = 20
SUMS = "resample int, bucket int, first_x double, last_x double, n double, sx double, sy double, sxx double, sxy double"


def _share_of_draws(upto: np.ndarray, bucket: int, resamples: int) -> np.ndarray:
    """How many answers each resample draws from ``bucket``; over all buckets they add up to all answers.

    ``upto[b]`` counts the answers in the buckets before ``b``.  The draws are halved down a binary tree
    of buckets, and every bucket repeats the same halving of the nodes above it.
    """
    first, last = 0, len(upto) - 1
    drawn = np.full(resamples, upto[last])
    while last - first > 1:
        middle = (first + last) // 2
        left_share = (upto[middle] - upto[first]) / (upto[last] - upto[first])
        to_left = np.random.default_rng([SEED, first, last]).binomial(drawn, left_share)
        if bucket < middle:
            drawn, last = to_left, middle
        else:
            drawn, first = drawn - to_left, middle
    return drawn


def _bucket_sums(
    upto: np.ndarray, resamples: int, x_centre: float, y_centre: float
) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """A function that gives a bucket's part of every resample; number 0 is the answers themselves."""

    def sums(key: tuple, values: pd.DataFrame) -> pd.DataFrame:
        bucket = int(key[0])
        values = values.sort_values(["x", "y"])
        x, answers = values["x"].to_numpy(), values["answers"].to_numpy()
        dx, dy = x - x_centre, values["y"].to_numpy() - y_centre
        terms = np.column_stack([np.ones(len(x)), dx, dy, dx * dx, dx * dy])

        def part(numbers: np.ndarray, times: np.ndarray) -> pd.DataFrame:
            hit = times > 0
            some = hit.any(axis=1)
            found = pd.DataFrame(times @ terms, columns=["n", "sx", "sy", "sxx", "sxy"])
            found.insert(0, "last_x", x[len(x) - 1 - hit[:, ::-1].argmax(axis=1)])
            found.insert(0, "first_x", x[hit.argmax(axis=1)])
            found.insert(0, "bucket", bucket)
            found.insert(0, "resample", numbers)
            return found[some]

        drawn = _share_of_draws(upto, bucket, resamples)
        rng = np.random.default_rng([SEED, bucket])
        parts = [part(np.array([0]), answers[None, :])]
        step = max(CELLS_AT_ONCE // len(x), 1)
        for start in range(0, resamples, step):
            times = rng.multinomial(drawn[start : start + step], answers / answers.sum())
            parts.append(part(np.arange(start, start + len(times)) + 1, times))
        return pd.concat(parts)

    return sums


def _lines(values: DataFrame, facts, resamples: int) -> DataFrame:
    """Slope and intercept of every resample whose x are not all equal; number 0 is the fitted line."""
    shared_folder(values.sparkSession)  # the checkpoint needs it
    counted = values.groupBy("x", "y").agg(F.count(F.lit(1)).alias("answers")).checkpoint()
    buckets = counted.count() // VALUES_PER_BUCKET + 1
    dealt = counted.withColumn("bucket", F.pmod(F.xxhash64("x", "y"), F.lit(buckets)))
    sizes = np.zeros(buckets + 1, dtype=np.int64)
    for r in dealt.groupBy("bucket").agg(F.sum("answers").alias("answers")).toLocalIterator():
        sizes[r["bucket"] + 1] = r["answers"]
    x_centre, y_centre = (facts["x_min"] + facts["x_max"]) / 2, (facts["y_min"] + facts["y_max"]) / 2
    # A bucket is little data but much work, so Spark must not merge small partitions here.
    spread = dealt.repartition(int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket")
    sums = spread.groupBy("bucket").applyInPandas(_bucket_sums(np.cumsum(sizes), resamples, x_centre, y_centre), SUMS)

    def total(name: str) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda acc, p: acc + p[name])

    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    slope = (F.col("sxy") - sx * sy / n) / (F.col("sxx") - sx * sx / n)
    return (
        sums.groupBy("resample")
        .agg(
            F.min("first_x").alias("first_x"),
            F.max("last_x").alias("last_x"),
            F.array_sort(F.collect_list(F.struct("bucket", "n", "sx", "sy", "sxx", "sxy"))).alias("parts"),
        )
        .where(F.col("first_x") < F.col("last_x"))
        .select("resample", *[total(name).alias(name) for name in ("n", "sx", "sy", "sxx", "sxy")])
        .select("resample", slope.alias("slope"), (sy / n + y_centre).alias("mean_y"), (sx / n + x_centre).alias("mean_x"))
    )


def _quantile(ordered: Column, share: float) -> Column:
    """The quantile of a sorted array, interpolated between its two neighbouring values."""
    position = (F.size(ordered) - 1) * F.lit(share)
    below = F.get(ordered, F.floor(position).cast("int"))
    above = F.get(ordered, F.ceil(position).cast("int"))
    return below + (above - below) * (position - F.floor(position))


def salary_trend_bootstrap_band(
    survey: DataFrame,
    level: float = 0.95,
    points: int = 100,
    resamples: int = 1000,
    x: str = "years_of_experience",
    y: str = "salary",
) -> DataFrame:
    """The fitted line at ``points`` evenly spaced x values, and the band that resampled lines span there.

    Answers lacking either value are left out.  With fewer than three answers, or one x only, the line and
    the band are NULL.
    """
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    values = survey.select(xc.alias("x"), yc.alias("y")).where(~F.isnan("x") & ~F.isnan("y")).dropna()
    facts = values.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    ).first()
    grid = np.linspace(facts["x_min"], facts["x_max"], points).tolist() if facts["n"] else [None] * points
    each_x = F.explode(F.array(*[F.lit(v).cast("double") for v in grid])).alias("x")
    if facts["n"] < 3 or facts["x_min"] == facts["x_max"]:
        unknown = F.lit(None).cast("double")
        return survey.sparkSession.range(1).select(
            each_x, unknown.alias("fit"), unknown.alias("low"), unknown.alias("high")
        )

    def at_x(line: Column) -> Column:
        return line["mean_y"] + line["slope"] * (F.col("x") - line["mean_x"])

    line, resampled = F.struct("slope", "mean_x", "mean_y"), F.col("resample") > 0
    return (
        _lines(values, facts, resamples)
        .agg(F.max(F.when(~resampled, line)).alias("fitted"), F.collect_list(F.when(resampled, line)).alias("lines"))
        .select("fitted", "lines", each_x)
        .withColumn("at_x", F.array_sort(F.transform("lines", at_x)))
        .select(
            "x",
            at_x(F.col("fitted")).alias("fit"),
            _quantile(F.col("at_x"), (1 - level) / 2).alias("low"),
            _quantile(F.col("at_x"), (1 + level) / 2).alias("high"),
        )
    )
