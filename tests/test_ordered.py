"""Ordered numbering and exact quantiles against windows and numpy, including a hot key."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tally.operators.ordered import approx_quantiles, exact_quantiles, range_blocks, row_numbers, running_totals


def test_row_numbers_match_window_with_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else rnd.choice(["a", "b", None]), i * 7 % 5003, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, id long")
    mine = row_numbers(df, ["k"], ["o", "id"]).select("id", "row_num")
    ref = df.withColumn("ref", F.row_number().over(Window.partitionBy("k").orderBy("o", "id"))).select("id", "ref")
    joined = mine.join(ref, "id")
    assert joined.count() == 3000
    assert joined.where(F.col("row_num") != F.col("ref")).count() == 0


def test_running_totals_weights_and_group_totals(spark):
    df = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("a", 3, 5), ("b", 1, 7)], "k string, o int, w int")
    rows = {(r["k"], r["o"]): (r["_before"], r["_upto"], r["_group_total"]) for r in running_totals(df, ["k"], ["o"], "w").collect()}
    assert rows == {("a", 1): (0, 2, 10), ("a", 2): (2, 5, 10), ("a", 3): (5, 10, 10), ("b", 1): (0, 7, 7)}


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(500).select(F.lit("k").alias("k"), (F.col("id") * 37 % 500).alias("o"))
    a = {r["o"]: r["row_num"] for r in row_numbers(df, ["k"], ["o"]).collect()}
    b = {r["o"]: r["row_num"] for r in row_numbers(df.repartition(13), ["k"], ["o"], name="row_num").collect()}
    assert a == b == {o: o + 1 for o in range(500)}


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 40)), min_size=1, max_size=80))
def test_exact_quantiles_match_numpy(spark, data):
    df = spark.createDataFrame([(g, float(v)) for g, v in data], "g string, v double")
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).collect()
    assert len(got) == len({g for g, _ in data})
    for r in got:
        vals = np.array([v for g, v in data if g == r["g"]], dtype=float)
        assert r["n"] == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert abs(r[name] - np.quantile(vals, p)) < 1e-9


def test_exact_median_of_empty_input_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, [], "v", [0.5], ["m"]).collect()[0]["m"] is None


def test_approx_quantiles_are_group_values_within_rank_error(spark):
    values = [float(i % 97) for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double")
    r = approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], accuracy=10000).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        assert r[name] in set(values)
        ranks = [i for i, v in enumerate(ordered) if v == r[name]]
        assert min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n


def test_a_hot_key_is_split_across_partitions(spark):
    # one key holds 90% of the rows; a window by key would put them all in one task
    df = spark.range(20000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(-1).alias("k"), "id")
    blocks = range_blocks(df, ["k"], [F.col("id")], partitions=8)
    spread = blocks.where(F.col("k") == -1).select("_pid").distinct().count()
    assert spread >= 6
    biggest = blocks.groupBy("_pid").count().agg(F.max("count")).collect()[0][0]
    assert biggest < 0.25 * 20000
    numbered = row_numbers(df, ["k"], ["id"])
    assert numbered.where(F.col("k") == -1).agg(F.max("row_num")).collect()[0][0] == 18000
