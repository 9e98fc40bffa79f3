"""Relational patterns on hand-sized inputs with ties, NULLs and empty sides."""

from pyspark.sql import functions as F

from tally.operators.relational import (
    above_global_mean,
    above_group_mean,
    keep_lowest_per_key,
    not_in,
    rows_at_group_max,
    rows_at_nth_distinct,
)


def _ids(df, col="k"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v))


def test_not_in_three_valued_logic(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    one = spark.createDataFrame([(1,)], "k long")
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    empty = spark.createDataFrame([], "k long")
    assert _ids(not_in(left, "k", one, "k")) == [2]
    assert _ids(not_in(left, "k", with_null, "k")) == []
    assert _ids(not_in(left, "k", empty, "k")) == [1, 2, None]


def test_group_max_keeps_ties_and_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (None, 9, "d"), (2, None, "e")], "g long, v int, k string")
    assert _ids(rows_at_group_max(df, ["g"], "v")) == ["a", "b"]


def test_nth_distinct_price(spark):
    df = spark.createDataFrame(
        [(1, 9.0, "a"), (1, 9.0, "b"), (1, 7.0, "c"), (1, 7.0, "d"), (1, 5.0, "e"), (2, 4.0, "f"), (None, 3.0, "g")],
        "g long, v double, k string",
    )
    assert _ids(rows_at_nth_distinct(df, ["g"], "v", 2)) == ["c", "d"]
    assert _ids(rows_at_nth_distinct(df, ["g"], "v", 1)) == ["a", "b", "f"]


def test_above_mean_is_exact(spark):
    # mean of (1, 2, 2) is 5/3; a rounded mean of 1.6667 would misjudge neither, but equality is excluded
    df = spark.createDataFrame([("a", 1), ("b", 2), ("c", 2), ("d", None)], "k string, v int")
    assert _ids(above_global_mean(df, "v")) == ["b", "c"]
    assert _ids(above_global_mean(df, "v", strict_below=True)) == ["a"]
    even = spark.createDataFrame([("a", 1), ("b", 3), ("c", 2)], "k string, v int")
    assert _ids(above_global_mean(even, "v")) == ["b"]


def test_above_group_mean_attaches_mean(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "b", 3), ("y", "c", 5), ("y", "d", 5)], "g string, k string, v int")
    rows = above_group_mean(df, ["g"], "v", mean_name="m").collect()
    assert [(r["k"], r["m"]) for r in rows] == [("b", 2.0)]


def test_keep_lowest_per_key(spark):
    df = spark.createDataFrame([("A", 2000, 4), ("A", 2000, 2), ("A", 2000, 9), ("A", 2001, 7), ("a", 2000, 8)], "c string, y int, id long")
    assert _ids(keep_lowest_per_key(df, ["c", "y"], "id"), "id") == [2, 7, 8]
    once = keep_lowest_per_key(df, ["c", "y"], "id")
    assert _ids(keep_lowest_per_key(once, ["c", "y"], "id"), "id") == [2, 7, 8]


def test_scalar_subqueries_stay_in_the_plan(spark):
    df = spark.range(10).withColumn("v", F.col("id") % 4)
    plan = above_global_mean(df, "v")._jdf.queryExecution().executedPlan().toString()
    assert "Subquery" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
