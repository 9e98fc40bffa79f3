"""Joins on a key that holds most rows are split by adaptive execution, or one side is reduced first."""

import pytest
from pyspark.sql import functions as F

from tally.operators.relational import above_group_mean, join_group_values, not_in

SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture()
def skewed(spark):
    before = {k: spark.conf.get(k, None) for k in SKEW}
    for k, v in SKEW.items():
        spark.conf.set(k, v)
    yield spark.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 5 < 3, 7).otherwise(F.col("id") % 1000).alias("key"), F.col("id").alias("value")
    )
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("report", [
    lambda t: above_group_mean(t, ["key"], "value"),
    lambda t: join_group_values(t, t.groupBy("key").agg(F.count("value").alias("n")), ["key"]),
])
def test_partition_of_a_frequent_key_is_split(skewed, report):
    result = report(skewed)
    result.collect()
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


def test_null_keys_meet_only_in_group_joins(spark):
    rows = spark.createDataFrame([(None, 1), (None, 5), (1, 2), (1, 4)], "key int, value int")
    groups = rows.groupBy("key").agg(F.max("value").alias("best"))
    assert sorted((r.value, r.best) for r in join_group_values(rows, groups, ["key"]).collect()) == [(1, 5), (2, 4), (4, 4), (5, 5)]
    assert [r.value for r in above_group_mean(rows, ["key"], "value").collect()] == [4]


def test_subquery_of_not_in_runs_once(spark):
    left = spark.range(10).withColumnRenamed("id", "a")
    right = spark.range(0, 100, 1, 4).select((F.col("id") % 3).alias("b"))
    result = not_in(left, "a", right, "b")
    assert sorted(r.a for r in result.collect()) == list(range(3, 10))
    assert "ReusedExchange" in result._jdf.queryExecution().executedPlan().toString()
