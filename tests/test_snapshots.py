"""Snapshots, and the panel merged from delivered batches."""

import os

from pyspark.sql import functions as F

import pytest

from tally import jobs

from tally.jobs import upsert_panel_batches
from tally.plans.panel import deduplicate_country_years
from tally.sources.snapshots import committed_children, write_snapshot
from tally.sources.tables import SCHEMAS, read_table


def test_stopped_batch_is_invisible_and_retried(spark, scratch):
    def batch(*rows):
        part = spark.createDataFrame(rows, "row_id long, country string, year int")
        return spark.createDataFrame([], SCHEMAS["life_expectancy"]).unionByName(part, allowMissingColumns=True)

    assert upsert_panel_batches(spark, f"{scratch}/t", []).count() == 0
    first = batch((3, "A", 2000), (4, "B", 2000))
    upsert_panel_batches(spark, f"{scratch}/t", [("first", first)])
    # made up here: an attempt that was stopped before its commit
    os.remove(f"{scratch}/t/batch=first/_SUCCESS")
    assert upsert_panel_batches(spark, f"{scratch}/t", []).count() == 0
    kept = upsert_panel_batches(spark, f"{scratch}/t", [("first", first), ("second", batch((2, "A", 2000), (9, "B", 2000)))])
    assert sorted(r.row_id for r in kept.collect()) == [2, 4]
    replayed = upsert_panel_batches(spark, f"{scratch}/t", [("first", batch((1, "C", 2000)))])
    assert sorted(r.row_id for r in replayed.collect()) == [2, 4]


def test_write_snapshot_reads_back(spark, scratch):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    back = write_snapshot(df, f"{scratch}/snap")
    assert back.columns == df.columns and back.count() == 5
    assert committed_children(spark, scratch) == ["snap"]


def test_upsert_in_either_order_equals_deduplication(spark, scratch, sf0001):
    panel = read_table(spark, sf0001, "life_expectancy")
    a = ("even", panel.where(F.col("row_id") % 2 == 0))
    b = ("odd", panel.where(F.col("row_id") % 2 == 1))
    first = upsert_panel_batches(spark, f"{scratch}/ab", [a, b])
    second = upsert_panel_batches(spark, f"{scratch}/ba", [b, a, b])
    expected = deduplicate_country_years(panel)
    for got in (first, second):
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0


def test_clean_panel_rerun_reuses_or_rewrites(spark, sf0001, scratch):
    from tally.jobs import clean_life_expectancy

    out = f"{scratch}/clean"
    first = clean_life_expectancy(spark, sf0001, out)
    again = clean_life_expectancy(spark, sf0001, out)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0
    # an unfinished folder from a stopped run (made up here by hiding its commit marker)
    import os

    os.rename(f"{out}/_SUCCESS", f"{out}/_SUCCESS.stopped")
    third = clean_life_expectancy(spark, sf0001, out)
    assert third.exceptAll(first).count() == 0 and third.count() == first.count()
    assert [c for c in committed_children(spark, scratch) if c.startswith("clean@")]


def test_result_of_other_input_is_refused(spark, sf0001, sf001, scratch):
    first = jobs.clean_life_expectancy(spark, sf0001, f"{scratch}/panel").count()
    assert jobs.clean_life_expectancy(spark, sf0001, f"{scratch}/panel").count() == first
    with pytest.raises(ValueError, match="other input"):
        jobs.clean_life_expectancy(spark, sf001, f"{scratch}/panel")
