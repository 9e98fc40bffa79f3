"""Changes between two deliveries, and taking them over."""

import pytest

from tally import jobs
from tally.operators.deliveries import apply_changes, delivery_changes

SCHEMA = "id long, name string, price double, place struct<city string, code string>"
OLD = [(1, "a", 1.0, ("x", None)), (2, "b", None, ("x", "1")), (3, None, 3.0, None), (4, "d", 4.0, ("y", None))]
NEW = [(1, "a", 1.0, ("x", None)), (2, "B", 2.0, ("x", "1")), (3, None, 3.0, (None, None)), (5, None, None, None)]


def found(changes):
    return {r.id: (r.change, r.changed_columns) for r in changes.collect()}


def rows(df):
    return sorted(df.collect(), key=lambda r: r.id)


def test_every_kind_of_change(spark):
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    changes = delivery_changes(old, new, "id")
    assert found(changes) == {
        2: ("changed", ["name", "price"]), 3: ("changed", ["place"]), 4: ("removed", []), 5: ("added", []),
    }
    assert delivery_changes(old, old, "id").count() == 0
    once = apply_changes(old, changes, "id")
    assert rows(once) == rows(new)
    assert rows(apply_changes(once, changes, "id")) == rows(new)


def test_deliveries_with_other_columns_are_refused(spark):
    old = spark.createDataFrame(OLD, SCHEMA)
    with pytest.raises(ValueError, match="price"):
        delivery_changes(old, old.drop("price"), "id")
    # the same columns in another order are no change
    assert delivery_changes(old, old.select("place", "price", "name", "id"), "id").count() == 0


def test_written_order_changes_bring_the_old_delivery_up_to_date(spark, sf0001, scratch):
    new = spark.read.parquet(f"{sf0001}/sales_order.parquet")
    old = new.where("order_id % 3 != 0").withColumn("comment", new["ship_method"])
    jobs.write_order_changes(spark, old, new.where("order_id % 5 != 0"), f"{scratch}/changes")
    applied = apply_changes(old, spark.read.parquet(f"{scratch}/changes"), "order_id")
    expected = new.where("order_id % 5 != 0")
    assert applied.exceptAll(expected).count() == 0 and expected.exceptAll(applied).count() == 0
