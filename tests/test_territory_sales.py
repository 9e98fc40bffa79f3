"""Orders and lines arriving as two streams: the totals don't depend on the batches or on who is ahead."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tally.sources.snapshots import committed_children
from tally.sources.tables import SCHEMAS
from tally.streaming.territory_sales import arrivals, batch_adder, start_territory_daily_sales, territory_daily_sales

START = dt.datetime(2013, 5, 1, 12)


def order(order_id, hours, territory=1, day=1):
    return {"order_id": order_id, "order_date": dt.date(2013, 5, day), "territory_id": territory,
            "modified_at": START + dt.timedelta(hours=hours)}


def line(line_id, order_id, hours, price="10", qty=1):
    return {"line_id": line_id, "order_id": order_id, "order_qty": qty, "unit_price": D(price),
            "unit_price_discount": D("0.1"), "modified_at": START + dt.timedelta(hours=hours)}


ORDERS = [order(1, 0), order(2, 1, None), order(3, 30, day=2), order(4, 60, day=3), order(5, 300, day=9)]
LINES = [
    line(1, 1, 0), line(2, 1, 24, "0.0005"), line(2, 1, 24, "0.0005"), line(3, 2, 2), line(4, 3, 5, "100"),
    line(5, 3, 54, "7"), line(6, 4, 85), line(7, 5, 299), line(8, 99, 300),
]
# line 2 counts once and comes exactly a day after its order; lines 4 to 6: 25, 24 and 25 hours apart
EXPECTED = [
    (dt.date(2013, 5, 1), None, 1, 1, D("9")),
    (dt.date(2013, 5, 1), 1, 1, 2, D("9.0005")),
    (dt.date(2013, 5, 2), 1, 1, 1, D("6.3")),
    (dt.date(2013, 5, 9), 1, 1, 1, D("9")),
]


def deliver(spark, rows, table, folder):
    # one file per delivery
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def until(rows, hours):
    return [r for r in rows if r["modified_at"] <= START + dt.timedelta(hours=hours)]


@pytest.fixture()
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("steps", [
    [(300, 300)],                                   # everything at once
    [(0, 0), (24, 24), (54, 54), (85, 85), (300, 300)],  # in step, with a restart between all of them
    [(24, 0), (30, 24), (54, 54), (84, 85), (300, 300)],  # orders ahead
    [(0, 24), (54, 54), (60, 84), (300, 300)],      # lines ahead
])
def test_totals_whatever_the_batches(spark, scratch, few_partitions, steps):
    seen = {"sales_order": 0, "sales_order_line": 0}
    for step in steps:
        for table, rows, hours in zip(seen, (ORDERS, LINES), step):
            arrived = sorted(until(rows, hours), key=lambda r: r["modified_at"])
            deliver(spark, arrived[seen[table]:], table, f"{scratch}/source/{table}")
            seen[table] = len(arrived)
        query = start_territory_daily_sales(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck")
        query.awaitTermination()
    found = [tuple(r) for r in territory_daily_sales(spark, f"{scratch}/table").collect()]
    assert sorted(found, key=lambda r: (r[0], r[1] or 0)) == EXPECTED
    # only the last two lines and their order can still find a partner; each is also kept as a seen key
    assert sum(o["numRowsTotal"] for o in query.lastProgress["stateOperators"]) <= 6
    newest = committed_children(spark, f"{scratch}/table_open")[-1]
    assert spark.read.parquet(f"{scratch}/table_open/{newest}").count() == 3


def test_a_long_run_keeps_two_folders_of_open_rows(spark, scratch, few_partitions):
    add = batch_adder(f"{scratch}/table")
    steps = [-1, 0, 24, 54, 85, 300]
    for i, (after, upto) in enumerate(zip(steps, steps[1:])):
        new = [[r for r in until(rows, upto) if r not in until(rows, after)] for rows in (ORDERS, LINES)]
        batch = arrivals(*[spark.createDataFrame(r, SCHEMAS[t]) for r, t in zip(new, ("sales_order", "sales_order_line"))])
        add(batch, i)
    assert committed_children(spark, f"{scratch}/table_open") == ["batch=000000003", "batch=000000004"]
    batch_adder(f"{scratch}/table")(batch, 4)  # as after a restart that replays the last batch
    found = [tuple(r) for r in territory_daily_sales(spark, f"{scratch}/table").collect()]
    assert sorted(found, key=lambda r: (r[0], r[1] or 0)) == EXPECTED
