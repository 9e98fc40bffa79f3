"""Order reports on small tables with rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tally import jobs
from tally.plans import orders, products
from tally.sources.tables import SCHEMAS

LINE = "line_id long, order_id long, product_id long, order_qty int, unit_price decimal(19,4), unit_price_discount decimal(19,4)"
ORDER = "order_id long, customer_id long, order_date date, subtotal decimal(19,4)"


def line(line_id, order_id, product_id, qty=1, price="1", discount="0"):
    return line_id, order_id, product_id, qty, D(price), D(discount)


def order(order_id, customer_id, day, subtotal="0"):
    return order_id, customer_id, dt.date.fromisoformat(day), D(subtotal)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_reconciliation_names_every_kind_of_difference(spark):
    headers = spark.createDataFrame(
        [order(1, 1, "2013-01-01", "2.9997"), order(2, 1, "2013-01-01"), order(3, 1, "2013-01-01", "5")], ORDER
    )
    # order 1: 3 * 1.1111 * 0.9 - 0.0003 * 0.9 = 2.9997; its first line was delivered twice
    lines = spark.createDataFrame(
        [line(1, 1, 7, 3, "1.1111", "0.1"), line(1, 1, 7, 3, "1.1111", "0.1"), line(2, 1, 7, -1, "0.0003", "0.1"),
         line(3, 3, 7, 2, "2"), line(4, 9, 7)], LINE
    )
    compared = orders.order_reconciliation(headers, lines)
    got = {r.order_id: (r.line_count, r.line_total, r.difference, r.result) for r in compared.collect()}
    assert got == {
        1: (2, D("2.9997"), D("0.0000"), "matches"),
        2: (0, D("0.0000"), D("0.0000"), "no lines"),
        3: (1, D("4.0000"), D("1.0000"), "differs"),
        9: (1, D("1.0000"), None, "no header"),
    }
    review = orders.lines_to_review(compared, lines)
    assert {(r.order_id, r.line_id) for r in review.collect()} == {(2, None), (3, 3), (9, 4)}


def test_pairs_count_orders_not_lines(spark):
    lines = spark.createDataFrame(
        [line(1, 1, 10), line(2, 1, 20), line(3, 1, 20), line(1, 1, 10), line(4, 2, 10), line(5, 3, 10), line(6, 3, 20),
         line(7, 4, 30)], LINE
    )
    assert rows(orders.products_bought_together(lines)) == [(10, 20, 2, 3, 2, 2 * 4 / (3 * 2))]


def test_retention_lists_years_without_returning_customers(spark):
    headers = spark.createDataFrame(
        [order(1, 1, "2011-05-01", "10"), order(2, 1, "2013-05-01", "5"), order(3, 2, "2011-06-01", "1"),
         order(4, 3, "2013-01-01", "2"), order(5, 3, "2013-02-01", "3")], ORDER
    )
    assert rows(orders.customer_retention(headers)) == [
        (2011, 2011, 2, 2, 1.0, D(11)), (2011, 2012, 2, 0, 0.0, D(0)), (2011, 2013, 2, 1, 0.5, D(5)),
        (2013, 2013, 1, 1, 1.0, D(5)),
    ]


def test_late_deliveries_give_the_same_months_as_one_load(spark, scratch):
    headers = spark.createDataFrame(
        [order(1, 1, "2013-01-05"), order(2, 1, "2013-02-05"), order(3, 2, "2013-01-20")], ORDER
    )
    lines = spark.createDataFrame(
        [line(1, 1, 7, 2, "1.5"), line(2, 2, 7), line(3, 3, 7, 1, "4", "0.25"), line(4, 1, 8)], LINE
    )
    first_orders, first_lines = headers.where("order_id < 3"), lines.where("line_id < 4")
    first = orders.product_sales_by_month(first_orders, first_lines)
    marked = first.withColumn("total_qty", F.when(F.month("sales_month") == 2, 99).otherwise(F.col("total_qty")))
    late = jobs.renew_product_sales(
        spark, marked, headers, lines, headers.where("order_id = 3"), lines.where("line_id = 4"), f"{scratch}/late"
    )
    assert late.where("total_qty = 99").count() == 1  # no new row is of February, so it was copied as it was
    late = jobs.renew_product_sales(
        spark, first, headers, lines, headers.where("order_id = 3"), lines.where("line_id = 4"), f"{scratch}/again"
    )
    once = orders.product_sales_by_month(headers, lines)
    one_month = spark.read.parquet(f"{scratch}/again/sales_month=2013-02-01")
    assert one_month.count() == 1
    january, february = dt.date(2013, 1, 1), dt.date(2013, 2, 1)
    assert rows(late) == rows(once) == [
        (january, 7, 2, 2, 3, D(6)), (january, 8, 1, 1, 1, D(1)), (february, 7, 1, 1, 1, D(1))
    ]


def test_reorder_plan_prefers_cheap_active_vendors(spark):
    def item(product_id, quantities, ends=None):
        stock = [{"location_id": 1, "quantity": q} for q in quantities]
        return {"product_id": product_id, "name": f"p{product_id}", "reorder_point": 5, "stock": stock, "sell_end_date": ends}

    def offer(product_id, price, on_order, days=3):
        return {"product_id": product_id, "standard_price": price, "on_order_qty": on_order, "average_lead_time": days}

    stock = spark.createDataFrame(
        [item(1, [2, None, 3]), item(2, [6]), item(3, []), item(4, [0], dt.date(2014, 6, 30)), item(5, [0])],
        SCHEMAS["product"],
    )
    vendors = spark.createDataFrame(
        [{"vendor_id": 1, "name": "closed", "active": False, "supplies": [offer(1, D(1), 4), offer(5, D(1), None)]},
         {"vendor_id": 2, "name": "slow", "active": True, "supplies": [offer(1, D(2), 1, 9), offer(1, None, None, 1)]},
         {"vendor_id": 3, "name": "quick", "active": True, "supplies": [offer(1, D(2), None, 8)]}],
        SCHEMAS["purchasing_vendor"],
    )
    assert rows(products.reorder_plan(stock, vendors, dt.date(2014, 7, 1))) == [
        (1, "p1", 5, 5, 5, 3, "quick", D(2), 8), (5, "p5", 5, 0, 0, None, None, None, None)
    ]
