"""Streaming totals: files arriving in several deliveries, with re-deliveries and a restart,
give the same totals as a batch computation over the distinct rows."""

from pyspark.sql import functions as F

from tally.sources.tables import SCHEMAS
from tally.streaming import compact_totals, current_totals, start_product_quantity_totals, start_salesperson_sales_totals


def _lines(spark, rows):
    cols = "line_id, order_id, product_id, order_qty"
    df = spark.createDataFrame(rows, "line_id long, order_id long, product_id long, order_qty int")
    full = spark.createDataFrame([], SCHEMAS["sales_order_line"])
    return full.unionByName(df, allowMissingColumns=True).select(*full.columns), cols


def test_product_totals_count_each_line_once(spark, scratch):
    deliveries = [
        [(1, 10, 100, 2), (2, 10, 101, 3), (3, 11, 100, 5)],
        [(2, 10, 101, 3), (4, 12, 102, 1)],  # line 2 is delivered again
        [(5, 13, 100, 7), (1, 10, 100, 2), (6, 13, 101, 1)],  # line 1 again, after a restart
    ]
    for i, rows in enumerate(deliveries):
        df, _ = _lines(spark, rows)
        df.write.parquet(f"{scratch}/source/delivery={i}")
        q = start_product_quantity_totals(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck")
        q.awaitTermination()
    got = {r.product_id: (r.line_count, r.total_qty) for r in current_totals(spark, f"{scratch}/table", ["product_id"]).collect()}
    assert got == {100: (3, 14), 101: (2, 4), 102: (1, 1)}
    # a further restart with no new files changes nothing
    start_product_quantity_totals(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    again = {r.product_id: (r.line_count, r.total_qty) for r in current_totals(spark, f"{scratch}/table", ["product_id"]).collect()}
    assert again == got
    # compaction keeps the answer, and deltas after it still count
    compact_totals(spark, f"{scratch}/table", ["product_id"])
    df, _ = _lines(spark, [(7, 14, 102, 4), (4, 12, 102, 1)])
    df.write.parquet(f"{scratch}/source/delivery=9")
    start_product_quantity_totals(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    after = {r.product_id: (r.line_count, r.total_qty) for r in current_totals(spark, f"{scratch}/table", ["product_id"]).collect()}
    assert after == {**got, 102: (2, 5)}
    compact_totals(spark, f"{scratch}/table", ["product_id"])
    assert {r.product_id: (r.line_count, r.total_qty) for r in current_totals(spark, f"{scratch}/table", ["product_id"]).collect()} == after


def test_salesperson_totals_accept_late_rows(spark, scratch, sf0001):
    orders = spark.read.schema(SCHEMAS["sales_order"]).parquet(f"{sf0001}/sales_order.parquet")
    recent = orders.where(F.col("order_date") >= "2013-01-01")
    older = orders.where(F.col("order_date") < "2013-01-01")
    for i, part in enumerate([recent, older, recent.limit(50)]):  # old years arrive last; a replay
        part.write.parquet(f"{scratch}/source/delivery={i}")
        start_salesperson_sales_totals(spark, f"{scratch}/source", f"{scratch}/table", f"{scratch}/ck").awaitTermination()
    got = current_totals(spark, f"{scratch}/table", ["salesperson_id", "order_year"])
    expected = (
        orders.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", F.year("order_date").alias("order_year"))
        .agg(F.count("order_id").alias("order_count"), F.sum("subtotal").cast("decimal(38,4)").alias("total_sales"))
    )
    cols = ["salesperson_id", "order_year", "order_count", "total_sales"]
    assert got.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(got.select(*cols)).count() == 0
