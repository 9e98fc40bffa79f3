"""Delivery checks find planted violations and report zero on clean tables."""

from pyspark.sql import functions as F

from tally.plans.extracts import extract_checks
from tally.sources.tables import read_table


def test_checks_count_planted_violations(spark, sf0001):
    lines = read_table(spark, sf0001, "sales_order_line")
    panel = read_table(spark, sf0001, "life_expectancy")
    first = lines.orderBy("line_id").limit(2)
    # made-up faults: a NULL product on one line, a copy of a line with another quantity,
    # and a panel row repeated under the same row id
    broken_lines = (
        lines.unionByName(first.limit(1).withColumn("order_qty", F.col("order_qty") + 1))
        .unionByName(first.withColumn("product_id", F.lit(None).cast("bigint")).withColumn("line_id", F.lit(-1).cast("bigint")).limit(1))
    )
    broken_panel = panel.unionByName(panel.orderBy("row_id").limit(1))
    got = {(r.table_name, r.rule, r.column_name): r.violations for r in extract_checks(
        {"sales_order_line": broken_lines, "life_expectancy": broken_panel}).collect()}
    assert got[("sales_order_line", "required value missing", "product_id")] == 1
    assert got[("sales_order_line", "copies differ", "line_id")] == 1
    assert got[("life_expectancy", "identifier repeated", "row_id")] == 1
    assert sum(got.values()) == 3
