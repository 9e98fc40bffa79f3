"""Report rules on hand-made rows: ties, NULL groups, case folding, exact rounding, open periods."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tally.plans import products, sales, staff
from tally.sources.tables import SCHEMAS


def table(spark, name, rows):
    """A DataFrame with the declared schema of ``name``; columns not given are NULL."""
    empty = spark.createDataFrame([], SCHEMAS[name])
    types = {f.name: f.dataType for f in empty.schema.fields}
    cols = sorted({k for r in rows for k in r})
    from pyspark.sql.types import StructField, StructType

    part = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], StructType([StructField(c, types[c]) for c in cols]))
    return empty.unionByName(part, allowMissingColumns=True)


def people(spark, ids):
    return table(spark, "person", [{"business_entity_id": i, "first_name": f"F{i}", "last_name": f"L{i}"} for i in ids])


def test_peak_year_ties_return_both_years(spark):
    emp = table(
        spark,
        "employee",
        [
            {"business_entity_id": 1, "hire_date": dt.date(2008, 1, 5)},
            {"business_entity_id": 2, "hire_date": dt.date(2008, 3, 5)},
            {"business_entity_id": 3, "hire_date": dt.date(2009, 1, 5)},
            {"business_entity_id": 4, "hire_date": dt.date(2009, 7, 5)},
            {"business_entity_id": 5, "hire_date": dt.date(2010, 7, 5)},
        ],
    )
    got = sorted(r.employee_id for r in staff.employees_hired_in_peak_year(emp, people(spark, range(1, 6))).collect())
    assert got == [1, 2, 3, 4]


def test_subcategory_minimum_applies_to_every_product(spark):
    prod = table(
        spark,
        "product",
        [
            {"product_id": 1, "name": "a", "list_price": Decimal("10"), "subcategory_id": 12},
            {"product_id": 2, "name": "b", "list_price": Decimal("15"), "subcategory_id": 12},
            {"product_id": 3, "name": "c", "list_price": Decimal("10"), "subcategory_id": 3},
            {"product_id": 4, "name": "d", "list_price": Decimal("10"), "subcategory_id": None},
        ],
    )
    got = sorted(r.product_id for r in products.products_at_subcategory_min_price(prod, 12).collect())
    assert got == [1, 3, 4]
    assert products.products_at_subcategory_min_price(prod, 99).count() == 0


def test_department_mean_rounds_half_up_exactly(spark):
    def pay(rate):
        return [{"rate_change_date": dt.date(2010, 1, 1), "rate": Decimal(rate), "pay_frequency": 1}]

    dept = [{"department_id": 7, "department_name": "X", "end_date": None}]
    emp = table(
        spark,
        "employee",
        [
            {"business_entity_id": 1, "pay_history": pay("10.0200"), "department_history": dept},
            {"business_entity_id": 2, "pay_history": pay("9.9900"), "department_history": dept},
            {"business_entity_id": 3, "pay_history": pay("10.0060"), "department_history": dept},
            {"business_entity_id": 4, "pay_history": pay("10.0040"), "department_history": dept},
        ],
    )
    rows = staff.employees_above_department_avg_pay(emp, people(spark, [1, 2, 3, 4])).collect()
    # the mean is exactly 10.005 and rounds half up to 10.01 (half to even would give 10.00 and
    # let 10.006 and 10.004 through)
    assert [(r.employee_id, r.avg_dep_salary) for r in rows] == [(1, Decimal("10.01"))]


def test_latest_rates_and_open_departments_combine(spark):
    emp = table(
        spark,
        "employee",
        [
            {
                "business_entity_id": 1,
                "pay_history": [
                    {"rate_change_date": dt.date(2009, 1, 1), "rate": Decimal("50"), "pay_frequency": 1},
                    {"rate_change_date": dt.date(2011, 1, 1), "rate": Decimal("20"), "pay_frequency": 1},
                    {"rate_change_date": dt.date(2011, 1, 1), "rate": Decimal("30"), "pay_frequency": 1},
                ],
                "department_history": [
                    {"department_id": 1, "end_date": None},
                    {"department_id": 2, "end_date": None},
                    {"department_id": 3, "end_date": dt.date(2010, 1, 1)},
                ],
            }
        ],
    )
    rows = staff.employees_above_department_avg_pay(emp, people(spark, [1])).collect()
    # each open department averages the two latest rates (25.00); the 30 rate is above in both
    assert [(r.department_id, r.rate, r.avg_dep_salary) for r in rows] == [
        (1, Decimal("30.0000"), Decimal("25.00")),
        (2, Decimal("30.0000"), Decimal("25.00")),
    ]


def test_open_selling_period_ends_at_the_latest_order(spark):
    prod = table(
        spark,
        "product",
        [
            {"product_id": 1, "name": "open", "sell_start_date": dt.date(2012, 5, 1), "sell_end_date": None},
            {"product_id": 2, "name": "closed", "sell_start_date": dt.date(2011, 1, 1), "sell_end_date": dt.date(2012, 6, 1)},
            {"product_id": 3, "name": "unsold", "sell_start_date": dt.date(2011, 1, 1), "sell_end_date": None},
        ],
    )
    orders = table(
        spark,
        "sales_order",
        [
            {"order_id": 10, "order_date": dt.date(2012, 6, 1)},
            {"order_id": 11, "order_date": dt.date(2013, 2, 1)},
            {"order_id": 12, "order_date": dt.date(2011, 2, 1)},
        ],
    )
    lines = table(
        spark,
        "sales_order_line",
        [{"line_id": 1, "order_id": 10, "product_id": 1}, {"line_id": 2, "order_id": 11, "product_id": 1},
         {"line_id": 3, "order_id": 12, "product_id": 2}],
    )
    rows = products.products_sold_every_year(lines, orders, prod).collect()
    assert [(r.product_id, r.number_of_years, r.available_for_years) for r in rows] == [(1, 2, 2)]


def test_null_territory_counts_towards_the_mean_but_never_joins(spark):
    orders = table(
        spark,
        "sales_order",
        [{"order_id": i, "territory_id": t, "salesperson_id": sp} for i, (t, sp) in enumerate(
            [(1, 5), (1, 5), (1, 5), (1, 5), (2, 5), (2, None), (None, 5), (None, 5), (None, 5), (3, None)]
        )],
    )
    territory = table(spark, "territory", [{"territory_id": t, "name": f"T{t}"} for t in (1, 2, 3)])
    # groups: 1 -> 4, 2 -> 1, NULL -> 3, 3 -> 0; mean 2
    got = [(r.territory_id, r.sales_people) for r in sales.territories_below_avg_salespeople(orders, territory).collect()]
    assert got == [(2, 1), (3, 0)]


def test_top_city_folds_case_and_keeps_ties(spark):
    cities = ["Ashton", "ASHTON", "ashton", "Brook", "brook", "BROOK", "Cove"]
    orders = table(
        spark, "sales_order", [{"order_id": i, "customer_id": 100 + i, "bill_to": {"city": c}} for i, c in enumerate(cities)]
    )
    got = sorted((r.order_id, r.city) for r in sales.orders_from_top_city(orders).collect())
    assert got == [(0, "Ashton"), (1, "ASHTON"), (2, "ashton"), (3, "Brook"), (4, "brook"), (5, "BROOK")]
    upper = orders.withColumn("bill_to", F.struct(F.upper("bill_to.city").alias("city")))
    assert sorted(r.order_id for r in sales.orders_from_top_city(upper).collect()) == [0, 1, 2, 3, 4, 5]


def test_customers_without_orders_null_aware(spark):
    accounts = table(spark, "customer_account", [{"customer_id": i} for i in (1, 2, 3)])
    person = people(spark, [1, 2, 3])
    with_orders = table(spark, "sales_order", [{"order_id": 1, "customer_id": 1}])
    assert sorted(r.customer_id for r in sales.customers_without_orders(accounts, with_orders, person).collect()) == [2, 3]
    no_orders = table(spark, "sales_order", [{"order_id": 1, "customer_id": 1}]).limit(0)
    assert sales.customers_without_orders(accounts, no_orders, person).count() == 3


def test_sales_vs_quota_only_years_with_both(spark):
    orders = table(
        spark,
        "sales_order",
        [
            {"order_id": 1, "salesperson_id": 7, "order_date": dt.date(2012, 3, 1), "subtotal": Decimal("100")},
            {"order_id": 2, "salesperson_id": 7, "order_date": dt.date(2012, 9, 1), "subtotal": Decimal("50")},
            {"order_id": 3, "salesperson_id": 7, "order_date": dt.date(2013, 1, 1), "subtotal": Decimal("70")},
            {"order_id": 4, "salesperson_id": None, "order_date": dt.date(2012, 1, 1), "subtotal": Decimal("999")},
        ],
    )
    emp = table(
        spark,
        "employee",
        [{"business_entity_id": 7, "quota_history": [
            {"quota_date": dt.date(2012, 1, 1), "sales_quota": Decimal("80")},
            {"quota_date": dt.date(2012, 7, 1), "sales_quota": Decimal("100")},
            {"quota_date": dt.date(2014, 1, 1), "sales_quota": Decimal("5")},
        ]}],
    )
    rows = sales.sales_vs_quota(orders, emp).collect()
    assert [(r.salesperson_id, r.sales_year, r.sales_quota, r.amt_above_or_below_quota) for r in rows] == [
        (7, 2012, Decimal("180.0000"), Decimal("-30.0000"))
    ]


def test_every_month_needs_all_twelve(spark):
    orders = table(spark, "sales_order", [{"order_id": m, "order_date": dt.date(2012, m, 10)} for m in range(1, 13)]
                   + [{"order_id": 99, "order_date": dt.date(2011, 5, 1)}])
    lines = table(
        spark,
        "sales_order_line",
        [{"line_id": m, "order_id": m, "product_id": 1} for m in range(1, 13)]
        + [{"line_id": 100 + m, "order_id": m, "product_id": 2} for m in range(1, 12)]
        + [{"line_id": 200, "order_id": 99, "product_id": 2}],
    )
    prod = table(spark, "product", [{"product_id": 1, "name": "a"}, {"product_id": 2, "name": "b"}])
    assert [r.product_id for r in products.products_ordered_every_month(lines, orders, prod, 2012).collect()] == [1]
