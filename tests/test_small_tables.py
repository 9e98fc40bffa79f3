"""Reports and cleaning steps on small made-up tables, with the expected rows worked out by hand.

Every table holds a missing value, an empty one or a repeated row.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from tally import jobs
from tally.plans import panel, products, sales, staff, survey
from tests.test_reports import people, table

PANEL = "row_id long, country string, year int, status string, life_expectancy string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def delivered(spark):
    return spark.createDataFrame(
        [
            (1, "A", 2000, "Developing", "70.1"), (2, "A", 2001, "", ""), (2, "A", 2001, "", ""),
            (3, "A", 2002, "Developed", "70.4"), (4, "A", 2003, "Developed", None), (5, "B", 2000, None, " "),
            (6, "B", 2001, "developing", "60"), (7, "C", 2000, " ", ""), (8, "C", 2001, "Developing", "61"),
        ],
        PANEL,
    )


def test_blank_means_empty_text_only(delivered):
    assert rows(panel.blank_value_rows(delivered)) == [
        (2, "A", 2001, "", ""), (2, "A", 2001, "", ""), (7, "C", 2000, " ", "")
    ]
    assert rows(panel.blank_status_rows(delivered)) == [(2, "A", 2001, "", "")] * 2


def test_statuses_in_use_compare_exactly(delivered):
    assert rows(panel.status_values(delivered)) == [(" ",), ("Developed",), ("Developing",), ("developing",)]
    assert rows(panel.countries_with_status(delivered)) == [("A",), ("C",)]
    assert rows(panel.countries_with_status(delivered, "Developed")) == [("A",)]


def test_countries_with_both_statuses(delivered):
    assert rows(panel.countries_with_conflicting_status(delivered)) == [("A", 1, 2, 2, 2002)]


def test_a_scan_returns_every_row_as_stored(spark, delivered, scratch):
    stored = table(spark, "life_expectancy", [r.asDict() for r in delivered.collect()])
    stored.write.parquet(f"{scratch}/life_expectancy.parquet")
    assert rows(jobs.scan_table(spark, scratch)) == rows(stored)


def test_ways_of_filling_known_values(spark):
    values = [(1, 2000, "70.1"), (2, 2001, "71"), (3, 2002, "70.4"), (9, 2001, "99"), (4, 2003, ""), (5, 2004, "60")]
    df = spark.createDataFrame([(i, "A", y, "", v) for i, y, v in values] + [(6, "B", 2000, "", "50")], PANEL)
    found = {r.rule: (r.cases, round(r.mean_abs_error, 9), r.max_abs_error) for r in panel.interpolation_accuracy(df).collect()}
    # one case, 71 between 70.1 and 70.4: their sum 140.5 gives 140 and so 70; their mean 70.25 gives 70.2
    assert found["stored"] == (1, 1.0, 1.0)
    assert found["preview"][:2] == (1, 0.8)
    assert found["country_mean"][:2] == (1, round(71 - (70.1 + 70.4 + 60) / 3, 9))


def test_lines_below_cost_and_repeated_lines(spark):
    def line(line_id, product_id, price):
        return {"line_id": line_id, "order_id": 10 * line_id, "product_id": product_id, "unit_price": D(price)}

    lines = table(spark, "sales_order_line", [line(1, 1, "4.5"), line(1, 1, "4.5"), line(2, 1, 5), line(3, 2, 1), line(4, None, 1)])
    catalogue = table(spark, "product", [{"product_id": 1, "standard_cost": D(5)}, {"product_id": 2, "standard_cost": D(0)}])
    assert rows(products.lines_sold_below_cost(lines, catalogue)) == [(1, 10, 1, D("4.5"), D(5), D("0.5"))]
    assert rows(sales.order_line_duplicates(lines)) == [(1, 10, 2)]
    assert [r.line_id for r in sales.order_line_dedup(lines).orderBy("line_id").collect()] == [1, 2, 3, 4]


def test_stock_by_location(spark):
    def product(product_id, entries):
        return {"product_id": product_id, "name": f"p{product_id}",
                "stock": [{"location_id": place, "quantity": q} for place, q in entries]}

    catalogue = table(spark, "product", [product(1, [(1, 0), (2, 0)]), product(2, [(1, 3), (1, 4), (2, None)]), product(3, [])])
    assert rows(products.product_stock_by_location(catalogue)) == [
        (1, "p1", 1, 0, True), (1, "p1", 2, 0, True), (2, "p2", 1, 7, False), (2, "p2", 2, None, False)
    ]


def test_territory_sales_with_unknown_territory(spark):
    def order(order_id, territory, salesperson, subtotal):
        return {"order_id": order_id, "order_date": dt.date(2013, 1, order_id), "territory_id": territory,
                "salesperson_id": salesperson, "subtotal": D(subtotal)}

    orders = table(spark, "sales_order", [order(1, 1, 7, 10), order(2, 1, None, 5), order(3, 2, 7, 1), order(4, None, None, 2)])
    places = table(spark, "territory", [{"territory_id": i, "name": f"t{i}", "group_name": "North"} for i in (1, 2)])
    assert rows(sales.territory_yearly_sales(orders, places)) == sorted([
        (2013, "North", 1, "t1", False, D(15), D(10)), (2013, "North", 2, "t2", False, D(1), D(1)),
        (2013, None, None, None, False, D(2), D(0)), (2013, "North", None, None, True, D(16), D(11)),
        (2013, None, None, None, True, D(2), D(0)),
    ], key=lambda r: repr(tuple(D(v).quantize(D("0.0001")) if isinstance(v, D) else v for v in r)))


def test_median_salary_by_title(spark):
    answers = [("Data Analyst", 10.0), ("data analyst ", 20.0), (" data analyst", 1.0), ("Clerk", None), ("Clerk", float("nan"))]
    found = survey.salary_by_job_title(spark.createDataFrame(answers, "job_title string, salary double"))
    assert rows(found) == [(" data analyst", 1, 1, 1.0), ("clerk", 2, 0, None), ("data analyst", 2, 2, 15.0)]


def test_employment_periods_join_adjacent_entries(spark):
    def entry(department, start, end):
        day = dt.date.fromisoformat
        return {"department_id": department, "start_date": start and day(start), "end_date": end and day(end)}

    history = {
        1: [entry(2, "2011-01-01", "2011-03-31"), entry(1, "2010-01-01", "2010-12-31"), entry(1, "2011-04-02", None),
            entry(3, "2012-01-01", "2012-02-01"), entry(1, "2010-01-01", "2010-12-31")],
        2: [entry(1, None, "2010-01-01"), entry(1, "2010-02-01", "2010-01-31")],
        3: [entry(1, "2010-01-01", "2010-12-31"), entry(2, "2010-02-01", "2010-02-02"), entry(None, "2010-12-31", "2011-01-05")],
    }
    employees = table(spark, "employee", [{"business_entity_id": i, "department_history": h} for i, h in history.items()])
    day = dt.date
    assert rows(staff.employment_periods(employees)) == sorted([
        (1, day(2010, 1, 1), day(2011, 3, 31), 2, None), (1, day(2011, 4, 2), None, 2, 1),
        (3, day(2010, 1, 1), day(2011, 1, 5), 2, None),
    ], key=repr)


def test_quota_in_force_on_each_order(spark):
    def order(order_id, salesperson, day, subtotal=1):
        return {"order_id": order_id, "salesperson_id": salesperson, "order_date": dt.date(2013, 1, day), "subtotal": D(subtotal)}

    orders = table(spark, "sales_order", [
        order(1, 1, 1), order(2, 1, 10, 5), order(3, 1, 10, 7), order(4, 1, 15), order(5, 1, 20, 3), order(6, 9, 1), order(7, None, 1)
    ])
    quotas = [(10, 100), (10, 50), (20, 30), (None, 8), (12, None)]
    rates = [(10, 20), (10, 21), (11, None)]
    employees = table(spark, "employee", [{
        "business_entity_id": 1,
        "quota_history": [{"quota_date": d and dt.date(2013, 1, d), "sales_quota": q and D(q)} for d, q in quotas],
        "pay_history": [{"rate_change_date": dt.date(2013, 1, d), "rate": r and D(r)} for d, r in rates],
    }])
    found = {r.order_id: (r.quota_date and r.quota_date.day, r.sales_quota, r.sales_so_far, r.rate)
             for r in sales.quota_progress(orders, employees).collect()}
    nothing = (None, None, None, None)
    assert found == {
        1: nothing, 2: (10, 150, 12, 20.5), 3: (10, 150, 12, 20.5), 4: (10, 150, 13, 20.5), 5: (20, 30, 3, 20.5), 6: nothing
    }


def test_customer_lifetimes_by_hand(spark):
    def order(customer, day):
        return {"customer_id": customer, "order_date": dt.date.fromisoformat(day)}

    from tally.plans import orders

    placed = [order(1, "2010-01-01"), order(2, "2010-01-01"), order(2, "2010-01-11"), order(3, "2012-01-01"),
              order(4, "2011-01-01"), order(5, "2011-12-22"), order(5, "2011-12-22")]
    # customer 4 ordered exactly 365 days before the last order, so is still active
    assert rows(orders.customer_lifetimes(table(spark, "sales_order", placed))) == [(0, 5, 1, 0.8), (10, 3, 1, pytest.approx(0.8 * 2 / 3))]


def test_department_with_most_staff_is_split(spark):
    from tests.test_frequent_keys import SKEW

    before = {k: spark.conf.get(k, None) for k in SKEW}
    for k, v in SKEW.items():
        spark.conf.set(k, v)
    day, rates = dt.date(2010, 1, 1), (10, 20, 30)
    employees = table(spark, "employee", [
        {"business_entity_id": i, "department_history": [{"department_id": 1 if i % 5 < 3 else i % 50, "start_date": day}],
         "pay_history": [{"rate_change_date": day, "rate": D(rates[i % 3])}]} for i in range(20_000)
    ]).repartition(16)
    try:
        report = staff.employees_above_department_avg_pay(employees, people(spark, range(5)))
        report.collect()
        assert "skew=true" in report._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
