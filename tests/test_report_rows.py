"""Rows of the business reports over one small made-up shop, worked out by hand.

The shop holds ties, missing values, empty lists and repeated entries.
"""

import datetime as dt
from decimal import Decimal as D
from types import SimpleNamespace

import pytest

from tally.plans import production, products, purchasing, sales, staff
from tests.test_reports import people, table


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def shop(spark):
    def product(product_id, name, price, cost, reorder, subcategory, category, stock):
        return {
            "product_id": product_id, "name": name, "product_number": f"BK-{product_id}", "list_price": D(price),
            "standard_cost": D(cost), "reorder_point": reorder, "subcategory_id": subcategory, "category_id": category,
            "category_name": category and f"C{category}", "model_id": category and 10 * category,
            "model_name": category and f"M{category}", "stock": [{"location_id": i, "quantity": q} for i, q in enumerate(stock)],
        }

    def order(order_id, customer, salesperson, date, subtotal):
        return {"order_id": order_id, "customer_id": customer, "salesperson_id": salesperson, "order_date": day(date),
                "subtotal": D(subtotal)}

    def line(line_id, order_id, product_id, qty, price):
        return {"line_id": line_id, "order_id": order_id, "product_id": product_id, "order_qty": qty,
                "unit_price": D(price), "unit_price_discount": D(0)}

    def employee(employee_id, born, current, hired, departments=(), pay=()):
        return {
            "business_entity_id": employee_id, "birth_date": day(born), "current_flag": current, "hire_date": day(hired),
            "job_title": "Clerk",
            "department_history": [
                {"department_id": d, "department_name": n, "start_date": day(s), "end_date": e and day(e)}
                for d, n, s, e in departments
            ],
            "pay_history": [{"rate_change_date": day(d), "rate": D(r)} for d, r in pay],
        }

    def work(work_order_id, product_id, start, steps):
        return {"work_order_id": work_order_id, "product_id": product_id, "start_date": day(start),
                "routing": [{"actual_start_date": s and day(s)} for s in steps]}

    return SimpleNamespace(
        product=table(spark, "product", [
            product(1, "Road", 100, 60, 10, 1, 1, [0, 0]),
            product(2, "Trail", 100, 80, 10, 1, 1, [5]),
            product(3, "City", 50, 45, 5, 1, 1, []),
            product(4, "Lamp", 10, 4, 7, 2, 2, [0]),
            product(5, "Bell", 0, 1, 3, None, None, [None]),
        ]),
        orders=table(spark, "sales_order", [
            order(1, 1, 11, "2013-03-01", 300), order(2, 2, 12, "2013-04-01", 100),
            order(3, 2, None, "2012-04-01", 500), order(4, 1, 13, "2012-06-01", 20),
        ]),
        lines=table(spark, "sales_order_line", [
            line(1, 1, 1, 25, 90), line(2, 1, 2, 2, 70), line(3, 2, 1, 1, 120), line(4, 3, 2, 4, 85), line(5, 2, 3, 6, 45),
        ]),
        vendor=table(spark, "purchasing_vendor", [
            {"vendor_id": v, "name": f"V{v}", "supplies": [{"product_id": p} for p in supplies]}
            for v, supplies in [(1, [4, 4, 1]), (2, [1, 2]), (3, [5]), (4, [])]
        ]),
        review=table(spark, "product_review", [{"review_id": i, "product_id": p} for i, p in enumerate([1, 3, 1])]),
        territory=table(spark, "territory", [
            {"territory_id": i, "sales_last_year": D(s)} for i, s in [(1, 100), (2, 300), (3, 200)]
        ]),
        person=people(spark, range(11, 15)),
        employee=table(spark, "employee", [
            employee(11, "1950-01-01", 0, "2008-02-10",
                     [(1, "Production", "2008-02-10", "2009-12-31"), (2, "purchasing", "2010-01-01", None)],
                     [("2008-02-10", 10), ("2010-12-31", 20), ("2010-12-31", 30)]),
            employee(12, "1960-05-05", 1, "2009-03-15",
                     [(1, "Production", "2009-03-15", "2009-12-30"), (1, "Production", "2009-12-31", None)],
                     [("2009-12-31", 20)]),
            employee(13, "1960-05-05", 1, "2010-07-01", pay=[("2010-01-01", 5)]),
            employee(14, "1980-01-01", 1, "2011-03-02", [(3, "Sales", "2011-03-02", None)]),
            employee(15, "1980-01-01", 1, "2012-03-01"),  # not among the persons
        ]),
        work=table(spark, "work_order", [
            work(1, 1, "2013-01-01", ["2013-01-02"]), work(2, 1, "2013-01-02", []), work(3, 2, "2013-01-02", [None]),
        ]),
    )


REPORTS = {
    "above the mean price": (
        lambda s: products.products_above_avg_price(s.product), [(1, "Road", D(100)), (2, "Trail", D(100))]),
    "never ordered": (lambda s: products.products_never_ordered(s.product, s.lines), [(4, "Lamp"), (5, "Bell")]),
    "highest reorder point": (
        lambda s: products.top_reorder_point_per_subcategory(s.product),
        [(1, "Road", 10, 1), (2, "Trail", 10, 1), (4, "Lamp", 7, 2)]),
    "models with many products": (lambda s: products.models_with_many_products(s.product, 2), [(10, "M1", 3)]),
    "largest category": (lambda s: products.top_categories_by_product_count(s.product, 1), [(1, "C1", 3)]),
    "categories above the mean": (lambda s: products.categories_above_avg_product_count(s.product), [(1, "C1", 3)]),
    "above the category's mean cost": (
        lambda s: products.products_above_category_avg_cost(s.product), [(2, "Trail", D(80), 185 / 3, 1)]),
    "second price": (lambda s: products.second_priciest_per_subcategory(s.product), [(3, "City", 1, D(50))]),
    "expensive and unsold": (
        lambda s: products.expensive_products_unsold_last_year(s.product, s.orders, s.lines, day("2013-07-01")),
        [(1, "Road", D(100))]),
    "most sold, lower id first": (
        lambda s: products.top_products_by_quantity(s.lines, s.product, 2), [(1, "Road", 26), (2, "Trail", 6)]),
    "lines above the product's mean": (
        lambda s: products.lines_above_product_avg_quantity(s.lines), [(1, 1, 1, 25, 13.0), (3, 4, 2, 4, 3.0)]),
    "reviews": (lambda s: products.products_by_review_count(s.review, s.product), [(1, "Road", 2), (3, "City", 1)]),
    "most customers": (
        lambda s: products.products_with_most_customers(s.lines, s.orders, s.product), [(1, "Road", 2), (2, "Trail", 2)]),
    "ordered in bulk": (lambda s: products.products_ordered_in_bulk(s.lines, s.product), [(1, "Road")]),
    "sold below cost": (
        lambda s: products.products_sold_below_cost(s.lines, s.product), [(2, "Trail", D(80), D(100), 77.5)]),
    "sold under a threshold": (
        lambda s: products.products_sold_under_threshold(s.lines, s.product), [(1, "Road", D(100)), (2, "Trail", D(100))]),
    "vendors of sold-out products": (
        lambda s: purchasing.vendors_of_sold_out_products(s.product, s.vendor),
        [(1, "V1", 1), (1, "V1", 4), (1, "V1", 4), (2, "V2", 1)]),
    "products per vendor": (
        lambda s: purchasing.vendors_by_distinct_products(s.vendor), [(1, "V1", 2), (2, "V2", 2), (3, "V3", 1)]),
    "priciest per vendor": (
        lambda s: purchasing.priciest_product_per_vendor(s.vendor, s.product),
        [(1, "Road", D(100), 1, 1), (1, "Road", D(100), 2, 1), (2, "Trail", D(100), 2, 1)]),
    "territories below the mean": (
        lambda s: sales.territories_below_avg_sales(s.territory).select("territory_id"), [(1,)]),
    "salespeople above the mean": (
        lambda s: sales.salespeople_above_avg_sales(s.orders, s.person), [(11, "F11", "L11", D(300))]),
    "who sold a product": (
        lambda s: sales.employees_who_sold_product(s.product, s.lines, s.orders, s.person, "bk-1"),
        [("F11", "L11"), ("F12", "L12")]),
    "hired in the oldest employees' months": (
        lambda s: staff.hired_in_oldest_employee_month(s.employee, s.person).select("employee_id"), [(12,), (13,), (14,)]),
    "several departments": (
        lambda s: staff.employees_in_multiple_departments(s.employee, s.person), [(11, "F11", "L11")]),
    "last name in any case": (
        lambda s: staff.employees_by_last_name(s.person, s.employee, "l11"), [(11, "F11", "L11")]),
    "department prefix": (
        lambda s: staff.employees_by_department_prefix(s.employee, s.person).select("employee_id", "department_id"),
        [(11, 1), (11, 2), (12, 1), (12, 1)]),
    "pay change in a year": (
        lambda s: staff.employees_with_pay_change_in_year(s.employee, s.person), [(12, "F12 L12", "Clerk")]),
    "staff at each year's end": (
        lambda s: staff.department_staff_by_year(s.employee, 2010),
        [(2008, 1, "Production", 1, 10.0), (2009, 1, "Production", 2, 15.0), (2010, 1, "Production", 1, 20.0),
         (2010, 2, "purchasing", 1, 25.0)]),
    "work orders with a matching step": (
        lambda s: production.work_orders_with_matching_routing(s.work).select("work_order_id"), [(2,)]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report(shop, name):
    report, expected = REPORTS[name]
    assert sorted(map(tuple, report(shop).collect())) == expected
