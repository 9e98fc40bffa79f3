"""Reports that promise an order return their rows in that order."""

import pytest

from tally import jobs


def _desc(key):
    return lambda r: tuple(-x for x in key(r))


ORDERED = {
    "top_reorder_point_per_subcategory": lambda r: (r.subcategory_id,),
    "categories_above_avg_product_count": _desc(lambda r: (r.product_count,)),
    "expensive_products_unsold_last_year": _desc(lambda r: (r.list_price,)),
    "products_by_review_count": _desc(lambda r: (r.review_count,)),
    "salespeople_above_avg_sales": _desc(lambda r: (r.total_sales,)),
    "territories_below_avg_salespeople": _desc(lambda r: (r.sales_people,)),
    "sales_vs_quota": lambda r: (r.salesperson_id, r.sales_year),
    "hired_in_oldest_employee_month": lambda r: (r.hire_date.day,),
    "employees_above_department_avg_pay": lambda r: (r.department_id, -r.rate),
    "products_sold_every_year": lambda r: (r.product_id,),
    "products_sold_below_cost": lambda r: (r.product_id,),
    "priciest_product_per_vendor": _desc(lambda r: (r.list_price,)),
    "vendors_by_distinct_products": _desc(lambda r: (r.num_products,)),
    "education_value_counts": _desc(lambda r: (r.n,)),
    "education_counts_standardized": _desc(lambda r: (r.n,)),
    "age_bin_counts": lambda r: (r.position,),
    "salary_head_rows": lambda r: (r.row_id,),
    "top_categories_by_product_count": lambda r: (-r.product_count, r.category_id),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_rows_come_sorted(spark, sf001, name):
    rows = getattr(jobs, name)(spark, sf001).collect()
    keys = [ORDERED[name](r) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) > 0


def test_head_rows_are_the_smallest_ids(spark, sf001):
    rows = jobs.salary_head_rows(spark, sf001).collect()
    smallest = sorted(r.row_id for r in spark.read.parquet(f"{sf001}/salary_survey.parquet").select("row_id").collect())[:5]
    assert [r.row_id for r in rows] == smallest
