"""Physical plans of every job: no Python UDFs, no Cartesian products, pruned scans."""

import inspect

import pytest

from tally import jobs

SKIP = {
    "upsert_panel_batches", "clean_life_expectancy", "order_line_dedup", "order_reconciliation",
    "product_sales_by_month", "renew_product_sales", "reporting_tables_load", "salary_estimate", "write_order_changes",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "tally.jobs" and not name.startswith("_") and name not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_native_and_pruned(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.products_above_avg_price(spark, sf0001))
    assert "ReadSchema: struct<product_id:bigint,name:string,list_price:decimal(19,4)>" in plan


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(jobs.products_ordered_every_month(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2012-01-01)" in plan


@pytest.mark.parametrize("name", ["products_with_most_customers", "territories_below_avg_salespeople", "salespeople_above_avg_sales", "orders_from_top_city", "employees_hired_in_peak_year"])
def test_subquery_reuses_the_shared_aggregate(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in _plan(df)


GROUP_STATISTIC_JOBS = [
    "lines_above_product_avg_quantity",
    "products_above_category_avg_cost",
    "top_reorder_point_per_subcategory",
    "priciest_product_per_vendor",
    "fill_blank_status",
    "employees_above_department_avg_pay",
    "deduplicate_country_years",
]


@pytest.mark.parametrize("name", GROUP_STATISTIC_JOBS)
def test_group_statistics_use_aggregates_not_windows(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "Window" not in plan
    assert "HashAggregate" in plan
