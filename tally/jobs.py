"""Runnable jobs: each reads the tables of a data folder and returns the result DataFrame.

Every function here takes ``(spark, data_dir)`` plus the report's parameters (defaults are the
standard values) and is a thin reader around a function of DataFrames in ``tally.plans``.  Jobs
that persist results write new folders under the cluster's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.deliveries import delivery_changes
from tally.plans import (
    extracts,
    orders,
    panel,
    persons,
    production,
    products,
    purchasing,
    reviews,
    salary_model,
    sales,
    staff,
    survey,
    trend_bootstrap,
)
from tally.sources.snapshots import (
    committed_children,
    fresh_folder,
    path_exists,
    resume_or_write,
    state_of,
    write_snapshot,
)
from tally.sources.tables import SCHEMAS, Tables, read_table, table_path

log = logging.getLogger("tally.jobs")

# --- deliveries -------------------------------------------------------------------------------


def extract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, rule and column: rows breaking the extract's promises (0 when all hold)."""
    return extracts.extract_checks_report(spark, data_dir)


# --- products ---------------------------------------------------------------------------------


def products_above_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_above_avg_price(Tables(spark, data_dir).product)


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_never_ordered(t.product, t.sales_order_line)


def top_reorder_point_per_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.top_reorder_point_per_subcategory(Tables(spark, data_dir).product)


def models_with_many_products(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    return products.models_with_many_products(Tables(spark, data_dir).product, more_than)


def top_categories_by_product_count(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return products.top_categories_by_product_count(Tables(spark, data_dir).product, k)


def categories_above_avg_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.categories_above_avg_product_count(Tables(spark, data_dir).product)


def products_above_category_avg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.products_above_category_avg_cost(Tables(spark, data_dir).product)


def second_priciest_per_subcategory(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return products.second_priciest_per_subcategory(Tables(spark, data_dir).product, n)


def expensive_products_unsold_last_year(
    spark: SparkSession, data_dir: str, as_of: dt.date | None = None
) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.expensive_products_unsold_last_year(t.product, t.sales_order, t.sales_order_line, as_of)


def top_products_by_quantity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.top_products_by_quantity(t.sales_order_line, t.product, k)


def lines_above_product_avg_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.lines_above_product_avg_quantity(Tables(spark, data_dir).sales_order_line)


def products_by_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_by_review_count(t.product_review, t.product)


def products_with_most_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_with_most_customers(t.sales_order_line, t.sales_order, t.product)


def products_ordered_every_month(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_ordered_every_month(t.sales_order_line, t.sales_order, t.product, year)


def products_sold_every_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_sold_every_year(t.sales_order_line, t.sales_order, t.product)


def products_ordered_in_bulk(spark: SparkSession, data_dir: str, min_qty: int = 20) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_ordered_in_bulk(t.sales_order_line, t.product, min_qty)


def products_at_subcategory_min_price(spark: SparkSession, data_dir: str, subcategory_id: int = 12) -> DataFrame:
    return products.products_at_subcategory_min_price(Tables(spark, data_dir).product, subcategory_id)


def products_sold_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_sold_below_cost(t.sales_order_line, t.product)


def products_sold_under_threshold(spark: SparkSession, data_dir: str, threshold: float = 100) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.products_sold_under_threshold(t.sales_order_line, t.product, threshold)


def lines_sold_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.lines_sold_below_cost(t.sales_order_line, t.product)


def product_stock_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_stock_by_location(Tables(spark, data_dir).product)


def reorder_plan(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.reorder_plan(t.product, t.purchasing_vendor, as_of)


# --- purchasing -------------------------------------------------------------------------------


def vendors_of_sold_out_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchasing.vendors_of_sold_out_products(t.product, t.purchasing_vendor)


def vendors_by_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchasing.vendors_by_distinct_products(Tables(spark, data_dir).purchasing_vendor)


def priciest_product_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchasing.priciest_product_per_vendor(t.purchasing_vendor, t.product)


# --- sales ------------------------------------------------------------------------------------


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.customers_without_orders(t.customer_account, t.sales_order, t.person)


def territories_below_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.territories_below_avg_sales(Tables(spark, data_dir).territory)


def salespeople_above_avg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.salespeople_above_avg_sales(t.sales_order, t.person)


def territories_below_avg_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.territories_below_avg_salespeople(t.sales_order, t.territory)


def orders_from_top_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_from_top_city(Tables(spark, data_dir).sales_order)


def sales_vs_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.sales_vs_quota(t.sales_order, t.employee)


def territory_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.territory_yearly_sales(t.sales_order, t.territory)


def employees_who_sold_product(spark: SparkSession, data_dir: str, product_number: str = "BK-M68B-42") -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.employees_who_sold_product(t.product, t.sales_order_line, t.sales_order, t.person, product_number)


def order_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.order_line_duplicates(Tables(spark, data_dir).sales_order_line)


def order_line_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the order-line extract with one row per line id to a new folder and return it."""
    lines = read_table(spark, data_dir, "sales_order_line")
    path = out_dir or fresh_folder(spark, "order_line_dedup")
    source = state_of(spark, table_path(data_dir, "sales_order_line"))
    written, path = resume_or_write(spark, path, lambda: sales.order_line_dedup(lines), source)
    dropped = lines.count() - written.count()  # both counts come from Parquet metadata
    log.info("order_line_dedup: %d re-delivered copies dropped, written to %s", dropped, path)
    return written


def order_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare every order with its lines; orders that don't match are also written with their lines.

    ``out_dir`` (a new folder if not given) gets the comparison in ``orders`` and the orders to look
    into in ``quarantine``.  The number of orders per result is logged.
    """
    t = Tables(spark, data_dir)
    out = out_dir or fresh_folder(spark, "order_reconciliation")
    source = state_of(spark, table_path(data_dir, "sales_order")) + state_of(spark, table_path(data_dir, "sales_order_line"))
    compared, _ = resume_or_write(
        spark, f"{out}/orders", lambda: orders.order_reconciliation(t.sales_order, t.sales_order_line), source
    )
    _, quarantine = resume_or_write(
        spark, f"{out}/quarantine", lambda: orders.lines_to_review(compared, t.sales_order_line), source
    )
    found = {r["result"]: r["count"] for r in compared.groupBy("result").count().collect()}
    log.info("order_reconciliation: %s; orders that don't match are in %s", found, quarantine)
    return compared


def product_sales_by_month(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly sales per product to a new folder, one part per month, and return them."""
    t = Tables(spark, data_dir)
    _log_lines_without_order(t.sales_order, t.sales_order_line)
    return _write_months(spark, orders.product_sales_by_month(t.sales_order, t.sales_order_line), out_dir)


def renew_product_sales(
    spark: SparkSession,
    kept: DataFrame,
    all_orders: DataFrame,
    all_lines: DataFrame,
    new_orders: DataFrame,
    new_lines: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Bring the monthly sales ``kept`` up to date with a delivery, write them to a new folder and return them.

    ``all_orders`` and ``all_lines`` hold everything delivered so far, the new rows included.  Only the
    months of the new orders, and of the orders that new lines belong to, are worked out again; the others
    are copied.  The old folder stays as it is, so reports that still read it aren't disturbed.
    """
    _log_lines_without_order(all_orders, new_lines)
    touched = new_orders.select("order_id").union(new_lines.select("order_id")).distinct()
    month = F.trunc("order_date", "month")
    months = all_orders.join(touched, "order_id", "left_semi").select(month.alias("sales_month")).distinct()
    renewed = orders.product_sales_by_month(
        all_orders.join(months, month == F.col("sales_month"), "left_semi"), all_lines
    )
    return _write_months(spark, kept.join(months, "sales_month", "left_anti").unionByName(renewed), out_dir)


def _log_lines_without_order(all_orders: DataFrame, lines: DataFrame) -> None:
    lost = lines.join(all_orders.select("order_id"), "order_id", "left_anti").select("line_id").distinct()
    log.info("product_sales_by_month: %d lines without their order are left out", lost.count())


def _write_months(spark: SparkSession, sales_by_month: DataFrame, out_dir: str | None) -> DataFrame:
    path = out_dir or fresh_folder(spark, "product_sales_by_month")
    return write_snapshot(sales_by_month.repartition("sales_month"), path, ["sales_month"])


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.products_bought_together(Tables(spark, data_dir).sales_order_line)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_retention(Tables(spark, data_dir).sales_order)


def write_order_changes(
    spark: SparkSession, old: DataFrame, new: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Write what changed between two deliveries of the order headers to a new folder, and return it.

    ``apply_changes`` brings a table that holds the old delivery up to date from that folder.
    """
    path = out_dir or fresh_folder(spark, "order_changes")
    changes = write_snapshot(delivery_changes(old, new, "order_id"), path)
    found = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    log.info("order changes: %s; written to %s", found, path)
    return changes


def customer_lifetimes(spark: SparkSession, data_dir: str, inactive_days: int = 365) -> DataFrame:
    return orders.customer_lifetimes(Tables(spark, data_dir).sales_order, inactive_days)


def sales_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.sales_with_subtotals(t.sales_order, t.sales_order_line, t.product)


def basket_suggestions(spark: SparkSession, data_dir: str, orders_per_set: int = 500) -> DataFrame:
    return orders.basket_suggestions(Tables(spark, data_dir).sales_order_line, orders_per_set)


def quota_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.quota_progress(t.sales_order, t.employee)


def persons_entered_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = Tables(spark, data_dir).person.withColumnRenamed("business_entity_id", "entry_id")
    return persons.persons_entered_twice(entries)


# --- staff ------------------------------------------------------------------------------------


def hired_in_oldest_employee_month(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.hired_in_oldest_employee_month(t.employee, t.person)


def employees_in_multiple_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_in_multiple_departments(t.employee, t.person)


def employees_hired_in_peak_year(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_hired_in_peak_year(t.employee, t.person)


def employees_above_department_avg_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_above_department_avg_pay(t.employee, t.person)


def employees_by_last_name(spark: SparkSession, data_dir: str, last_name: str = "Johnson") -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_by_last_name(t.person, t.employee, last_name)


def employees_by_department_prefix(spark: SparkSession, data_dir: str, prefix: str = "P") -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_by_department_prefix(t.employee, t.person, prefix)


def employees_with_pay_change_in_year(spark: SparkSession, data_dir: str, year: int = 2009) -> DataFrame:
    t = Tables(spark, data_dir)
    return staff.employees_with_pay_change_in_year(t.employee, t.person, year)


def department_staff_by_year(spark: SparkSession, data_dir: str, last_year: int = 2014) -> DataFrame:
    return staff.department_staff_by_year(Tables(spark, data_dir).employee, last_year)


def employment_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return staff.employment_periods(Tables(spark, data_dir).employee)


# --- production and reviews -------------------------------------------------------------------


def work_orders_with_matching_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.work_orders_with_matching_routing(Tables(spark, data_dir).work_order)


def adjustments_keep_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.adjustments_keep_odd(Tables(spark, data_dir).work_order)


def adjustments_last_element(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.adjustments_last_element(Tables(spark, data_dir).work_order)


def adjustments_sum_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.adjustments_sum_negative(Tables(spark, data_dir).work_order)


def adjustments_sum_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.adjustments_sum_positive(Tables(spark, data_dir).work_order)


def adjustments_have_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return production.adjustments_have_duplicates(Tables(spark, data_dir).work_order)


def review_capitalized_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_capitalized_words(Tables(spark, data_dir).product_review)


# --- panel cleaning ---------------------------------------------------------------------------


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "life_expectancy")


def scan_table(spark: SparkSession, data_dir: str, name: str = "life_expectancy") -> DataFrame:
    """Every row and column of one table, read with its declared schema."""
    return read_table(spark, data_dir, name)


def delete_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.delete_surplus_rows(_panel(spark, data_dir))


def fill_blank_status_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.fill_blank_status_by_update(_panel(spark, data_dir))


def country_year_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.country_year_duplicates(_panel(spark, data_dir))


def country_year_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.country_year_surplus_rows(_panel(spark, data_dir))


def deduplicate_country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.deduplicate_country_years(_panel(spark, data_dir))


def blank_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.blank_status_rows(_panel(spark, data_dir))


def blank_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.blank_value_rows(_panel(spark, data_dir))


def status_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.status_values(_panel(spark, data_dir))


def countries_with_status(spark: SparkSession, data_dir: str, label: str = "Developing") -> DataFrame:
    return panel.countries_with_status(_panel(spark, data_dir), label)


def fill_blank_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.fill_blank_status(_panel(spark, data_dir))


def interpolation_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.interpolation_preview(_panel(spark, data_dir))


def countries_with_conflicting_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.countries_with_conflicting_status(_panel(spark, data_dir))


def unfilled_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.unfilled_life_expectancy(_panel(spark, data_dir))


def interpolation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.interpolation_accuracy(_panel(spark, data_dir))


def interpolate_life_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    deduplicated = panel.deduplicate_country_years(_panel(spark, data_dir))
    return panel.interpolate_life_expectancy(deduplicated).select("row_id", "country", "year", "life_expectancy")


def clean_life_expectancy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cleaning job: report, clean as one plan, write to a new folder, return it.

    The result depends only on the input.  Rerun with the same ``out_dir`` after a stop, it returns
    the panel an earlier run committed there, or writes it again beside an unfinished folder.
    """
    raw = _panel(spark, data_dir)
    report = panel.cleaning_report(raw).first()
    log.info("life_expectancy before cleaning: %s", report.asDict() if report else {})
    path = out_dir or fresh_folder(spark, "clean_life_expectancy")
    source = state_of(spark, table_path(data_dir, "life_expectancy"))
    return resume_or_write(spark, path, lambda: panel.clean_panel(raw), source)[0]


def upsert_panel_batches(spark: SparkSession, table_root: str, batches: list[tuple[str, DataFrame]]) -> DataFrame:
    """Add each ``(batch_id, rows)`` to the panel table kept under ``table_root`` and return the table.

    A batch is written as it came to a folder of its own, so its cost follows its own size.  The row that
    stays per key is chosen on reading.  A batch already added (for instance replayed after a stop) is
    skipped; rows that a stopped attempt left in its folder are copies, which don't count.
    """
    for batch_id, rows in batches:
        folder = f"{table_root}/batch={batch_id}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            rows.write.mode("append").parquet(folder)
    folders = [f"{table_root}/{name}" for name in committed_children(spark, table_root)]
    schema = SCHEMAS["life_expectancy"]
    kept = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return panel.lowest_row_per_key(kept)


# --- salary survey ----------------------------------------------------------------------------


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "salary_survey")


def salary_head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return survey.salary_head_rows(_survey(spark, data_dir), n)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.profile_columns(_survey(spark, data_dir))


def profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.profile_distinct_counts(_survey(spark, data_dir))


def approx_profile_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.approx_profile_distinct_counts(_survey(spark, data_dir))


def salary_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.salary_summary_stats(_survey(spark, data_dir))


def salary_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.salary_by_job_title(_survey(spark, data_dir))


def salary_estimate(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Estimate every answer's salary, to fill missing ones and show implausible ones.

    Every fifth answer is held out from learning, and the error on those is logged.  The model is saved
    to ``model_dir`` (a new folder if not given), so ``PipelineModel.load`` can estimate later answers.
    """
    answers = _survey(spark, data_dir).withColumn("held_out", F.pmod("row_id", F.lit(5)) == 0)
    model = salary_model.fit(answers.where(~F.col("held_out")))
    path = model_dir or fresh_folder(spark, "salary_model")
    model.save(path)
    estimates = salary_model.estimate(answers, model).select("row_id", "salary", "estimated_salary", "held_out")
    error = F.abs(F.col("estimated_salary") - F.col("salary"))
    missed = estimates.where("held_out").agg(F.percentile_approx(error, 0.5)).first()[0]
    log.info("salary_estimate: median error %s on held-out answers; model saved to %s", missed, path)
    return estimates


def segment_median(
    spark: SparkSession, data_dir: str, job_title: str = "Data Analyst", education_level: str = "Bachelor's"
) -> DataFrame:
    return survey.segment_median(_survey(spark, data_dir), job_title, education_level)


def education_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.education_value_counts(_survey(spark, data_dir))


def standardize_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.standardize_education(_survey(spark, data_dir))


def education_counts_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.education_counts_standardized(_survey(spark, data_dir))


def age_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.age_bins(_survey(spark, data_dir))


def age_bin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.age_bin_counts(_survey(spark, data_dir))


def experience_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.experience_box_stats(_survey(spark, data_dir))


def experience_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.experience_box_outliers(_survey(spark, data_dir))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.approx_box_stats(_survey(spark, data_dir))


def experience_salary_density(
    spark: SparkSession, data_dir: str, x_step: float = 1.0, y_step: float = 10000.0
) -> DataFrame:
    return survey.experience_salary_density(_survey(spark, data_dir), x_step, y_step)


def experience_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.experience_salary_trend(_survey(spark, data_dir))


def experience_salary_trend_band(
    spark: SparkSession, data_dir: str, level: float = 0.95, points: int = 100
) -> DataFrame:
    return survey.experience_salary_trend_band(_survey(spark, data_dir), level, points)


def salary_trend_bootstrap_band(
    spark: SparkSession, data_dir: str, level: float = 0.95, points: int = 100, resamples: int = 1000
) -> DataFrame:
    """The salary trend with a band from resampled answers, which holds where salaries scatter unevenly."""
    return trend_bootstrap.salary_trend_bootstrap_band(_survey(spark, data_dir), level, points, resamples)


def experience_range_label(spark: SparkSession, data_dir: str, low: float = 10.0, high: float = 50.0) -> DataFrame:
    return survey.experience_range_label(_survey(spark, data_dir), low, high)
