"""Scheduled jobs that run many reports at once and persist each result.

``business_report_batch`` runs the 37 product, sales, purchasing and staff reports and writes each
to its own folder; ``salary_survey_report`` runs the survey statistics from the delivered CSV.
Reports are submitted from a small thread pool, so the scheduler overlaps their (mostly small)
jobs instead of running them one after another.  Each returns a manifest: one row per report with
its folder and row count (taken from the written Parquet footers, not by recomputing).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally import jobs
from tally.plans import products, survey
from tally.plans.flat_tables import flat_tables
from tally.sources.csv_files import read_survey_csv
from tally.sources.snapshots import fresh_folder, resume_or_write, state_of
from tally.sources.tables import SCHEMAS, Tables

# The report queries of the batch, in the order the report book lists them.
BUSINESS_REPORTS: list[str] = [
    "products_above_avg_price",
    "territories_below_avg_sales",
    "customers_without_orders",
    "products_never_ordered",
    "vendors_of_sold_out_products",
    "top_reorder_point_per_subcategory",
    "models_with_many_products",
    "top_categories_by_product_count",
    "hired_in_oldest_employee_month",
    "expensive_products_unsold_last_year",
    "top_products_by_quantity",
    "lines_above_product_avg_quantity",
    "vendors_by_distinct_products",
    "products_by_review_count",
    "salespeople_above_avg_sales",
    "products_with_most_customers",
    "territories_below_avg_salespeople",
    "categories_above_avg_product_count",
    "products_ordered_every_month",
    "employees_in_multiple_departments",
    "employees_hired_in_peak_year",
    "products_above_category_avg_cost",
    "orders_from_top_city",
    "second_priciest_per_subcategory",
    "priciest_product_per_vendor",
    "products_sold_every_year",
    "employees_above_department_avg_pay",
    "products_ordered_in_bulk",
    "products_at_subcategory_min_price",
    "employees_by_last_name",
    "employees_by_department_prefix",
    "work_orders_with_matching_routing",
    "employees_with_pay_change_in_year",
    "products_sold_below_cost",
    "products_sold_under_threshold",
    "sales_vs_quota",
    "employees_who_sold_product",
]

MANIFEST_SCHEMA = "report string, rows bigint, path string"


def write_all(
    spark: SparkSession, results: dict[str, Callable[[], DataFrame]], out_dir: str, source: str, workers: int = 8
) -> DataFrame:
    """Build and write every result to ``out_dir/<name>`` concurrently; return the manifest.

    Resumable: a result already committed in ``out_dir`` (by an earlier run that stopped) is kept
    and not recomputed; one whose folder was left unfinished is written to a fresh attempt folder
    ``<name>@<attempt>`` beside it, so nothing is ever deleted.
    """

    def run(name: str) -> tuple[str, int, str]:
        written, path = resume_or_write(spark, f"{out_dir}/{name}", results[name], source)
        return name, written.count(), path

    with ThreadPoolExecutor(max_workers=workers) as pool:
        manifest = list(pool.map(run, results))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def business_report_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Run all business reports over ``data_dir`` and write each to its own folder.

    The report on last year's sales looks back from ``as_of``, by default today.

    The join of order lines to order headers, which four product reports need, is computed once
    and kept as a snapshot (``_shared/sold_lines``); those reports read it instead of joining again.
    """
    out = out_dir or fresh_folder(spark, "business_report_batch")
    t = Tables(spark, data_dir)
    as_of = as_of or dt.date.today()
    source = state_of(spark, data_dir, as_of)
    sold, _ = resume_or_write(spark, f"{out}/_shared/sold_lines", lambda: products.sold_lines(t.sales_order_line, t.sales_order), source)
    shared: dict[str, Callable[[], DataFrame]] = {
        "expensive_products_unsold_last_year": lambda: products.expensive_products_unsold_last_year(
            t.product, t.sales_order, sold, as_of
        ),
        "products_with_most_customers": lambda: products.products_with_most_customers(sold, t.sales_order, t.product),
        "products_ordered_every_month": lambda: products.products_ordered_every_month(sold, t.sales_order, t.product),
        "products_sold_every_year": lambda: products.products_sold_every_year(sold, t.sales_order, t.product),
    }
    reports = {
        name: shared.get(name, lambda f=getattr(jobs, name): f(spark, data_dir)) for name in BUSINESS_REPORTS
    }
    return write_all(spark, reports, out, source)


def reporting_tables_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nested extracts as 20 flat tables, each to its own folder, and return their row counts.

    A rerun with the same ``out_dir`` and input keeps the tables that are finished and writes the rest.
    """
    t = Tables(spark, data_dir)
    flat = flat_tables({name: getattr(t, name) for name in SCHEMAS if name not in ("life_expectancy", "salary_survey")})
    written = write_all(
        spark,
        {name: lambda table=table: table for name, table in flat.items()},
        out_dir or fresh_folder(spark, "reporting_tables"),
        state_of(spark, data_dir),
    )
    return written.select(F.col("report").alias("table_name"), F.col("rows").alias("row_count"))


def salary_survey_report(
    spark: SparkSession, csv_path: str, out_dir: str | None = None, multi_line: bool = False
) -> DataFrame:
    """The survey job: load the CSV, keep it as Parquet, then profile, summarise, recode, bin,
    box-plot and fit the salary trend, writing each table to its own folder.

    ``multi_line`` allows line breaks inside quoted texts (see ``read_survey_csv``)."""
    out = out_dir or fresh_folder(spark, "salary_survey_report")
    source = state_of(spark, csv_path, multi_line)
    loaded, _ = resume_or_write(spark, f"{out}/survey", lambda: read_survey_csv(spark, csv_path, multi_line=multi_line), source)
    sections: dict[str, Callable[[], DataFrame]] = {
        "profile_columns": lambda: survey.profile_columns(loaded),
        "profile_distinct_counts": lambda: survey.profile_distinct_counts(loaded),
        "salary_summary_stats": lambda: survey.salary_summary_stats(loaded),
        "segment_median": lambda: survey.segment_median(loaded),
        "education_value_counts": lambda: survey.education_value_counts(loaded),
        "education_counts_standardized": lambda: survey.education_counts_standardized(loaded),
        "age_bin_counts": lambda: survey.age_bin_counts(loaded),
        "experience_box_stats": lambda: survey.experience_box_stats(loaded),
        "experience_box_outliers": lambda: survey.experience_box_outliers(loaded),
        "experience_salary_density": lambda: survey.experience_salary_density(loaded),
        "experience_salary_trend": lambda: survey.experience_salary_trend(loaded),
        "experience_salary_trend_band": lambda: survey.experience_salary_trend_band(loaded),
    }
    return write_all(spark, sections, out, source)
