"""Declared schemas of the input tables and a lazy accessor over a data folder.

Tables are read with their declared schema, so no file footer is trusted for types and a wrong
file fails loudly instead of silently changing a column type.  Each table is one Parquet dataset
``<folder>/<name>.parquet``.  Column pruning and filter pushdown reach the scan because nothing
here projects or materialises columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MONEY = "decimal(19,4)"

# Declared schemas, as Spark DDL, of every table the jobs read.
SCHEMAS: dict[str, str] = {
    "product": (
        "product_id bigint, name string, product_number string, make_flag boolean, color string, "
        f"list_price {MONEY}, standard_cost {MONEY}, reorder_point int, safety_stock_level int, "
        "subcategory_id bigint, subcategory_name string, category_id bigint, category_name string, "
        "model_id bigint, model_name string, sell_start_date date, sell_end_date date, "
        "stock array<struct<location_id:int, shelf:string, bin:int, quantity:int>>, "
        "modified_at timestamp_ntz"
    ),
    "purchasing_vendor": (
        "vendor_id bigint, account_number string, name string, credit_rating int, preferred boolean, "
        "active boolean, web_url string, "
        f"supplies array<struct<product_id:bigint, average_lead_time:int, standard_price:{MONEY}, "
        "last_receipt_date:date, min_order_qty:int, on_order_qty:int>>, modified_at timestamp_ntz"
    ),
    "territory": (
        "territory_id bigint, name string, country_region_code string, group_name string, "
        f"sales_ytd {MONEY}, sales_last_year {MONEY}, cost_ytd {MONEY}, cost_last_year {MONEY}"
    ),
    "person": (
        "business_entity_id bigint, person_type string, title string, first_name string, "
        "middle_name string, last_name string, suffix string, email_address string, "
        "email_promotion int, modified_at timestamp_ntz"
    ),
    "employee": (
        "business_entity_id bigint, national_id string, login_id string, job_title string, "
        "birth_date date, hire_date date, marital_status string, gender string, salaried_flag int, "
        "vacation_hours int, current_flag int, territory_id bigint, "
        "department_history array<struct<department_id:bigint, department_name:string, "
        "group_name:string, shift_id:int, start_date:date, end_date:date>>, "
        f"pay_history array<struct<rate_change_date:date, rate:{MONEY}, pay_frequency:int>>, "
        f"quota_history array<struct<quota_date:date, sales_quota:{MONEY}>>, "
        "modified_at timestamp_ntz"
    ),
    "customer_account": (
        "customer_id bigint, person_id bigint, store_id bigint, territory_id bigint, "
        "account_number string, modified_at timestamp_ntz"
    ),
    "sales_order": (
        "order_id bigint, revision_number int, order_date date, due_date date, ship_date date, "
        "status int, online_order_flag boolean, purchase_order_number string, customer_id bigint, "
        "salesperson_id bigint, territory_id bigint, "
        "bill_to struct<address_id:bigint, address_line1:string, city:string, state_code:string, "
        "postal_code:string>, ship_to_address_id bigint, ship_method string, "
        f"subtotal {MONEY}, tax_amt {MONEY}, freight {MONEY}, comment string, modified_at timestamp_ntz"
    ),
    "sales_order_line": (
        "line_id bigint, order_id bigint, product_id bigint, order_qty int, "
        f"unit_price {MONEY}, unit_price_discount {MONEY}, special_offer_id int, "
        "carrier_tracking_number string, modified_at timestamp_ntz"
    ),
    "product_review": (
        "review_id bigint, product_id bigint, reviewer_name string, review_date timestamp_ntz, "
        "email_address string, rating int, comments string, modified_at timestamp_ntz"
    ),
    "work_order": (
        "work_order_id bigint, product_id bigint, order_qty int, stocked_qty int, scrapped_qty int, "
        "start_date date, end_date date, due_date date, scrap_reason string, "
        "routing array<struct<operation_sequence:int, location_id:int, scheduled_start_date:date, "
        "actual_start_date:date, actual_end_date:date, actual_resource_hrs:double, "
        f"planned_cost:{MONEY}, actual_cost:{MONEY}>>, qty_adjustments array<bigint>, "
        "modified_at timestamp_ntz"
    ),
    "life_expectancy": (
        "row_id bigint, country string, year int, status string, life_expectancy string, "
        "adult_mortality int, infant_deaths int, percentage_expenditure double, bmi double, "
        "polio int, gdp double, population bigint, schooling double"
    ),
    "salary_survey": (
        "row_id bigint, age double, gender string, education_level string, job_title string, "
        "years_of_experience double, salary double"
    ),
}


# Columns each extract must always fill, and its identifying column (None when rows may repeat).
REQUIRED: dict[str, tuple[list[str], str | None]] = {
    "product": (["product_id", "name", "product_number", "make_flag", "list_price", "standard_cost",
                 "reorder_point", "safety_stock_level", "sell_start_date", "stock", "modified_at"], "product_id"),
    "purchasing_vendor": (["vendor_id", "account_number", "name", "credit_rating", "preferred", "active",
                           "supplies", "modified_at"], "vendor_id"),
    "territory": (["territory_id", "name", "country_region_code", "group_name", "sales_ytd", "sales_last_year",
                   "cost_ytd", "cost_last_year"], "territory_id"),
    "person": (["business_entity_id", "person_type", "first_name", "last_name", "email_promotion", "modified_at"],
               "business_entity_id"),
    "employee": (["business_entity_id", "national_id", "login_id", "job_title", "birth_date", "hire_date",
                  "marital_status", "gender", "salaried_flag", "vacation_hours", "current_flag",
                  "department_history", "pay_history", "quota_history", "modified_at"], "business_entity_id"),
    "customer_account": (["customer_id", "account_number", "modified_at"], "customer_id"),
    "sales_order": (["order_id", "revision_number", "order_date", "due_date", "status", "online_order_flag",
                     "customer_id", "bill_to", "ship_to_address_id", "ship_method", "subtotal", "tax_amt",
                     "freight", "modified_at"], "order_id"),
    "sales_order_line": (["line_id", "order_id", "product_id", "order_qty", "unit_price", "unit_price_discount",
                          "special_offer_id", "modified_at"], None),
    "product_review": (["review_id", "product_id", "reviewer_name", "review_date", "email_address", "rating",
                        "modified_at"], "review_id"),
    "work_order": (["work_order_id", "product_id", "order_qty", "stocked_qty", "scrapped_qty", "start_date",
                    "due_date", "routing", "modified_at"], "work_order_id"),
    "life_expectancy": (["row_id", "country", "year", "status", "life_expectancy", "infant_deaths",
                         "percentage_expenditure"], "row_id"),
    "salary_survey": (["row_id", "job_title"], "row_id"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, d).product``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
