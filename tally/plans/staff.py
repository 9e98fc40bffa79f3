"""Staff reports over employees, their department, pay and quota histories, and persons.

Histories are lists on the employee row, so per-employee questions (several departments, a pay
change in a year, the latest rate) are answered per row without a shuffle; only questions across
employees aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values
from tally.plans.common import in_year, names_of


def _named(employees: DataFrame, person: DataFrame) -> DataFrame:
    return employees.join(names_of(person, "employee_id"), "employee_id")


def hired_in_oldest_employee_month(employee: DataFrame, person: DataFrame) -> DataFrame:
    """Staff hired in a calendar month in which someone with the earliest current birth date was hired.

    Sorted by day of month of the hire date.
    """
    oldest = employee.where(F.col("current_flag") == 1).select(F.min("birth_date")).scalar()
    months = employee.where(F.col("birth_date") == oldest).select(F.month("hire_date").alias("_m"))
    hires = employee.select(F.col("business_entity_id").alias("employee_id"), "hire_date").withColumn(
        "_m", F.month("hire_date")
    )
    chosen = hires.join(months, "_m", "left_semi")
    return (
        _named(chosen, person)
        .select("employee_id", "first_name", "last_name", "hire_date")
        .orderBy(F.dayofmonth("hire_date"))
    )


def employees_in_multiple_departments(employee: DataFrame, person: DataFrame) -> DataFrame:
    """Employees whose department history names more than one distinct department."""
    depts = F.filter(F.col("department_history.department_id"), lambda d: d.isNotNull())
    many = employee.where(F.size(F.array_distinct(depts)) > 1).select(
        F.col("business_entity_id").alias("employee_id")
    )
    return _named(many, person).select("employee_id", "first_name", "last_name")


def employees_hired_in_peak_year(employee: DataFrame, person: DataFrame) -> DataFrame:
    """Employees hired in the year(s) with the most distinct hires; every tied year counts."""
    per_year = employee.groupBy(F.year("hire_date").alias("_y")).agg(
        F.count_distinct("business_entity_id").alias("_hires")
    )
    peak = per_year.where(F.col("_hires") == per_year.select(F.max("_hires")).scalar()).select(
        F.col("_y").alias("_peak")
    )
    hires = employee.select(
        F.col("business_entity_id").alias("employee_id"), F.year("hire_date").alias("_y")
    ).where(F.col("_y").isNotNull())
    # null-safe match against non-NULL years: the same rows as ``=``, without a NOT NULL filter
    # reaching the per-year counts, which stay shared with their maximum
    chosen = hires.join(peak, hires["_y"].eqNullSafe(peak["_peak"]), "left_semi")
    return _named(chosen, person).select("employee_id", "first_name", "last_name")


def with_exact_rounded_mean(df: DataFrame, total: str, count: str, out: str, digits: int = 2) -> DataFrame:
    """Add ``out = round(total / count, digits)`` half away from zero, computed exactly.

    ``total`` is a decimal with 4 places.  Scaled to a whole number it is divided with integer
    division, so no intermediate decimal division rounds first.
    """
    unit = 10 ** (4 - digits)
    scaled = f"cast({total} * 10000 as decimal(38,0))"
    quotient = f"(abs({scaled}) + {unit // 2} * {count}) div ({unit} * {count})"
    signed = f"CASE WHEN {scaled} < 0 THEN -({quotient}) ELSE {quotient} END"
    expr = f"cast({signed} as decimal(38,0)) / {10 ** digits}"
    return df.withColumn(out, F.expr(expr).cast(f"decimal(38,{digits})"))


def employees_above_department_avg_pay(employee: DataFrame, person: DataFrame) -> DataFrame:
    """Latest pay rates above the rounded mean latest rate of the current department.

    Per employee (per row): open department entries and the pay entries at the latest change date.
    Every (open entry, latest rate) combination counts once towards its department's mean.
    Sorted by department, then rate descending.
    """
    latest_date = F.array_max(F.col("pay_history.rate_change_date"))
    latest = F.filter("pay_history", lambda p: p["rate_change_date"] == latest_date)
    open_depts = F.filter("department_history", lambda d: d["end_date"].isNull())
    combos = (
        employee.select(
            F.col("business_entity_id").alias("employee_id"),
            F.explode(open_depts).alias("_d"),
            latest.alias("_latest"),
        )
        .select("employee_id", F.col("_d.department_id").alias("department_id"), F.explode("_latest").alias("_p"))
        .select("employee_id", "department_id", F.col("_p.rate").alias("rate"))
    )
    sums = combos.groupBy("department_id").agg(F.sum("rate").alias("_t"), F.count("rate").alias("_n"))
    means = with_exact_rounded_mean(sums, "_t", "_n", "avg_dep_salary").drop("_t", "_n")
    known = combos.where(F.col("department_id").isNotNull())
    above = join_group_values(known, means, ["department_id"]).where(F.col("rate") > F.col("avg_dep_salary"))
    return (
        _named(above, person)
        .select("employee_id", "first_name", "last_name", "rate", "avg_dep_salary", "department_id")
        .orderBy(F.col("department_id"), F.col("rate").desc())
    )


def employees_by_last_name(person: DataFrame, employee: DataFrame, last_name: str = "Johnson") -> DataFrame:
    """Persons with that last name, ignoring case only, who are employees."""
    staff = employee.select("business_entity_id")
    return (
        person.where(F.lower("last_name") == last_name.lower())
        .select("business_entity_id", "first_name", "last_name")
        .join(staff, "business_entity_id", "left_semi")
    )


def employees_by_department_prefix(employee: DataFrame, person: DataFrame, prefix: str = "P") -> DataFrame:
    """One row per department-history entry whose department name starts with ``prefix`` (any case)."""
    entries = (
        employee.select(
            F.col("business_entity_id").alias("employee_id"), "job_title", F.explode("department_history").alias("_d")
        )
        .where(F.lower(F.col("_d.department_name")).startswith(prefix.lower()))
        .select("employee_id", "job_title", F.col("_d.department_id").alias("department_id"))
    )
    return _named(entries, person).select("employee_id", "first_name", "last_name", "job_title", "department_id")


def employees_with_pay_change_in_year(employee: DataFrame, person: DataFrame, year: int = 2009) -> DataFrame:
    """Employees with a pay entry dated in ``year`` (the starting rate counts), with full names."""
    changed = employee.where(
        F.exists("pay_history", lambda p: in_year(p["rate_change_date"], year))
    ).select(F.col("business_entity_id").alias("employee_id"), "job_title")
    return _named(changed, person).select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "job_title",
    )


def department_staff_by_year(employee: DataFrame, last_year: int = 2014) -> DataFrame:
    """Headcount and mean pay rate per department on 31 December of every year through ``last_year``.

    Each employee's years and rates come from the lists on their own row; only the last count per
    year and department moves data.  Two entries of an employee in one department count once.
    """
    entry_end = F.year(F.date_add("d.end_date", 1)) - 1  # the last year whose 31 December it covers
    spans = (
        employee.select("business_entity_id", "pay_history", F.explode("department_history").alias("d"))
        .withColumn("_from", F.year("d.start_date"))
        .withColumn("_to", F.least(F.coalesce(entry_end, F.lit(last_year)), F.lit(last_year)))
        .where(F.col("_from") <= F.col("_to"))
        .select("*", F.explode(F.sequence("_from", "_to")).alias("year"))
    )
    day = F.make_date("year", F.lit(12), F.lit(31))
    past = F.filter("pay_history", lambda p: p["rate_change_date"] <= day)
    latest = F.array_max(F.transform(past, lambda p: p["rate_change_date"]))
    rates = F.transform(F.filter(past, lambda p: p["rate_change_date"] == latest), lambda p: p["rate"].cast("double"))
    rate = F.aggregate(rates, F.lit(0.0), lambda total, r: total + r) / F.nullif(F.size(rates), F.lit(0))
    return (
        spans.select(
            "business_entity_id", "year", F.col("d.department_id").alias("department_id"),
            F.col("d.department_name").alias("department_name"), rate.alias("rate"),
        )
        .groupBy("year", "department_id", "business_entity_id")
        .agg(F.min("department_name").alias("department_name"), F.max("rate").alias("rate"))
        .groupBy("year", "department_id")
        .agg(
            F.min("department_name").alias("department_name"),
            F.count(F.lit(1)).alias("headcount"),
            F.avg("rate").alias("mean_rate"),
        )
    )


def employment_periods(employee: DataFrame) -> DataFrame:
    """Unbroken periods of employment: department entries that overlap or follow on the next day are one.

    Entries without a start, or ending before it, are left out.  Dates are compared as day numbers, an
    open end being later than any day.  All windows are over one employee's own entries.
    """
    open_end = 2**31 - 1
    entries = (
        employee.select(F.col("business_entity_id").alias("employee_id"), F.explode("department_history").alias("d"))
        .select(
            "employee_id",
            F.col("d.department_id").alias("department_id"),
            F.unix_date("d.start_date").alias("first_day"),
            F.coalesce(F.unix_date("d.end_date"), F.lit(open_end)).alias("last_day"),
        )
        .where(F.col("first_day") <= F.col("last_day"))
    )
    in_order = Window.partitionBy("employee_id").orderBy("first_day")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.col("first_day") - 1 > F.max("last_day").over(earlier)
    periods = (
        entries.withColumn("starts", F.coalesce(gap, F.lit(True)).cast("int"))
        .withColumn("period", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("employee_id", "period")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.count_distinct("department_id").alias("departments"),
        )
    )
    return periods.select(
        "employee_id",
        F.date_from_unix_date("first_day").alias("start_date"),
        F.when(F.col("last_day") < open_end, F.date_from_unix_date("last_day")).alias("end_date"),
        "departments",
        (F.col("first_day") - 1 - F.lag("last_day").over(in_order)).alias("gap_days"),
    )
