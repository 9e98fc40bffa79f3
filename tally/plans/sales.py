"""Sales reports over customers, order headers, order lines, territories and quotas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.relational import above_global_mean, join_group_values, not_in
from tally.plans.common import latest_entries, names_of


def customers_without_orders(customer_account: DataFrame, sales_order: DataFrame, person: DataFrame) -> DataFrame:
    """Accounts on no order (``NOT IN``), named by the person whose id equals the customer id."""
    idle = not_in(customer_account.select("customer_id"), "customer_id", sales_order, "customer_id")
    return idle.join(names_of(person, "customer_id"), "customer_id").select(
        "customer_id", "first_name", "last_name"
    )


def territories_below_avg_sales(territory: DataFrame) -> DataFrame:
    """Territories whose last-year sales are strictly below the mean over all territories."""
    return above_global_mean(territory, "sales_last_year", strict_below=True)


def salesperson_totals(sales_order: DataFrame) -> DataFrame:
    """Summed subtotal per salesperson; orders without a salesperson are left out."""
    return (
        sales_order.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id")
        .agg(F.sum("subtotal").cast("decimal(38,4)").alias("total_sales"))
    )


def salespeople_above_avg_sales(sales_order: DataFrame, person: DataFrame) -> DataFrame:
    """Salespeople whose total exceeds the mean of all salesperson totals; largest first.

    The mean is taken over the totals before the name join, so a salesperson without a person
    row still counts towards it.
    """
    best = above_global_mean(salesperson_totals(sales_order), "total_sales")
    return (
        best.join(names_of(person, "salesperson_id"), "salesperson_id")
        .select("salesperson_id", "first_name", "last_name", "total_sales")
        .orderBy(F.col("total_sales").desc())
    )


def territories_below_avg_salespeople(sales_order: DataFrame, territory: DataFrame) -> DataFrame:
    """Territory groups with fewer salesperson-handled orders than the mean over the groups.

    Orders without a territory form one group; it counts towards the mean but never joins.  The
    names are joined with a null-safe equality against non-NULL territory ids, which matches the
    same rows as ``=``; a plain ``=`` would make Spark push ``territory_id IS NOT NULL`` below the
    group aggregate, so the aggregate the mean reads would differ and be computed twice.
    """
    groups = sales_order.groupBy("territory_id").agg(F.count("salesperson_id").alias("sales_people"))
    low = above_global_mean(groups, "sales_people", strict_below=True)
    names = territory.where(F.col("territory_id").isNotNull()).select(F.col("territory_id").alias("_tid"), "name")
    return (
        low.join(names, low["territory_id"].eqNullSafe(names["_tid"]))
        .select("territory_id", "name", "sales_people")
        .orderBy(F.col("sales_people").desc())
    )


def orders_from_top_city(sales_order: DataFrame) -> DataFrame:
    """Orders billed to the city (compared in lower case) with the most orders; every tie wins."""
    keyed = sales_order.select("order_id", "customer_id", F.col("bill_to.city").alias("city")).withColumn(
        "_city", F.lower("city")
    )
    counts = keyed.groupBy("_city").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.where(F.col("_n") == counts.select(F.max("_n")).scalar()).select(F.col("_city").alias("_top"))
    # NULL cities are removed on the order side and matched null-safely, which selects the same
    # orders as ``IN``; it keeps a NOT NULL filter out of the city counts, so the counts behind
    # the maximum and behind the winners stay one plan that Spark computes once.
    known = keyed.where(F.col("_city").isNotNull())
    return known.join(top, known["_city"].eqNullSafe(top["_top"]), "left_semi").select("order_id", "customer_id", "city")


def sales_vs_quota(sales_order: DataFrame, employee: DataFrame) -> DataFrame:
    """Yearly sales minus yearly quota per salesperson, for years having both; by person, year.

    Both sides are aggregated to one row per (person, year) before the join.
    """
    sales = (
        sales_order.where(F.col("salesperson_id").isNotNull())
        .groupBy("salesperson_id", F.year("order_date").alias("sales_year"))
        .agg(F.sum("subtotal").alias("_sales"))
    )
    quota = (
        employee.select(F.col("business_entity_id").alias("salesperson_id"), F.explode("quota_history").alias("_q"))
        .groupBy("salesperson_id", F.year("_q.quota_date").alias("sales_year"))
        .agg(F.sum("_q.sales_quota").alias("_quota"))
    )
    return (
        sales.join(quota, ["salesperson_id", "sales_year"])
        .select(
            "salesperson_id",
            F.col("sales_year").cast("int"),
            F.col("_quota").cast("decimal(38,4)").alias("sales_quota"),
            (F.col("_sales") - F.col("_quota")).cast("decimal(38,4)").alias("amt_above_or_below_quota"),
        )
        .orderBy("salesperson_id", "sales_year")
    )


def quota_progress(sales_order: DataFrame, employee: DataFrame) -> DataFrame:
    """Every salesperson's order with the quota and pay rate then in force, and the sales made towards it.

    Quotas of one date are added up, rates of one date averaged.  Orders are first summed per salesperson
    and day, so the running total only orders days, however many orders one salesperson took.
    """
    handled = sales_order.where(F.col("salesperson_id").isNotNull()).select(
        "order_id", "salesperson_id", "order_date", "subtotal"
    )
    days = handled.groupBy("salesperson_id", "order_date").agg(F.sum("subtotal").alias("_sales"))
    histories = employee.select(F.col("business_entity_id").alias("salesperson_id"), "quota_history", "pay_history")
    day, quotas, rates = F.col("order_date"), F.col("_quotas"), F.col("_rates")

    def total(entries: Column, field: str) -> Column:
        zero = F.lit(0).cast("decimal(38,4)")
        return F.aggregate(entries, zero, lambda acc, e: (acc + e[field]).cast("decimal(38,4)"))

    towards = Window.partitionBy("salesperson_id", "quota_date").orderBy("order_date")
    progress = (
        join_group_values(days, histories, ["salesperson_id"], "left")
        .withColumn("_quotas", latest_entries(F.col("quota_history"), day, "quota_date", "sales_quota"))
        .withColumn("_rates", latest_entries(F.col("pay_history"), day, "rate_change_date", "rate"))
        .withColumn("quota_date", F.get(quotas, F.lit(0))["quota_date"])
        .select(
            "salesperson_id",
            "order_date",
            "quota_date",
            F.when(F.size(quotas) > 0, total(quotas, "sales_quota")).alias("sales_quota"),
            F.when(F.col("quota_date").isNotNull(), F.sum("_sales").over(towards).cast("decimal(38,4)"))
            .alias("sales_so_far"),
            F.when(F.size(rates) > 0, total(rates, "rate").cast("double") / F.size(rates)).alias("rate"),
        )
    )
    return join_group_values(handled, progress, ["salesperson_id", "order_date"]).select(
        "order_id", "salesperson_id", "order_date", "quota_date", "sales_quota", "sales_so_far", "rate"
    )


def territory_yearly_sales(sales_order: DataFrame, territory: DataFrame) -> DataFrame:
    """Yearly sales per territory, and one total per territory group.

    ``salesperson_sales`` counts only orders with a salesperson, which quotas measure.  Orders without
    a known territory have no name and no group, but a total of their own.
    """
    handled = F.when(F.col("salesperson_id").isNotNull(), F.col("subtotal")).otherwise(0)
    sums = sales_order.groupBy(F.year("order_date").alias("sales_year"), "territory_id").agg(
        F.sum("subtotal").cast("decimal(38,4)").alias("total_sales"),
        F.sum(handled).cast("decimal(38,4)").alias("salesperson_sales"),
    )
    names = territory.select("territory_id", F.col("name").alias("territory_name"), "group_name")
    rows = sums.join(names, "territory_id", "left").withColumn("is_group_total", F.lit(False))
    totals = rows.groupBy("sales_year", "group_name").agg(
        *[F.sum(c).cast("decimal(38,4)").alias(c) for c in ("total_sales", "salesperson_sales")],
        F.lit(True).alias("is_group_total"),
    )
    return rows.unionByName(totals, allowMissingColumns=True).select(
        "sales_year", "group_name", "territory_id", "territory_name", "is_group_total", "total_sales", "salesperson_sales"
    )


def employees_who_sold_product(
    product: DataFrame,
    lines: DataFrame,
    sales_order: DataFrame,
    person: DataFrame,
    product_number: str = "BK-M68B-42",
) -> DataFrame:
    """Distinct names of salespeople on orders containing a product with ``product_number``.

    Four nested memberships, innermost first: product -> order lines -> orders -> persons.  The
    number is matched ignoring case.
    """
    wanted = product.where(F.lower("product_number") == product_number.lower()).select("product_id")
    orders = lines.select("order_id", "product_id").join(wanted, "product_id", "left_semi").select("order_id").distinct()
    sellers = (
        sales_order.select("order_id", F.col("salesperson_id").alias("business_entity_id"))
        .join(orders, "order_id", "left_semi")
        .where(F.col("business_entity_id").isNotNull())
        .select("business_entity_id")
        .distinct()
    )
    return (
        person.select("business_entity_id", "first_name", "last_name")
        .join(sellers, "business_entity_id", "left_semi")
        .select("first_name", "last_name")
        .distinct()
    )


def order_line_duplicates(lines: DataFrame) -> DataFrame:
    """Line ids carried by more than one row of the extract, with their number of rows."""
    return (
        lines.groupBy("line_id")
        .agg(F.min("order_id").alias("order_id"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def order_line_dedup(lines: DataFrame) -> DataFrame:
    """One row per line id.

    Copies of a line id are equal in every column, so removing repeated whole rows leaves exactly
    one row per line id.  ``distinct()`` runs as a hash aggregate over the row, reduced map-side;
    picking a first row per key (``dropDuplicates``) would need a sort aggregate instead.
    """
    return lines.distinct()
