"""Order reports: headers against lines, monthly sales, products bought together, returning customers.

Order lines may be delivered more than once; copies of a line are equal rows and count once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.sources.snapshots import shared_folder

MATCHES = "matches"
NO_LINES = "no lines"


def line_amount() -> Column:
    """``order_qty * unit_price * (1 - unit_price_discount)`` in ten-thousandths of the money unit.

    So four places hold every digit.
    """
    paid_share = ((1 - F.col("unit_price_discount")) * 10000).cast("decimal(23,0)")
    return F.col("order_qty").cast("decimal(10,0)") * F.col("unit_price") * paid_share


def net_sales(amount: Column | None = None) -> Column:
    """Sum of line amounts, rounded half away from zero to four places of the money unit."""
    total = F.sum(line_amount() if amount is None else amount)
    return (F.round(total, 0) * F.lit(Decimal("0.0001"))).cast("decimal(38,4)")


def order_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order's subtotal beside the sum of its lines, with what the comparison says.

    Orders without lines and lines without an order have a row as well.
    """
    priced = lines.select("line_id", "order_id", "order_qty", "unit_price", "unit_price_discount").distinct()
    totals = priced.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), net_sales().alias("line_total"))
    headers = orders.select("order_id", "subtotal", F.lit(True).alias("_header"))
    difference = (F.col("subtotal") - F.col("line_total")).cast("decimal(38,4)")
    return (
        headers.join(totals, "order_id", "full")
        .withColumn("_lines", F.col("line_count").isNotNull())
        .fillna({"line_count": 0})
        .withColumn("line_total", F.coalesce("line_total", F.lit(0).cast("decimal(38,4)")))
        .withColumn("difference", difference)
        .select(
            "order_id",
            "subtotal",
            "line_count",
            "line_total",
            "difference",
            F.when(F.col("_header").isNull(), "no header")
            .when(~F.col("_lines"), NO_LINES)
            .when(F.col("difference") != 0, "differs")
            .otherwise(MATCHES)
            .alias("result"),
        )
    )


def lines_to_review(reconciled: DataFrame, lines: DataFrame) -> DataFrame:
    """The orders that don't match, one row per line; an order without lines has one row.

    Orders without lines are added after an inner join, which Spark can split on either side.
    """
    wrong = reconciled.where(F.col("result") != MATCHES)
    with_lines = wrong.join(lines.distinct(), "order_id")
    return with_lines.unionByName(wrong.where(F.col("result") == NO_LINES), allowMissingColumns=True)


def product_sales_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders, customers, quantity and net sales per month of the order date and product."""
    sold = lines.select(
        "line_id", "order_id", "product_id", "order_qty", "unit_price", "unit_price_discount"
    ).distinct()
    dated = orders.select("order_id", "customer_id", F.trunc("order_date", "month").alias("sales_month"))
    return (
        sold.join(dated, "order_id")
        .groupBy("sales_month", "product_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("order_qty").cast("bigint").alias("total_qty"),
            net_sales().alias("net_sales"),
        )
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that an order contains together, against what chance would give.

    ``lift`` is above 1 when two products meet more often than if customers chose them independently.
    The lines are reduced to one row per order and product before they are paired, so quantities and
    copies add nothing to the join.
    """
    baskets = lines.select("order_id", "product_id").distinct()
    known = baskets.dropna()
    a = known.withColumnRenamed("product_id", "product_a")
    b = known.withColumnRenamed("product_id", "product_b")
    pairs = (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = known.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = lines.select(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
            .alias("lift"),
        )
    )


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers by the year of their first order, and how many of them order in each year since.

    Years in which no customer of a cohort came back are listed with zeros.  Orders are first reduced
    to one row per customer and year.
    """
    yearly = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(F.sum("subtotal").alias("sales"))
    )
    by_customer = yearly.groupBy("customer_id").agg(
        F.min("order_year").alias("cohort_year"), F.collect_list(F.struct("order_year", "sales")).alias("years")
    )
    active = (
        by_customer.select("cohort_year", F.inline("years"))
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("sales").cast("decimal(38,4)").alias("sales"))
    )
    latest = orders.select(F.year(F.max("order_date"))).scalar()
    cohorts = active.groupBy("cohort_year").agg(
        F.map_from_entries(F.collect_list(F.struct("order_year", F.struct("customers", "sales")))).alias("by_year")
    )
    size = F.col("by_year")[F.col("cohort_year")]["customers"]
    found = F.col("by_year")[F.col("order_year")]
    customers = F.coalesce(found["customers"], F.lit(0))
    return cohorts.withColumn("order_year", F.explode(F.sequence("cohort_year", latest))).select(
        "cohort_year",
        "order_year",
        size.alias("cohort_size"),
        customers.alias("active_customers"),
        (customers / size).alias("active_share"),
        F.coalesce(found["sales"], F.lit(0)).cast("decimal(38,4)").alias("total_sales"),
    )


def customer_lifetimes(orders: DataFrame, inactive_days: int = 365) -> DataFrame:
    """Share of customers still ordering after so many days (Kaplan-Meier), one row per day with a loss.

    A customer without an order in the last ``inactive_days`` of the table is lost after their last
    order.  All others have stayed so far: they count among those at risk, but never as lost.  The
    windows run over one row per number of days, so over a few thousand rows at most.
    """
    known = orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    latest = orders.select(F.max("order_date")).scalar()
    stays = (
        known.groupBy("customer_id")
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
        .withColumn("is_lost", F.datediff(latest, "last") > inactive_days)
        .withColumn("days", F.datediff(F.when(F.col("is_lost"), F.col("last")).otherwise(latest), "first"))
    )
    by_days = stays.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("is_lost").alias("lost"))
    at_risk = by_days.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.col("days").desc())))
    staying = F.product(1 - F.col("lost") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.where(F.col("lost") > 0).select("days", "at_risk", "lost", staying.alias("share_staying"))


def sales_with_subtotals(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales, orders and distinct customers by territory, category and month, with every subtotal.

    ``all_...`` marks the columns that a row adds up over, so an unknown territory isn't taken for a total.
    Lines are reduced to one row per order and category before the subtotals multiply them.
    """
    sold = lines.select(
        "line_id", "order_id", "product_id", "order_qty", "unit_price", "unit_price_discount"
    ).distinct()
    headers = orders.select(
        "order_id", "customer_id", "territory_id", F.trunc("order_date", "month").alias("sales_month")
    )
    by_category = (
        sold.join(products.select("product_id", "category_id"), "product_id", "left")
        .groupBy("order_id", "category_id")
        .agg(F.sum(line_amount()).alias("_amount"))
    )
    keys = {"territory_id": "all_territories", "category_id": "all_categories", "sales_month": "all_months"}
    return (
        by_category.join(headers, "order_id")
        .cube(*keys)
        .agg(
            *[(F.grouping(key) == 1).alias(total) for key, total in keys.items()],
            F.count_distinct("order_id").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            net_sales(F.col("_amount")).alias("net_sales"),
        )
    )


def basket_suggestions(lines: DataFrame, orders_per_set: int = 500) -> DataFrame:
    """For a basket of two or more products, a further one that is often in the same order.

    A set of products counts if at least one order in ``orders_per_set`` contains it.  A frequent-pattern
    tree finds the sets without pairing up the products of an order.  Every part of a frequent set is
    frequent too, so the orders that contain only the basket are found among the sets.
    """
    contents = lines.where(F.col("order_id").isNotNull()).select("order_id", "product_id").distinct()
    baskets = contents.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    shared_folder(lines.sparkSession)  # the checkpoints need it
    baskets = baskets.checkpoint()
    n = baskets.count()
    needed = max(-(-n // orders_per_set), 1)
    # Half an order below the bound, so that rounding can't move it.
    model = FPGrowth(minSupport=(needed - 0.5) / max(n, 1)).fit(baskets.select("items"))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders")).checkpoint()
    rules = (
        sets.where(F.size("items") >= 3)
        .select("items", F.col("orders").alias("orders_with_all"), F.explode("items").alias("suggested_product"))
        .withColumn("basket", F.array_remove("items", F.col("suggested_product")))
    )
    return (
        rules.join(sets.select(F.col("items").alias("basket"), F.col("orders").alias("_basket")), "basket")
        .join(
            sets.where(F.size("items") == 1).select(
                F.col("items")[0].alias("suggested_product"), F.col("orders").alias("_product")
            ),
            "suggested_product",
        )
        .withColumn("confidence", F.col("orders_with_all") / F.col("_basket"))
        .select(
            "basket", "suggested_product", "orders_with_all", "confidence",
            (F.col("confidence") * n / F.col("_product")).alias("lift"),
        )
    )
