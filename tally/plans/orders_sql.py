"""Expected results as SQL (DuckDB dialect) for the order reports."""

ORDER_RECONCILIATION = """
WITH l AS (
  SELECT order_id, count(*) AS line_count,
         CAST(round(sum(CAST(order_qty * unit_price AS DECIMAL(28,4)) * CAST(1 - unit_price_discount AS DECIMAL(10,4))), 4)
              AS DECIMAL(38,4)) AS line_total
  FROM (SELECT DISTINCT line_id, order_id, order_qty, unit_price, unit_price_discount FROM sales_order_line)
  GROUP BY order_id),
j AS (
  SELECT coalesce(o.order_id, l.order_id) AS order_id, o.subtotal, coalesce(l.line_count, 0) AS line_count,
         coalesce(l.line_total, 0) AS line_total, o.subtotal - coalesce(l.line_total, 0) AS difference,
         o.subtotal IS NULL AS headless
  FROM sales_order o FULL JOIN l ON l.order_id = o.order_id)
SELECT order_id, subtotal, line_count, line_total, difference,
       CASE WHEN headless THEN 'no header' WHEN line_count = 0 THEN 'no lines'
            WHEN difference <> 0 THEN 'differs' ELSE 'matches' END AS result
FROM j
"""

PRODUCT_SALES_BY_MONTH = """
WITH l AS (
  SELECT DISTINCT line_id, order_id, product_id, order_qty, unit_price, unit_price_discount FROM sales_order_line)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, l.product_id,
       count(DISTINCT l.order_id) AS order_count, count(DISTINCT o.customer_id) AS customer_count,
       CAST(sum(l.order_qty) AS BIGINT) AS total_qty,
       CAST(round(sum(CAST(order_qty * unit_price AS DECIMAL(28,4)) * CAST(1 - unit_price_discount AS DECIMAL(10,4))), 4)
            AS DECIMAL(38,4)) AS net_sales
FROM l JOIN sales_order o ON o.order_id = l.order_id
GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM sales_order_line WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON y.order_id = x.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.orders_together, a.n AS orders_a, c.n AS orders_b,
       p.orders_together * (SELECT count(DISTINCT order_id) FROM sales_order_line) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN s a ON a.product_id = p.product_a JOIN s c ON c.product_id = p.product_b
"""

CUSTOMER_RETENTION = """
WITH o AS (
  SELECT customer_id, year(order_date) AS y, subtotal, min(year(order_date)) OVER (PARTITION BY customer_id) AS c
  FROM sales_order WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
size AS (SELECT c, count(DISTINCT customer_id) AS n FROM o GROUP BY c),
grid AS (SELECT c, n, unnest(range(c, (SELECT max(y) FROM o) + 1)) AS y FROM size)
SELECT CAST(g.c AS INT) AS cohort_year, CAST(g.y AS INT) AS order_year, g.n AS cohort_size,
       count(DISTINCT o.customer_id) AS active_customers,
       count(DISTINCT o.customer_id) / g.n AS active_share,
       CAST(coalesce(sum(o.subtotal), 0) AS DECIMAL(38,4)) AS total_sales
FROM grid g LEFT JOIN o ON o.c = g.c AND o.y = g.y
GROUP BY g.c, g.y, g.n
"""

CUSTOMER_LIFETIMES = """
WITH c AS (SELECT customer_id, min(order_date) AS a, max(order_date) AS b FROM sales_order GROUP BY 1),
e AS (SELECT max(order_date) AS e FROM sales_order),
s AS (SELECT e - b > 365 AS gone, CASE WHEN e - b > 365 THEN b - a ELSE e - a END AS days FROM c, e),
d AS (SELECT days, count(*) AS lost FROM s WHERE gone GROUP BY 1),
r AS (SELECT d.days, (SELECT count(*) FROM s WHERE s.days >= d.days) AS at_risk, lost FROM d)
SELECT CAST(days AS INT) AS days, at_risk, lost,
       (SELECT product(1 - q.lost / q.at_risk) FROM r q WHERE q.days <= r.days) AS share_staying
FROM r
"""

SALES_WITH_SUBTOTALS = """
WITH l AS (
  SELECT DISTINCT line_id, order_id, product_id, order_qty, unit_price, unit_price_discount FROM sales_order_line),
j AS (
  SELECT o.territory_id, p.category_id, CAST(date_trunc('month', o.order_date) AS DATE) AS sales_month, o.order_id,
         o.customer_id, CAST(order_qty * unit_price AS DECIMAL(28,4)) * CAST(1 - unit_price_discount AS DECIMAL(10,4)) AS v
  FROM l JOIN sales_order o ON o.order_id = l.order_id LEFT JOIN product p ON p.product_id = l.product_id)
SELECT territory_id, category_id, sales_month, grouping(territory_id) = 1 AS all_territories,
       grouping(category_id) = 1 AS all_categories, grouping(sales_month) = 1 AS all_months,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       CAST(round(sum(v), 4) AS DECIMAL(38,4)) AS net_sales
FROM j GROUP BY CUBE (territory_id, category_id, sales_month)
"""

BASKET_SUGGESTIONS = """
WITH RECURSIVE b AS (SELECT DISTINCT order_id, product_id AS p FROM sales_order_line WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM sales_order_line),
f AS (SELECT order_id, p FROM b, n QUALIFY count(*) OVER (PARTITION BY p) * 500 >= max(n) OVER ()),
found(items, last, order_id) AS (
  SELECT [p], p, order_id FROM f
  UNION ALL
  SELECT items, last, order_id FROM (
    SELECT list_append(s.items, f.p) AS items, f.p AS last, f.order_id
    FROM found s JOIN f ON f.order_id = s.order_id AND f.p > s.last)
  QUALIFY count(*) OVER (PARTITION BY items) * 500 >= (SELECT n FROM n)),
sets AS (SELECT items, count(*) AS c FROM found GROUP BY 1),
rules AS (
  SELECT list_filter(items, lambda i: i <> p) AS basket, p, c FROM (SELECT items, c, unnest(items) AS p FROM sets WHERE len(items) >= 3))
SELECT r.basket, r.p AS suggested_product, r.c AS orders_with_all, r.c / s.c AS confidence,
       r.c / s.c * (SELECT n FROM n) / o.c AS lift
FROM rules r JOIN sets s ON s.items = r.basket JOIN sets o ON o.items = [r.p]
"""
