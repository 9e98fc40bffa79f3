"""Expected results as SQL (DuckDB dialect): what each product report returns.

Written with subqueries and joins rather than the windows and semi joins of the Spark plans, so
the two are independent; the tests compare both on the same tables.
"""

PRODUCTS_ABOVE_AVG_PRICE = """
SELECT product_id, name, list_price FROM product
WHERE list_price * (SELECT count(list_price) FROM product) > (SELECT sum(list_price) FROM product)
"""

PRODUCTS_NEVER_ORDERED = """
SELECT product_id, name FROM product
WHERE product_id NOT IN (SELECT product_id FROM sales_order_line)
"""

TOP_REORDER_POINT_PER_SUBCATEGORY = """
SELECT p.product_id, p.name AS product_name, p.reorder_point, p.subcategory_id FROM product p
WHERE p.subcategory_id IS NOT NULL
  AND p.reorder_point = (SELECT max(q.reorder_point) FROM product q WHERE q.subcategory_id = p.subcategory_id)
ORDER BY p.subcategory_id
"""

MODELS_WITH_MANY_PRODUCTS = """
SELECT model_id, max(model_name) AS name, count(*) AS product_count FROM product
WHERE model_id IS NOT NULL GROUP BY model_id HAVING count(*) > 5
"""

TOP_CATEGORIES_BY_PRODUCT_COUNT = """
SELECT category_id, max(category_name) AS name, count(*) AS product_count FROM product
WHERE category_id IS NOT NULL GROUP BY category_id
ORDER BY product_count DESC, category_id LIMIT 3
"""

CATEGORIES_ABOVE_AVG_PRODUCT_COUNT = """
WITH c AS (
  SELECT category_id, max(category_name) AS name, count(*) AS product_count FROM product
  WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT * FROM c
WHERE product_count * (SELECT count(*) FROM c) > (SELECT sum(product_count) FROM c)
ORDER BY product_count DESC
"""

PRODUCTS_ABOVE_CATEGORY_AVG_COST = """
WITH g AS (
  SELECT category_id, sum(standard_cost) AS t, count(standard_cost) AS n FROM product
  WHERE category_id IS NOT NULL GROUP BY category_id)
SELECT p.product_id, p.name, p.standard_cost, CAST(g.t AS DOUBLE) / g.n AS average_cost, p.category_id
FROM product p JOIN g ON g.category_id = p.category_id
WHERE p.standard_cost * g.n > g.t
"""

SECOND_PRICIEST_PER_SUBCATEGORY = """
SELECT p.product_id, p.name, p.subcategory_id, p.list_price FROM product p
WHERE p.subcategory_id IS NOT NULL
  AND (SELECT count(DISTINCT q.list_price) FROM product q
       WHERE q.subcategory_id = p.subcategory_id AND q.list_price > p.list_price) = 1
"""

EXPENSIVE_PRODUCTS_UNSOLD_LAST_YEAR = """
SELECT product_id, name, list_price FROM product
WHERE list_price * (SELECT count(list_price) FROM product) > (SELECT sum(list_price) FROM product)
  AND product_id NOT IN (
    SELECT l.product_id FROM sales_order_line l JOIN sales_order o ON o.order_id = l.order_id
    WHERE year(o.order_date) = 2013)
ORDER BY list_price DESC
"""

TOP_PRODUCTS_BY_QUANTITY = """
WITH t AS (
  SELECT product_id, CAST(sum(order_qty) AS BIGINT) AS total_sold FROM sales_order_line
  GROUP BY product_id ORDER BY total_sold DESC, product_id LIMIT 5)
SELECT t.product_id, p.name, t.total_sold FROM t JOIN product p ON p.product_id = t.product_id
"""

LINES_ABOVE_PRODUCT_AVG_QUANTITY = """
WITH g AS (SELECT product_id, sum(order_qty) AS t, count(order_qty) AS n FROM sales_order_line GROUP BY product_id)
SELECT l.order_id, l.line_id, l.product_id, l.order_qty, CAST(g.t AS DOUBLE) / g.n AS avg_order_qty
FROM sales_order_line l JOIN g ON g.product_id = l.product_id
WHERE l.order_qty * g.n > g.t
"""

PRODUCTS_BY_REVIEW_COUNT = """
SELECT p.product_id, p.name, count(*) AS review_count
FROM product_review r JOIN product p ON p.product_id = r.product_id
GROUP BY p.product_id, p.name ORDER BY review_count DESC
"""

PRODUCTS_WITH_MOST_CUSTOMERS = """
WITH c AS (
  SELECT l.product_id, count(DISTINCT o.customer_id) AS customer_count
  FROM sales_order_line l JOIN sales_order o ON o.order_id = l.order_id GROUP BY l.product_id)
SELECT c.product_id, p.name, c.customer_count FROM c JOIN product p ON p.product_id = c.product_id
WHERE c.customer_count = (SELECT max(customer_count) FROM c)
"""

PRODUCTS_ORDERED_EVERY_MONTH = """
SELECT product_id, name FROM product WHERE product_id IN (
  SELECT l.product_id FROM sales_order_line l JOIN sales_order o ON o.order_id = l.order_id
  WHERE year(o.order_date) = 2012 GROUP BY l.product_id
  HAVING count(DISTINCT month(o.order_date)) = 12)
"""

PRODUCTS_SOLD_EVERY_YEAR = """
WITH y AS (
  SELECT l.product_id, count(DISTINCT year(o.order_date)) AS number_of_years
  FROM sales_order_line l JOIN sales_order o ON o.order_id = l.order_id GROUP BY l.product_id),
a AS (
  SELECT product_id, name,
    CAST(year(coalesce(sell_end_date, (SELECT max(order_date) FROM sales_order))) - year(sell_start_date) + 1
         AS INTEGER) AS available_for_years
  FROM product)
SELECT a.product_id, a.name AS product_name, y.number_of_years, a.available_for_years
FROM a JOIN y ON y.product_id = a.product_id
WHERE y.number_of_years >= a.available_for_years
ORDER BY a.product_id
"""

PRODUCTS_ORDERED_IN_BULK = """
SELECT product_id, name FROM product
WHERE product_id IN (SELECT product_id FROM sales_order_line WHERE order_qty >= 20)
"""

PRODUCTS_AT_SUBCATEGORY_MIN_PRICE = """
SELECT product_id, name, list_price FROM product
WHERE list_price = (SELECT min(list_price) FROM product WHERE subcategory_id = 12)
"""

PRODUCTS_SOLD_BELOW_COST = """
WITH s AS (SELECT product_id, sum(unit_price) AS t, count(unit_price) AS n FROM sales_order_line GROUP BY product_id)
SELECT p.product_id, p.name, p.standard_cost, p.list_price, CAST(s.t AS DOUBLE) / s.n AS avg_selling_price
FROM product p JOIN s ON s.product_id = p.product_id
WHERE p.standard_cost * s.n > s.t
ORDER BY p.product_id
"""

PRODUCTS_SOLD_UNDER_THRESHOLD = """
SELECT product_id, name, list_price FROM product
WHERE list_price >= 100
  AND product_id IN (SELECT product_id FROM sales_order_line WHERE unit_price - unit_price_discount < 100)
"""

LINES_SOLD_BELOW_COST = """
SELECT l.line_id, l.order_id, l.product_id, l.unit_price, p.standard_cost,
       CAST(p.standard_cost - l.unit_price AS DECIMAL(19,4)) AS shortfall
FROM (SELECT DISTINCT line_id, order_id, product_id, unit_price FROM sales_order_line) l
JOIN product p ON p.product_id = l.product_id
WHERE l.unit_price < p.standard_cost
"""

PRODUCT_STOCK_BY_LOCATION = """
WITH s AS (SELECT product_id, name, unnest(stock) AS e FROM product),
z AS (SELECT product_id, coalesce(bool_and(e.quantity = 0), false) AS only_zero FROM s GROUP BY product_id)
SELECT s.product_id, s.name, s.e.location_id AS location_id, CAST(sum(s.e.quantity) AS BIGINT) AS quantity, z.only_zero
FROM s JOIN z ON z.product_id = s.product_id
GROUP BY s.product_id, s.name, s.e.location_id, z.only_zero
"""

REORDER_PLAN = """
WITH p AS (
  SELECT product_id, name, reorder_point,
         CAST(coalesce(list_sum(list_transform(stock, lambda s: s.quantity)), 0) AS BIGINT) AS on_hand
  FROM product WHERE len(stock) > 0 AND (sell_end_date IS NULL OR sell_end_date >= DATE '2014-07-01')),
s AS (SELECT vendor_id, name AS vendor_name, active, unnest(supplies, recursive := true) FROM purchasing_vendor),
q AS (SELECT product_id, CAST(coalesce(sum(on_order_qty), 0) AS BIGINT) AS on_order FROM s GROUP BY product_id),
v AS (
  SELECT * FROM s WHERE active
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY standard_price NULLS LAST, average_lead_time NULLS LAST,
                             vendor_id NULLS LAST) = 1)
SELECT p.product_id, p.name, p.reorder_point, p.on_hand, coalesce(q.on_order, 0) AS on_order,
       v.vendor_id, v.vendor_name, v.standard_price, v.average_lead_time
FROM p LEFT JOIN q ON q.product_id = p.product_id LEFT JOIN v ON v.product_id = p.product_id
WHERE p.on_hand <= p.reorder_point
"""
