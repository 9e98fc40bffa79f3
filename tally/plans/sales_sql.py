"""Expected results as SQL (DuckDB dialect) for the sales reports."""

CUSTOMERS_WITHOUT_ORDERS = """
SELECT c.customer_id, p.first_name, p.last_name
FROM customer_account c JOIN person p ON p.business_entity_id = c.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM sales_order)
"""

TERRITORIES_BELOW_AVG_SALES = """
SELECT * FROM territory
WHERE sales_last_year * (SELECT count(sales_last_year) FROM territory) < (SELECT sum(sales_last_year) FROM territory)
"""

SALESPEOPLE_ABOVE_AVG_SALES = """
WITH t AS (
  SELECT salesperson_id, sum(subtotal) AS total_sales FROM sales_order
  WHERE salesperson_id IS NOT NULL GROUP BY salesperson_id)
SELECT t.salesperson_id, p.first_name, p.last_name, CAST(t.total_sales AS DECIMAL(38,4)) AS total_sales
FROM t JOIN person p ON p.business_entity_id = t.salesperson_id
WHERE t.total_sales * (SELECT count(*) FROM t) > (SELECT sum(total_sales) FROM t)
ORDER BY t.total_sales DESC
"""

TERRITORIES_BELOW_AVG_SALESPEOPLE = """
WITH g AS (SELECT territory_id, count(salesperson_id) AS sales_people FROM sales_order GROUP BY territory_id)
SELECT g.territory_id, t.name, g.sales_people FROM g JOIN territory t ON t.territory_id = g.territory_id
WHERE g.sales_people * (SELECT count(*) FROM g) < (SELECT sum(sales_people) FROM g)
ORDER BY g.sales_people DESC
"""

ORDERS_FROM_TOP_CITY = """
WITH c AS (SELECT lower(bill_to.city) AS k, count(*) AS n FROM sales_order GROUP BY 1)
SELECT order_id, customer_id, bill_to.city AS city FROM sales_order
WHERE lower(bill_to.city) IN (SELECT k FROM c WHERE n = (SELECT max(n) FROM c))
"""

SALES_VS_QUOTA = """
WITH s AS (
  SELECT salesperson_id, year(order_date) AS y, sum(subtotal) AS sales FROM sales_order
  WHERE salesperson_id IS NOT NULL GROUP BY 1, 2),
qh AS (SELECT business_entity_id, unnest(quota_history) AS q FROM employee),
qy AS (SELECT business_entity_id AS salesperson_id, year(q.quota_date) AS y, sum(q.sales_quota) AS quota FROM qh GROUP BY 1, 2)
SELECT s.salesperson_id, CAST(s.y AS INTEGER) AS sales_year, CAST(qy.quota AS DECIMAL(38,4)) AS sales_quota,
       CAST(s.sales - qy.quota AS DECIMAL(38,4)) AS amt_above_or_below_quota
FROM s JOIN qy ON qy.salesperson_id = s.salesperson_id AND qy.y = s.y
ORDER BY 1, 2
"""

EMPLOYEES_WHO_SOLD_PRODUCT = """
SELECT DISTINCT first_name, last_name FROM person WHERE business_entity_id IN (
  SELECT salesperson_id FROM sales_order WHERE order_id IN (
    SELECT order_id FROM sales_order_line WHERE product_id IN (
      SELECT product_id FROM product WHERE lower(product_number) = lower('BK-M68B-42'))))
"""

ORDER_LINE_DUPLICATES = """
SELECT line_id, min(order_id) AS order_id, count(*) AS occurrences FROM sales_order_line
GROUP BY line_id HAVING count(*) > 1
"""

ORDER_LINE_DEDUP = "SELECT DISTINCT * FROM sales_order_line"

TERRITORY_YEARLY_SALES = """
WITH o AS (
  SELECT year(s.order_date) AS y, t.group_name AS g, s.territory_id AS id, t.name AS n, s.subtotal AS v,
         CASE WHEN s.salesperson_id IS NULL THEN 0 ELSE s.subtotal END AS w
  FROM sales_order s LEFT JOIN territory t ON t.territory_id = s.territory_id)
SELECT CAST(y AS INTEGER) AS sales_year, g AS group_name, id AS territory_id, n AS territory_name,
       false AS is_group_total, CAST(sum(v) AS DECIMAL(38,4)) AS total_sales,
       CAST(sum(w) AS DECIMAL(38,4)) AS salesperson_sales
FROM o GROUP BY y, g, id, n
UNION ALL
SELECT CAST(y AS INTEGER), g, NULL, NULL, true, CAST(sum(v) AS DECIMAL(38,4)), CAST(sum(w) AS DECIMAL(38,4))
FROM o GROUP BY y, g
"""

QUOTA_PROGRESS = """
WITH q AS (
  SELECT id, h.quota_date AS day, CAST(sum(h.sales_quota) AS DECIMAL(38,4)) AS quota
  FROM (SELECT business_entity_id AS id, unnest(quota_history) AS h FROM employee)
  WHERE h.quota_date IS NOT NULL AND h.sales_quota IS NOT NULL GROUP BY ALL),
r AS (
  SELECT id, h.rate_change_date AS day, avg(h.rate) AS rate
  FROM (SELECT business_entity_id AS id, unnest(pay_history) AS h FROM employee)
  WHERE h.rate_change_date IS NOT NULL AND h.rate IS NOT NULL GROUP BY ALL)
SELECT o.order_id, o.salesperson_id, o.order_date, q.day AS quota_date, q.quota AS sales_quota,
       CASE WHEN q.day IS NOT NULL THEN CAST(
         sum(o.subtotal) OVER (PARTITION BY o.salesperson_id, q.day ORDER BY o.order_date) AS DECIMAL(38,4)) END AS sales_so_far,
       r.rate
FROM (SELECT * FROM sales_order WHERE salesperson_id IS NOT NULL) o
ASOF LEFT JOIN q ON q.id = o.salesperson_id AND q.day <= o.order_date
ASOF LEFT JOIN r ON r.id = o.salesperson_id AND r.day <= o.order_date
"""
