"""Expected row counts of the flat tables as SQL (DuckDB dialect)."""

REPORTING_TABLES_LOAD = """
SELECT 'product' AS table_name, count(*) AS row_count FROM product
UNION ALL SELECT 'vendor', count(*) FROM purchasing_vendor
UNION ALL SELECT 'territory', count(*) FROM territory
UNION ALL SELECT 'person', count(*) FROM person
UNION ALL SELECT 'employee', count(*) FROM employee
UNION ALL SELECT 'customer', count(*) FROM customer_account
UNION ALL SELECT 'product_review', count(*) FROM product_review
UNION ALL SELECT 'work_order', count(*) FROM work_order
UNION ALL SELECT 'order_header', count(*) FROM sales_order
UNION ALL SELECT 'order_detail', count(*) FROM (SELECT DISTINCT * FROM sales_order_line)
UNION ALL SELECT 'inventory', count(e) FROM (SELECT unnest(stock) AS e FROM product)
UNION ALL SELECT 'product_vendor', count(e) FROM (SELECT unnest(supplies) AS e FROM purchasing_vendor)
UNION ALL SELECT 'department_history', count(e) FROM (SELECT unnest(department_history) AS e FROM employee)
UNION ALL SELECT 'pay_history', count(e) FROM (SELECT unnest(pay_history) AS e FROM employee)
UNION ALL SELECT 'quota_history', count(e) FROM (SELECT unnest(quota_history) AS e FROM employee)
UNION ALL SELECT 'work_order_routing', count(e) FROM (SELECT unnest(routing) AS e FROM work_order)
UNION ALL SELECT 'subcategory', count(DISTINCT subcategory_id) FROM product
UNION ALL SELECT 'category', count(DISTINCT category_id) FROM product
UNION ALL SELECT 'product_model', count(DISTINCT model_id) FROM product
UNION ALL SELECT 'department', count(DISTINCT e.department_id) FROM (SELECT unnest(department_history) AS e FROM employee)
"""
