"""Expected results as SQL (DuckDB dialect) for the purchasing reports; supplies lists are unnested."""

VENDORS_OF_SOLD_OUT_PRODUCTS = """
WITH inv AS (SELECT product_id, unnest(stock) AS s FROM product),
sold_out AS (SELECT product_id FROM inv GROUP BY product_id HAVING sum(s.quantity) = 0),
sup AS (SELECT vendor_id, name AS vendor_name, unnest(supplies) AS e FROM purchasing_vendor)
SELECT sup.vendor_id, sup.vendor_name, sup.e.product_id AS product_id
FROM sup JOIN sold_out ON sold_out.product_id = sup.e.product_id
"""

VENDORS_BY_DISTINCT_PRODUCTS = """
WITH sup AS (SELECT vendor_id, name, unnest(supplies) AS e FROM purchasing_vendor)
SELECT vendor_id, name, count(DISTINCT e.product_id) AS num_products FROM sup
GROUP BY vendor_id, name ORDER BY num_products DESC
"""

PRICIEST_PRODUCT_PER_VENDOR = """
WITH sup AS (SELECT vendor_id, unnest(supplies) AS e FROM purchasing_vendor),
pairs AS (
  SELECT sup.vendor_id, p.product_id, p.name, p.list_price
  FROM sup JOIN product p ON p.product_id = sup.e.product_id WHERE p.list_price <> 0)
SELECT product_id, name, list_price, vendor_id, CAST(1 AS INTEGER) AS ranked_products FROM pairs a
WHERE list_price = (SELECT max(b.list_price) FROM pairs b WHERE b.vendor_id = a.vendor_id)
ORDER BY list_price DESC
"""
