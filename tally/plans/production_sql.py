"""Expected results as SQL (DuckDB dialect) for work orders, their adjustment lists and review text."""

WORK_ORDERS_WITH_MATCHING_ROUTING = """
WITH steps AS (SELECT product_id, unnest(routing) AS r FROM work_order)
SELECT work_order_id, product_id, order_qty, stocked_qty, scrapped_qty, start_date, end_date, due_date,
       scrap_reason, modified_at
FROM work_order w
WHERE EXISTS (SELECT 1 FROM steps s WHERE s.product_id = w.product_id AND s.r.actual_start_date = w.start_date)
"""

ADJUSTMENTS_KEEP_ODD = """
SELECT work_order_id, list_filter(qty_adjustments, lambda x: x % 2 <> 0) AS odd_adjustments FROM work_order
"""

ADJUSTMENTS_LAST_ELEMENT = """
SELECT work_order_id,
       CASE WHEN len(qty_adjustments) > 0 THEN qty_adjustments[len(qty_adjustments)] END AS last_adjustment,
       CASE WHEN qty_adjustments IS NULL THEN NULL ELSE len(qty_adjustments) = 0 END AS is_empty
FROM work_order
"""

ADJUSTMENTS_SUM_NEGATIVE = """
SELECT work_order_id,
       CASE WHEN qty_adjustments IS NULL THEN NULL
            ELSE CAST(coalesce(list_sum(list_filter(qty_adjustments, lambda x: x < 0)), 0) AS BIGINT) END AS negative_sum
FROM work_order
"""

ADJUSTMENTS_SUM_POSITIVE = """
SELECT work_order_id,
       CASE WHEN qty_adjustments IS NULL THEN NULL
            ELSE CAST(coalesce(list_sum(list_filter(qty_adjustments, lambda x: x > 0)), 0) AS BIGINT) END AS positive_sum
FROM work_order
"""

ADJUSTMENTS_HAVE_DUPLICATES = """
SELECT work_order_id,
       CASE WHEN qty_adjustments IS NULL THEN NULL
            WHEN len(qty_adjustments) <> len(list_distinct(qty_adjustments))
                 + CASE WHEN len(list_filter(qty_adjustments, lambda x: x IS NULL)) > 0 THEN 1 ELSE 0 END
            THEN 'Contains duplicates' ELSE 'No duplicates' END AS verdict
FROM work_order
"""

# Word starts: the text start or a white-space character (Unicode white space and U+001C..U+001F)
# followed by an uppercase letter.
REVIEW_CAPITALIZED_WORDS = r"""
SELECT review_id,
       CAST(len(regexp_extract_all(comments,
         '(?:^|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}])\p{Lu}'))
         AS INTEGER) AS capitalized_words
FROM product_review
"""
