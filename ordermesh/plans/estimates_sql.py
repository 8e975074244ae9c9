"""DuckDB reference query for the only plan in ``estimates`` with an exact result.

The tests check the other estimates against error bounds and evaluate the models on held-out data.
"""

APPROX_FREQUENT_PRODUCTS = """
SELECT product_id, sub_category_id,
       sum(count(*)) OVER (PARTITION BY sub_category_id)::BIGINT AS sub_category_lines,
       count(*) AS lines_estimate
FROM order_products JOIN products p ON p.id = product_id GROUP BY product_id, sub_category_id
QUALIFY lines_estimate * 100 >= sub_category_lines
"""
