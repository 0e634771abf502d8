-- The final dimension, and what the increments did to each row.
-- uses: products, products_by_state
WITH early AS (SELECT * EXCLUDE (state) FROM products_by_state WHERE state = 'early')
SELECT
    products.*,
    CASE
        WHEN early.stock_code IS NULL THEN 'inserted'
        WHEN early IS DISTINCT FROM products THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM products LEFT JOIN early USING (stock_code)
