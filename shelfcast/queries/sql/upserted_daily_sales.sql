-- The final fact, and what the increments did to each row.
-- uses: daily_sales, daily_sales_by_state
WITH early AS (SELECT * EXCLUDE (state) FROM daily_sales_by_state WHERE state = 'early')
SELECT
    daily_sales.*,
    CASE
        WHEN early.stock_code IS NULL THEN 'inserted'
        WHEN early IS DISTINCT FROM daily_sales THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM daily_sales LEFT JOIN early USING (stock_code, sale_date, country)
