-- Sales and returns per product, day and country.
-- uses: daily_sales_by_state
SELECT * EXCLUDE (state) FROM daily_sales_by_state WHERE state = 'final'
