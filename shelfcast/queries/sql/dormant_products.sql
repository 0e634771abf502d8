-- The products that never sold, or not in the fact's last 90 days.
-- uses: daily_sales, products
WITH selling AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY stock_code ORDER BY sale_date) AS gap
    FROM (SELECT DISTINCT stock_code, sale_date FROM daily_sales WHERE total_quantity > 0)
), summary AS (
    SELECT
        stock_code,
        description,
        max(sale_date) AS last_sold,
        ((SELECT max(last_seen) FROM products) - max(sale_date))::INTEGER AS idle_days,
        count(sale_date)::INTEGER AS selling_days,
        max(gap)::INTEGER AS longest_gap_days
    FROM products LEFT JOIN selling USING (stock_code)
    GROUP BY stock_code, description
)
SELECT * FROM summary WHERE selling_days = 0 OR idle_days >= 90
