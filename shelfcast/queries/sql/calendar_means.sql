-- Means over seven calendar days. A seventh never ends in a half, so doubles round it safely.
-- uses: daily_sales
SELECT
    today.stock_code,
    today.sale_date,
    today.country,
    count(*)::INTEGER AS active_days,
    (sum(past.total_quantity) / 7)::DECIMAL(12, 2) AS mean_7d_quantity,
    (sum(past.total_revenue) / 7)::DECIMAL(12, 2) AS mean_7d_revenue
FROM daily_sales today JOIN daily_sales past USING (stock_code, country)
WHERE past.sale_date BETWEEN today.sale_date - 6 AND today.sale_date
GROUP BY ALL
