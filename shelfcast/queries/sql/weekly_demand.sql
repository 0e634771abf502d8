-- One gapless weekly series per product.
-- uses: daily_demand
SELECT
    stock_code,
    week_start,
    (row_number() OVER (PARTITION BY stock_code ORDER BY week_start) - 1)::INTEGER AS week_no,
    greatest(sum(quantity), 0)::BIGINT AS demand,
    sum(return_quantity)::BIGINT AS return_quantity,
    sum(revenue)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, date_trunc('week', sale_date)::DATE AS week_start FROM daily_demand)
GROUP BY stock_code, week_start
