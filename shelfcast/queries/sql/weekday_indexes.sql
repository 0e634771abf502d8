-- Each product's mean quantity by weekday, against its overall mean.
-- uses: daily_demand
SELECT
    stock_code,
    isodow(sale_date)::INTEGER AS weekday,
    count(*)::INTEGER AS day_count,
    avg(quantity) AS mean_quantity,
    CASE WHEN min(overall) > 0 THEN avg(quantity) / min(overall) END AS seasonal_index
FROM (SELECT *, avg(quantity) OVER (PARTITION BY stock_code) AS overall FROM daily_demand)
GROUP BY 1, 2
