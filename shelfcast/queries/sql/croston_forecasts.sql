-- Croston's smoothed sale size and interval for each product and country.
-- uses: daily_sales
WITH events AS (
    SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY stock_code, country ORDER BY sale_date)
        AS gap
    FROM daily_sales
    WHERE total_quantity > 0
), smoothed AS (
    SELECT
        stock_code,
        country,
        count(*)::INTEGER AS event_count,
        max(sale_date) AS last_event,
        list_reduce(
            list(total_quantity::DOUBLE ORDER BY sale_date), lambda a, b: 0.9 * a + 0.1 * b
        ) AS demand_size,
        list_reduce(
            list(gap::DOUBLE ORDER BY sale_date) FILTER (gap > 0), lambda a, b: 0.9 * a + 0.1 * b
        ) AS demand_interval
    FROM events
    GROUP BY stock_code, country
)
SELECT *, demand_size / demand_interval AS daily_forecast FROM smoothed
