-- The 95th percentile of each product's demand over 14 consecutive days.
-- uses: daily_demand, products
WITH windows AS (
    SELECT stock_code, sum(greatest(quantity, 0)) OVER lead_time AS demand
    FROM daily_demand
    WINDOW lead_time AS (PARTITION BY stock_code ORDER BY sale_date ROWS 13 PRECEDING)
    QUALIFY count(*) OVER lead_time = 14
), sorted AS (
    SELECT stock_code, list(demand ORDER BY demand) AS demands,
        demands[(95 * count(*) + 99) // 100] AS point
    FROM windows
    GROUP BY stock_code
)
SELECT
    stock_code,
    coalesce(len(demands), 0)::INTEGER AS window_count,
    list_avg(demands) AS mean_demand,
    point::BIGINT AS reorder_point,
    len([demand FOR demand IN demands IF demand > point])::INTEGER AS stockout_windows
FROM products LEFT JOIN sorted USING (stock_code)
