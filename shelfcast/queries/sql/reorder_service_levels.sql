-- How reorder points set before the held-out dates fare on the lead times within them.
-- uses: daily_demand, held_out_start
WITH windows AS (
    SELECT stock_code, sale_date, sum(greatest(quantity, 0)) OVER lead_time AS demand
    FROM daily_demand
    WINDOW lead_time AS (PARTITION BY stock_code ORDER BY sale_date ROWS 13 PRECEDING)
    QUALIFY count(*) OVER lead_time = 14
), points AS (
    SELECT stock_code, list(demand ORDER BY demand)[(95 * count(*) + 99) // 100] AS point
    FROM windows
    WHERE sale_date < (FROM held_out_start)
    GROUP BY stock_code
)
SELECT
    stock_code,
    point::BIGINT AS reorder_point,
    count(*)::INTEGER AS test_windows,
    count(*) FILTER (demand <= point) / count(*) AS service_level,
    avg(greatest(demand - point, 0)) AS mean_shortfall,
    avg(greatest(point - demand, 0)) AS mean_surplus
FROM windows JOIN points USING (stock_code)
WHERE sale_date - 13 >= (FROM held_out_start)
GROUP BY stock_code, point
