-- Each product's demand as smooth, erratic, intermittent or lumpy.
-- uses: weekly_demand
WITH sums AS (
    SELECT
        stock_code,
        count(*)::INTEGER AS weeks,
        count(sold)::INTEGER AS demand_weeks,
        weeks / nullif(demand_weeks, 0) AS mean_interval,
        var_pop(sold) / avg(sold) ** 2 AS cv_squared,
        weeks >= 1.32 * demand_weeks AS is_rare,
        100 * demand_weeks * sum(sold * sold) >= 149 * sum(sold) * sum(sold) AS is_variable
    FROM (SELECT stock_code, nullif(demand, 0)::HUGEINT AS sold FROM weekly_demand)
    GROUP BY stock_code
)
SELECT
    * EXCLUDE (is_rare, is_variable),
    CASE
        WHEN demand_weeks = 0 THEN 'none'
        WHEN is_rare THEN if(is_variable, 'lumpy', 'intermittent')
        ELSE if(is_variable, 'erratic', 'smooth')
    END AS demand_class
FROM sums
