-- Each product's straight line through its weekly demand, extended four weeks.
-- uses: weekly_demand
WITH lines AS (
    SELECT
        stock_code,
        max(week_start) AS last_week,
        max(week_no) AS last_no,
        coalesce(covar_pop(demand, week_no) / nullif(var_pop(week_no), 0), 0) AS slope,
        avg(demand) - slope * avg(week_no) AS intercept
    FROM weekly_demand
    GROUP BY stock_code
)
SELECT stock_code, horizon, last_week + 7 * horizon AS week_start, slope,
    greatest(intercept + slope * (last_no + horizon), 0) AS forecast
FROM (SELECT *, unnest([1, 2, 3, 4]) AS horizon FROM lines)
