-- Simple exponential smoothing per product, week by week, with its best weight.
-- uses: weekly_demand
WITH RECURSIVE steps AS (
    SELECT stock_code, unnest(range(1, 10)) / 10 AS alpha, 1 AS weeks, demand::DOUBLE AS smoothed,
        0::DOUBLE AS squares
    FROM weekly_demand
    WHERE week_no = 0
    UNION ALL
    SELECT steps.stock_code, alpha, weeks + 1, smoothed + alpha * (demand - smoothed),
        squares + (demand - smoothed) ** 2
    FROM steps JOIN weekly_demand w ON w.stock_code = steps.stock_code AND week_no = weeks
), ends AS (
    SELECT * FROM steps QUALIFY weeks = max(weeks) OVER (PARTITION BY stock_code)
), tied AS (
    SELECT * FROM ends QUALIFY squares <= min(squares) OVER (PARTITION BY stock_code) * (1 + 1e-9)
)
SELECT stock_code, weeks, alpha, smoothed AS forecast, sqrt(squares / nullif(weeks - 1, 0)) AS rmse
FROM tied
QUALIFY alpha = min(alpha) OVER (PARTITION BY stock_code)
