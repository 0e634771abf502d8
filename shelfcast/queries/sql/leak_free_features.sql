-- The target with predictors from earlier days only.
-- uses: features
SELECT
    stock_code,
    sale_date,
    country,
    total_quantity,
    lag(total_quantity) OVER series AS last_quantity,
    (sale_date - lag(sale_date) OVER series)::INTEGER AS days_since_last,
    avg(total_quantity) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_prev_7,
    coalesce(sum(total_quantity) OVER (
        series RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    ), 0)::BIGINT AS quantity_prev_28d,
    lag(avg_unit_price IGNORE NULLS) OVER series AS last_unit_price,
    count(DISTINCT country) OVER (
        PARTITION BY stock_code ORDER BY sale_date
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )::INTEGER AS countries_before,
    days_since_first_seen
FROM features
WINDOW series AS (PARTITION BY stock_code, country ORDER BY sale_date)
