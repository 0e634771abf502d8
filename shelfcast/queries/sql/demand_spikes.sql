-- The fact rows more than six median deviations from their series' median.
-- uses: daily_sales
WITH centred AS (
    SELECT stock_code, sale_date, country, total_quantity,
        median(total_quantity::DOUBLE) OVER series AS median_quantity
    FROM daily_sales
    WINDOW series AS (PARTITION BY stock_code, country)
    QUALIFY count(*) OVER series >= 14
), spread AS (
    SELECT *, median(abs(total_quantity - median_quantity))
        OVER (PARTITION BY stock_code, country) AS median_deviation
    FROM centred
)
SELECT *, (total_quantity - median_quantity) / greatest(median_deviation, 1) AS score
FROM spread
WHERE abs(score) > 6
