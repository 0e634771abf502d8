-- The archived fact's products that do not match exactly one dimension row.
WITH counted AS (
    SELECT
        stock_code,
        count(*) AS fact_rows,
        (SELECT count(*) FROM archive_products p WHERE p.stock_code = f.stock_code) AS dimension_rows,
        coalesce(sum(total_quantity), 0)::BIGINT AS quantity
    FROM archive_daily_sales f
    GROUP BY stock_code
)
SELECT stock_code, if(dimension_rows = 0, 'lost', 'multiplied') AS problem,
    fact_rows, dimension_rows, fact_rows * dimension_rows AS joined_rows, quantity
FROM counted
WHERE dimension_rows <> 1
