-- The keys that occur more than once in the archived marts.
SELECT 'fact' AS table_name, stock_code, sale_date, country,
    count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM archive_daily_sales AS whole_row
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'dimension', stock_code, NULL, NULL, count(*), count(DISTINCT whole_row)
FROM archive_products AS whole_row
GROUP BY stock_code HAVING count(*) > 1
