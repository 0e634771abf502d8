-- Size and time span of both marts.
-- uses: daily_sales, products
SELECT
    'fct_daily_product_sales' AS table_name,
    count(*) AS row_count,
    count(DISTINCT stock_code) AS product_count,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date
FROM daily_sales
UNION ALL
SELECT 'dim_product', count(*), count(DISTINCT stock_code), min(first_seen), max(last_seen)
FROM products
