-- The invariants beyond the contracts, on the current layers and on the archive.
-- uses: daily_sales, products, features
WITH days AS (
    SELECT 'current' AS dataset, * FROM daily_sales
    UNION ALL BY NAME SELECT 'archive' AS dataset, * FROM archive_daily_sales
), codes AS (
    SELECT 'current' AS dataset, stock_code FROM products
    UNION ALL SELECT 'archive', stock_code FROM archive_products
), found (dataset, check_name, violations) AS (
    SELECT dataset, 'fact_no_nulls',
        9 * count(*) - count(stock_code) - count(sale_date) - count(country)
        - count(total_quantity) - count(total_revenue) - count(transaction_count)
        - count(return_quantity) - count(return_revenue) - count(return_count)
    FROM days GROUP BY dataset
    UNION ALL
    SELECT dataset, 'fact_sales_have_invoice',
        count(*) FILTER (total_quantity > 0 AND transaction_count < 1)
    FROM days GROUP BY dataset
    UNION ALL
    SELECT dataset, 'dimension_no_fees', count(*) FILTER (upper(trim(stock_code, ' ')) IN (
        'AMAZONFEE', 'B', 'BANK CHARGES', 'C2', 'CRUK', 'D', 'DOT', 'M', 'PADS', 'POST'
    ))
    FROM codes GROUP BY dataset
    UNION ALL
    SELECT 'current', 'features_not_empty', if(count(*) = 0, 1, 0) FROM features
    UNION ALL
    SELECT 'current', 'features_grain_unique', count(*) FILTER (copies > 1)
    FROM (SELECT count(*) AS copies FROM features GROUP BY stock_code, sale_date, country)
    UNION ALL
    SELECT 'current', 'features_grain_not_null',
        3 * count(*) - count(stock_code) - count(sale_date) - count(country)
    FROM features
    UNION ALL
    SELECT 'current', 'features_quantity_non_negative', count(*)
    FROM features WHERE total_quantity < 0
    UNION ALL
    SELECT 'current', 'features_age_non_negative', count(*)
    FROM features WHERE days_since_first_seen < 0
    UNION ALL
    SELECT 'current', 'features_rolling_not_null', count(*)
    FROM features WHERE rolling_7d_quantity IS NULL
)
SELECT *, violations = 0 AS passed FROM found
