-- The constraints that each archive table breaks.
WITH null_cells AS (
    UNPIVOT (
        SELECT 'staging' AS table_name,
            count_if(COLUMNS(* EXCLUDE (description, customer_id)) IS NULL)
        FROM archive_staged_lines
        UNION ALL BY NAME
        SELECT 'fact' AS table_name, count_if(COLUMNS(*) IS NULL) FROM archive_daily_sales
        UNION ALL BY NAME
        SELECT 'dimension' AS table_name, count_if(COLUMNS(* EXCLUDE (description)) IS NULL)
        FROM archive_products
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
), out_of_range AS (
    UNPIVOT (
        SELECT 'staging' AS table_name,
            count_if(customer_id NOT BETWEEN -2147483648 AND 2147483647) AS customer_id
        FROM archive_staged_lines
        UNION ALL BY NAME
        SELECT 'fact' AS table_name,
            count_if(COLUMNS('quantity|_count') NOT BETWEEN -2147483648 AND 2147483647),
            count_if(abs(COLUMNS('revenue')) >= 10000000000)
        FROM archive_daily_sales
    ) ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE violations
)
SELECT table_name, column_name, rule, violations::BIGINT AS violations
FROM (
    SELECT table_name, column_name, 'not_null' AS rule, violations FROM null_cells
    UNION ALL
    SELECT table_name, column_name, 'range', violations FROM out_of_range
    UNION ALL
    SELECT 'dimension', 'stock_code', 'unique', count(stock_code) - count(DISTINCT stock_code)
    FROM archive_products
)
WHERE violations > 0
