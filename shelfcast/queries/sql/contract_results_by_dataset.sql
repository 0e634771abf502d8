-- The eleven contracts on the current layers and on the archive.
-- uses: staged_lines, daily_sales, products
WITH lines AS (
    SELECT
        dataset,
        count(*) AS line_rows,
        [
            {'name': 'invoice', 'cells': count(*) - count(invoice)},
            {'name': 'stock_code', 'cells': count(*) - count(stock_code)},
            {'name': 'quantity', 'cells': count(*) - count(quantity)},
            {'name': 'invoice_date', 'cells': count(*) - count(invoice_date)},
            {'name': 'price', 'cells': count(*) - count(price)},
            {'name': 'country', 'cells': count(*) - count(country)}
        ] AS core,
        [
            {'name': 'is_return', 'cells': count(*) - count(is_return)},
            {'name': 'is_stock_item', 'cells': count(*) - count(is_stock_item)}
        ] AS flags,
        count(*) FILTER (price < 0) AS bad_prices,
        count(*) FILTER (customer_id < 1) AS bad_customers
    FROM (
        SELECT 'current' AS dataset, * FROM staged_lines
        UNION ALL BY NAME SELECT 'archive' AS dataset, * FROM archive_staged_lines
    )
    GROUP BY dataset
), days AS (
    SELECT
        dataset,
        count(*) AS day_rows,
        count(*) - count(DISTINCT (stock_code, sale_date, country)) AS surplus_days,
        count(*) FILTER (least(total_quantity, return_quantity) < 0) AS bad_units,
        count(*) FILTER (least(total_revenue, return_revenue) < 0) AS bad_money
    FROM (
        SELECT 'current' AS dataset, * FROM daily_sales
        UNION ALL BY NAME SELECT 'archive' AS dataset, * FROM archive_daily_sales
    )
    GROUP BY dataset
), codes AS (
    SELECT
        dataset,
        count(*) AS code_rows,
        count(*) - count(DISTINCT stock_code) AS surplus_codes,
        count(*) FILTER (last_seen < first_seen) AS inverted
    FROM (
        SELECT 'current' AS dataset, * FROM products
        UNION ALL BY NAME SELECT 'archive' AS dataset, * FROM archive_products
    )
    GROUP BY dataset
)
SELECT
    dataset,
    check_no,
    CASE
        WHEN check_no <= 5 THEN 'staging.stg_online_retail'
        WHEN check_no <= 9 THEN 'marts.fct_daily_product_sales'
        ELSE 'marts.dim_product'
    END AS table_name,
    check_name,
    coalesce(found, 0) = 0 AS passed,
    coalesce(found, 0)::BIGINT AS violations,
    if(found > 0, on_fail, on_pass) AS message
FROM (VALUES ('current'), ('archive')) AS datasets (dataset)
LEFT JOIN lines USING (dataset)
LEFT JOIN days USING (dataset)
LEFT JOIN codes USING (dataset),
LATERAL (
    VALUES
        (1, 'row_count', (line_rows IS NULL)::BIGINT, 'row count = ' || line_rows,
            'table is empty'),
        (2, 'not_null_core', list_sum([c.cells FOR c IN core]), 'all core columns non-null',
            array_to_string([c.name || ': ' || c.cells || ' NULLs' FOR c IN core IF c.cells > 0], '; ')),
        (3, 'positive_price', bad_prices, 'all prices >= 0',
            bad_prices || ' rows with negative price'),
        (4, 'valid_customer_id', bad_customers, 'all non-null customer_ids > 0',
            bad_customers || ' rows with customer_id <= 0'),
        (5, 'boolean_flags_not_null', list_sum([c.cells FOR c IN flags]), 'boolean flags non-null',
            array_to_string([c.name || ': ' || c.cells || ' NULLs' FOR c IN flags IF c.cells > 0], '; ')),
        (6, 'row_count', (day_rows IS NULL)::BIGINT, 'row count = ' || day_rows, 'table is empty'),
        (7, 'grain_uniqueness', surplus_days, 'grain is unique (' || coalesce(day_rows, 0) || ' rows)',
            surplus_days || ' duplicate grain rows'),
        (8, 'non_negative_quantities', bad_units, 'all quantities >= 0',
            bad_units || ' rows with negative quantities'),
        (9, 'non_negative_revenue', bad_money, 'all revenue >= 0',
            bad_money || ' rows with negative revenue'),
        (10, 'primary_key_unique', surplus_codes,
            'stock_code is unique (' || coalesce(code_rows, 0) || ' rows)',
            surplus_codes || ' duplicate stock_codes'),
        (11, 'date_ordering', inverted, 'all first_seen <= last_seen',
            inverted || ' rows with inverted dates')
) AS checks (check_no, check_name, found, on_pass, on_fail)
