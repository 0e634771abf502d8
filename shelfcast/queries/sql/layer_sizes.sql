-- Rows in each layer.
-- uses: staged_lines, daily_sales, products, features
SELECT raw_rows, staging_rows, raw_rows - staging_rows AS dropped_rows,
    fact_rows, product_rows, feature_rows
FROM (
    SELECT
        (SELECT count(*) FROM raw_invoice_lines) AS raw_rows,
        (SELECT count(*) FROM staged_lines) AS staging_rows,
        (SELECT count(*) FROM daily_sales) AS fact_rows,
        (SELECT count(*) FROM products) AS product_rows,
        (SELECT count(*) FROM features) AS feature_rows
)
