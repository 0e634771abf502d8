-- The five standard checks of the raw table, per month of loading.
WITH months AS (
    SELECT
        date_trunc('month', loaded_at)::DATE AS load_month,
        count(*) AS row_count,
        count(*) FILTER (
            invoice IS NULL OR stock_code IS NULL OR quantity IS NULL
            OR invoice_date IS NULL OR price IS NULL OR country IS NULL
        ) AS complete_line,
        count(*) FILTER (NOT regexp_full_match(invoice, 'C?[0-9]+')) AS invoice_format,
        count(*) FILTER (
            invoice LIKE 'C%' AND quantity > 0 OR invoice NOT LIKE 'C%' AND quantity < 0
        ) AS return_sign,
        count(*) FILTER (invoice_date > loaded_at) AS not_future,
        count(*) - count(DISTINCT (
            invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
        )) AS unique_line
    FROM raw_invoice_lines
    GROUP BY ALL
)
SELECT load_month, check_name, row_count, violations, violations = 0 AS passed
FROM months
UNPIVOT (
    violations FOR check_name
    IN (complete_line, invoice_format, return_sign, not_future, unique_line)
)
