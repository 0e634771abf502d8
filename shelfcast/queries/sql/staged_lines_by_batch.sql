-- Staged lines with the batch that first brought each: before October 2024, before December, later.
SELECT
    invoice,
    stock_code,
    regexp_replace(trim(description, ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS description,
    quantity,
    invoice_date,
    price,
    regexp_replace(nullif(trim(customer_id, ' '), ''), '\.0$', '')::INTEGER AS customer_id,
    trim(country, ' ') AS country,
    starts_with(invoice, 'C') AS is_return,
    upper(trim(stock_code, ' ')) NOT IN (
        'AMAZONFEE', 'B', 'BANK CHARGES', 'C2', 'CRUK', 'D', 'DOT', 'M', 'PADS', 'POST'
    ) AS is_stock_item,
    (first_load >= '2024-10-01')::INTEGER + (first_load >= '2024-12-01')::INTEGER AS batch_no
FROM (
    SELECT
        invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
        min(loaded_at) AS first_load
    FROM raw_invoice_lines
    GROUP BY ALL
)
WHERE COLUMNS(* EXCLUDE (description, customer_id)) IS NOT NULL
