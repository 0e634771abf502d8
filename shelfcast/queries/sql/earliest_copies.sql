-- Each distinct raw line with its first load, the least file and sheet breaking ties.
SELECT *, count(*) OVER line AS copies
FROM raw_invoice_lines
WINDOW line AS (
    PARTITION BY invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
)
QUALIFY row_number() OVER (line ORDER BY loaded_at, source_file, source_sheet) = 1
