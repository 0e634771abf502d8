-- Per load, the rows that are incomplete, repeated and staged.
WITH marked AS (
    SELECT
        source_file,
        loaded_at,
        invoice IS NULL OR stock_code IS NULL OR quantity IS NULL
            OR invoice_date IS NULL OR price IS NULL OR country IS NULL AS incomplete,
        row_number() OVER (
            PARTITION BY
                invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
            ORDER BY loaded_at, source_file
        ) AS copy_no
    FROM raw_invoice_lines
)
SELECT
    source_file,
    loaded_at,
    count(*) AS raw_rows,
    count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (NOT incomplete AND copy_no > 1) AS duplicate_rows,
    count(*) FILTER (NOT incomplete AND copy_no = 1) AS staged_rows
FROM marked
GROUP BY ALL
