-- Every decoded row with its typed values, and the names of the columns that would not type.
WITH texts AS (
    SELECT
        row_id, source_file, source_sheet,
        CASE WHEN COLUMNS(* EXCLUDE (row_id, source_file, source_sheet)) NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN COLUMNS(* EXCLUDE (row_id, source_file, source_sheet)) END
    FROM source_rows
), typed AS (
    SELECT
        *,
        if(regexp_full_match(quantity, ' *[+-]?\d+ *'), try_cast(quantity AS INTEGER), NULL)
            AS quantity_value,
        if(regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+) *'),
            try_cast(price AS DECIMAL(10, 4)), NULL) AS price_value,
        if(regexp_full_match(invoice_date, ' *\d{4}-\d\d-\d\d \d\d:\d\d:\d\d *')
                AND trim(invoice_date) >= '0001',
            try_strptime(trim(invoice_date), '%Y-%m-%d %H:%M:%S'), NULL) AS date_value
    FROM texts
)
SELECT
    row_id, invoice, stock_code, description, quantity_value AS quantity,
    date_value AS invoice_date, price_value AS price, customer_id, country,
    source_file, source_sheet,
    if(typed.quantity IS NOT NULL AND quantity_value IS NULL, ['quantity'], [])
    || if(typed.invoice_date IS NOT NULL AND date_value IS NULL, ['invoice_date'], [])
    || if(typed.price IS NOT NULL AND price_value IS NULL, ['price'], []) AS bad_columns
FROM typed
