-- The raw lines behind each violated contract, per file and sheet.
-- uses: daily_sales
WITH lines AS (
    SELECT
        line.*,
        unnest([
            CASE WHEN price < 0 THEN 'positive_price' END,
            CASE WHEN nullif(trim(customer_id, ' '), '')::DOUBLE <= 0 THEN 'valid_customer_id' END,
            CASE WHEN NOT starts_with(invoice, 'C') AND quantity < 0 AND total_quantity < 0
                THEN 'non_negative_quantities' END,
            CASE WHEN NOT starts_with(invoice, 'C') AND sign(quantity) * price < 0 AND total_revenue < 0
                THEN 'non_negative_revenue' END
        ]) AS check_name
    FROM raw_invoice_lines line
    LEFT JOIN daily_sales day
        ON day.stock_code = line.stock_code
        AND day.sale_date = line.invoice_date::DATE
        AND day.country = trim(line.country, ' ')
)
SELECT
    check_name,
    * EXCLUDE (check_name, loaded_at),
    count(*) AS copies,
    min(loaded_at) AS first_loaded_at
FROM lines
WHERE COLUMNS(* EXCLUDE (description, customer_id)) IS NOT NULL
GROUP BY ALL
