-- Each product's descriptions as versions with validity dates.
-- uses: staged_lines
WITH days AS (
    SELECT stock_code, invoice_date::DATE AS valid_from,
        last(description ORDER BY invoice_date, description) AS description
    FROM staged_lines
    WHERE is_stock_item AND description IS NOT NULL
    GROUP BY 1, 2
), starts AS (
    SELECT * FROM days
    QUALIFY description IS DISTINCT FROM
        lag(description) OVER (PARTITION BY stock_code ORDER BY valid_from)
)
SELECT
    stock_code,
    row_number() OVER by_day::INTEGER AS version_no,
    description,
    valid_from,
    lead(valid_from) OVER by_day AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW by_day AS (PARTITION BY stock_code ORDER BY valid_from)
