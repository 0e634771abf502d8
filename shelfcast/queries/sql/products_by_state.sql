-- The product dimension before and after the increments.
-- uses: stock_lines_by_state
SELECT
    state,
    stock_code,
    last(description ORDER BY invoice_date, description)
        FILTER (description IS NOT NULL) AS description,
    min(invoice_date::DATE) AS first_seen,
    max(invoice_date::DATE) AS last_seen,
    count(DISTINCT country)::INTEGER AS distinct_countries
FROM stock_lines_by_state
GROUP BY state, stock_code
