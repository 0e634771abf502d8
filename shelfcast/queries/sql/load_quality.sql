-- Counts of suspect lines per load.
SELECT *, incomplete_lines = 0 AND negative_prices = 0 AND negative_sales = 0 AS passed
FROM (
    SELECT
        source_file,
        loaded_at,
        count(*) AS line_count,
        count(*) FILTER (
            invoice IS NULL OR stock_code IS NULL OR quantity IS NULL
            OR invoice_date IS NULL OR price IS NULL OR country IS NULL
        ) AS incomplete_lines,
        count(*) FILTER (price < 0) AS negative_prices,
        count(*) FILTER (quantity < 0 AND invoice NOT LIKE 'C%') AS negative_sales,
        count(*) FILTER (loaded_at::DATE - invoice_date::DATE > 14) AS late_lines
    FROM raw_invoice_lines
    GROUP BY ALL
)
