-- Per country, the age of its newest sale and the delays of its lines.
WITH countries AS (
    SELECT
        trim(country, ' ') AS country,
        count(*) AS line_count,
        max(invoice_date) AS latest_invoice_date,
        max(loaded_at) AS latest_loaded_at,
        ((SELECT max(loaded_at)::DATE FROM raw_invoice_lines) - max(invoice_date)::DATE)::INTEGER
            AS age_days,
        count(*) FILTER (loaded_at::DATE - invoice_date::DATE > 14) AS late_lines,
        max(loaded_at::DATE - invoice_date::DATE)::INTEGER AS max_delay_days
    FROM raw_invoice_lines
    WHERE country IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY 1
)
SELECT * EXCLUDE (late_lines, max_delay_days), age_days <= 14 AS is_fresh, late_lines, max_delay_days
FROM countries
