-- The staged countries against the allowed ones.
-- uses: staged_lines
SELECT
    coalesce(s.country, a.country) AS country,
    CASE WHEN a.country IS NULL THEN 'unlisted' WHEN s.country IS NULL THEN 'unused' ELSE 'allowed'
    END AS status,
    count(invoice) AS line_count,
    count(DISTINCT invoice) AS invoice_count,
    min(invoice_date)::DATE AS first_seen,
    max(invoice_date)::DATE AS last_seen
FROM staged_lines s FULL JOIN allowed_countries a ON s.country = a.country
GROUP BY 1, 2
