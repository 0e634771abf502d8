-- The raw table after the late batch is appended.
-- uses: accepted_source_rows
SELECT * EXCLUDE (loaded_at) FROM raw_invoice_lines
UNION ALL
SELECT * FROM accepted_source_rows
