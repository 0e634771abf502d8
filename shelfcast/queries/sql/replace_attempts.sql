-- What the raw table holds after an all-or-nothing replacement, then after one with good files only.
-- uses: typed_source_rows, accepted_source_rows
WITH bad AS (SELECT * FROM typed_source_rows WHERE len(bad_columns) > 0),
held AS (
    SELECT 1 AS attempt, false AS succeeded, source_file, source_sheet, quantity
    FROM raw_invoice_lines WHERE EXISTS (FROM bad)
    UNION ALL
    SELECT 1, true, source_file, source_sheet, quantity
    FROM accepted_source_rows WHERE NOT EXISTS (FROM bad)
    UNION ALL
    SELECT 2, true, source_file, source_sheet, quantity FROM accepted_source_rows
)
SELECT
    attempt, source_file, source_sheet, succeeded,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_sum
FROM held
GROUP BY ALL
