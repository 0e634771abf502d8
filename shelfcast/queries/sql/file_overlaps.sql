-- The pairs of source files that share lines.
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY source_file) AS file_lines
    FROM (
        SELECT DISTINCT
            source_file,
            dense_rank() OVER (
                ORDER BY
                    invoice, stock_code, description, quantity, invoice_date, price, customer_id, country
            ) AS line_no
        FROM raw_invoice_lines
    )
)
SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_lines,
    a.file_lines AS lines_a, b.file_lines AS lines_b
FROM lines a JOIN lines b ON a.line_no = b.line_no AND a.source_file < b.source_file
GROUP BY ALL
