-- Each cell that would fail a load, and the size of its file.
-- uses: typed_source_rows
SELECT
    row_id, column_name, source_file, source_sheet,
    CASE column_name WHEN 'quantity' THEN quantity WHEN 'price' THEN price ELSE invoice_date END
        AS bad_text,
    (SELECT count(*) FROM source_rows f WHERE f.source_file = r.source_file) AS file_rows
FROM (SELECT row_id, unnest(bad_columns) AS column_name FROM typed_source_rows)
JOIN source_rows r USING (row_id)
